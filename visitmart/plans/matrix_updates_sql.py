"""DuckDB reference SQL for the user-item matrix updates."""

from visitmart.plans.matrix_sql import CELLS, SNAPSHOT_DATE, ZERO_CELLS

NEW_USER_COUNTS = (
    f"{CELLS} SELECT uid, column_name, event_count FROM cells WHERE is_new"
)

USER_ITEM_MATRIX_UPDATE = f"""{CELLS}
SELECT {SNAPSHOT_DATE}, uid, column_name, coalesce(updated, 0) AS event_count, is_new
FROM (SELECT DISTINCT uid, is_new FROM cells)
LEFT JOIN (SELECT uid, column_name, updated FROM cells WHERE updated > 0) USING (uid)"""

USER_ITEM_MATRIX_WIDEN = f"""{CELLS}
SELECT uid, column_name, widened AS event_count, is_new, {ZERO_CELLS} FROM cells WHERE widened > 0"""

USER_ITEM_MATRIX_MERGE = (
    f"{CELLS} SELECT uid, column_name, count_before, event_count FROM cells"
)

MATRIX_STALENESS = f"""{CELLS}
SELECT column_name, in_update, sum(event_count)::BIGINT AS rebuilt_total, sum(updated)::BIGINT AS updated_total,
       count(*) FILTER (updated != event_count) AS stale_cells
FROM cells GROUP BY column_name, in_update"""
