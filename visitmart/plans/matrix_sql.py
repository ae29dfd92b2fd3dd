"""DuckDB reference SQL for the user-item matrix queries."""

from visitmart.operators.shared_sql import BATCH_EVENTS, ITEM_COLUMN, utc_date

SNAPSHOT_DATE = f"(SELECT strftime({utc_date('max(timestamp)')}, '%Y%m%d') FROM trades) AS snapshot_date"
CELLS = f"""WITH trades AS (SELECT * FROM shop_visits WHERE event_type IN ('buy', 'view')),
counts AS (
    SELECT uid, {ITEM_COLUMN} AS column_name, count(*) AS event_count,
           count(*) FILTER (timestamp < epoch_ms(TIMESTAMP '2020-04-30')) AS count_before
    FROM trades WHERE uid IS NOT NULL GROUP BY 1, 2),
cells AS (
    SELECT *, max(count_before) OVER (PARTITION BY uid) = 0 AS is_new,
           max(count_before) OVER (PARTITION BY column_name) > 0 AS in_update,
           CASE WHEN is_new THEN event_count ELSE count_before END AS widened,
           CASE WHEN in_update THEN widened ELSE 0 END AS updated
    FROM counts)"""
ZERO_CELLS = "((SELECT count(DISTINCT column_name) FROM cells) - count(*) OVER (PARTITION BY uid))::INTEGER AS zero_cells"

USER_ITEM_COUNTS = f"{CELLS} SELECT uid, column_name, event_count FROM cells"

NEWEST_EVENT_DAY = f"""{CELLS}
SELECT max(timestamp) FILTER (event_type = 'buy') AS newest_buy_ms,
       max(timestamp) FILTER (event_type = 'view') AS newest_view_ms, {SNAPSHOT_DATE}
FROM trades"""

USER_ITEM_MATRIX = f"{CELLS} SELECT {SNAPSHOT_DATE}, uid, column_name, event_count, {ZERO_CELLS} FROM cells"

USER_ITEM_MATRIX_TOP_ITEMS = f"""{CELLS},
kept AS (
    SELECT column_name, (row_number() OVER (ORDER BY sum(event_count) DESC, column_name))::INTEGER AS column_rank
    FROM cells GROUP BY column_name QUALIFY column_rank <= 100)
SELECT uid, coalesce(kept.column_name, 'other') AS column_name, column_rank,
       sum(event_count)::BIGINT AS event_count
FROM cells LEFT JOIN kept ON cells.column_name = kept.column_name GROUP BY 1, 2, 3"""

TOPIC_TO_MATRIX = f"""WITH {BATCH_EVENTS},
trades AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(timestamp, '-?[0-9]+') THEN timestamp::BIGINT END AS timestamp)
    FROM batch_events WHERE event_type IN ('buy', 'view'))
SELECT {SNAPSHOT_DATE}, uid, {ITEM_COLUMN} AS column_name, count(*) AS event_count
FROM trades WHERE uid IS NOT NULL GROUP BY 2, 3"""
