"""DuckDB reference queries for the final output of the per-user streams."""

from visitmart.operators.shared_sql import (
    ITEM_COLUMN,
    LIVE_EVENTS,
    label,
    numbered_sessions,
)

LIVE_ITEM_COUNTS = f"""WITH {LIVE_EVENTS}
SELECT uid, {ITEM_COLUMN} AS column_name, count(*) AS event_count, max(timestamp) AS last_ms
FROM live_events WHERE event_type IN ('buy', 'view') AND uid IS NOT NULL GROUP BY 1, 2"""

LIVE_SESSIONS = f"""WITH {LIVE_EVENTS}
SELECT uid, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS events,
       count(*) FILTER (event_type = 'buy') AS purchases,
       coalesce(sum(item_price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue
FROM {numbered_sessions("live_events")} GROUP BY uid, session_no"""

VIEW_CONVERSION = f"""WITH {LIVE_EVENTS},
trades AS (
    SELECT *, {label("item_id")} AS item FROM live_events WHERE uid IS NOT NULL AND item_id IS NOT NULL)
SELECT v.msg_partition, v.msg_offset, v.uid, v.item, v.timestamp AS viewed_ms,
       min(b.timestamp) AS bought_ms, min(b.timestamp) IS NULL AS abandoned
FROM trades v
LEFT JOIN trades b ON b.event_type = 'buy' AND b.uid = v.uid AND b.item = v.item
                  AND b.timestamp - v.timestamp BETWEEN 0 AND 1800000
WHERE v.event_type = 'view' GROUP BY 1, 2, 3, 4, 5"""
