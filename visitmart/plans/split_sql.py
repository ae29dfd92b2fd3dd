"""DuckDB reference SQL for the event split queries."""

from visitmart.operators.shared_sql import BATCH_EVENTS, utc_date

_COLUMNS = "event_type, category, item_id, item_price, uid, timestamp, date, p_date"
_STORED = f"""WITH {BATCH_EVENTS},
midpoints AS (
    SELECT msg_partition, (min(msg_offset) + max(msg_offset)) // 2 AS midpoint
    FROM batch_messages GROUP BY msg_partition),
stored AS (
    SELECT * FROM batch_events JOIN midpoints USING (msg_partition) WHERE event_type IN ('buy', 'view'))"""

PARSED_BATCH_EVENTS = f"WITH {BATCH_EVENTS} SELECT {_COLUMNS} FROM batch_events"

EVENT_SPLIT_BY_DAY = f"{_STORED} SELECT {_COLUMNS} FROM stored"

EVENT_SPLIT_FROM_OFFSET = (
    f"{_STORED} SELECT {_COLUMNS} FROM stored WHERE msg_offset >= midpoint"
)

EVENT_SPLIT_RESUME = f"""{_STORED}
SELECT event_type, p_date, count(*) FILTER (msg_offset < midpoint) AS events_run_1,
       count(*) AS events_run_2, count(*) AS events_run_3
FROM stored GROUP BY event_type, p_date"""

EVENT_DAY_BACKFILL = f"""{_STORED}
SELECT event_type, p_date,
       count(*) FILTER (arrived_at < TIMESTAMPTZ '2020-04-30 00:00:00+00') AS events_before,
       count(*) AS events_after, events_before != events_after AS rewritten
FROM stored GROUP BY event_type, p_date"""

EVENT_TREE_DAY_RANGE = f"""
SELECT * FROM (SELECT *, strftime({utc_date("timestamp")}, '%Y%m%d') AS p_date FROM shop_visits)
WHERE event_type IN ('buy', 'view') AND p_date BETWEEN '20200413' AND '20200419'"""
