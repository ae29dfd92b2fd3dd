"""DuckDB reference SQL for the batch metrics queries."""

from visitmart.operators.shared_sql import HOUR_START, LIVE_EVENTS, SALES_AGGREGATES

HOURLY_COLUMNS = (
    f"{HOUR_START} AS start_ts, {HOUR_START} + 3600 AS end_ts, {SALES_AGGREGATES}"
)

PARSED_STREAM_EVENTS = (
    f"WITH {LIVE_EVENTS} SELECT * EXCLUDE (arrived_us) FROM live_events"
)

TOPIC_HOURLY_METRICS = (
    f"WITH {LIVE_EVENTS} SELECT {HOURLY_COLUMNS} FROM live_events GROUP BY 1, 2"
)

HOURLY_METRICS_BACKFILL = f"SELECT {HOURLY_COLUMNS} FROM shop_visits WHERE timestamp IS NOT NULL GROUP BY 1, 2"

DAILY_METRICS_LOCAL_TIME = f"""WITH {LIVE_EVENTS}
SELECT local_day, epoch(timezone('Europe/London', local_day::TIMESTAMP))::BIGINT AS start_ts,
       epoch(timezone('Europe/London', (local_day + 1)::TIMESTAMP))::BIGINT AS end_ts, {SALES_AGGREGATES}
FROM (SELECT *, timezone('Europe/London', to_timestamp(floor(timestamp / 1000)))::DATE AS local_day
      FROM live_events)
GROUP BY local_day"""
