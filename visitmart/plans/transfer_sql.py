"""DuckDB reference SQL for the operational store transfer and landing reports."""

from visitmart.operators.shared_sql import BATCH_EVENTS, HOUR_START, LIVE_EVENTS, SHOP

EXTERNAL_STORE_TRANSFER = f"""WITH {SHOP}, {BATCH_EVENTS}, {LIVE_EVENTS}
SELECT 'shop_mart' AS job, count(DISTINCT (uid, category)) AS stored_rows, count(*) AS identified_events,
       'parquet' AS read_from
FROM shop JOIN client_profiles USING (uid) WHERE category IS NOT NULL
UNION ALL SELECT 'event_split', count(*), count(uid), 'parquet' FROM batch_events WHERE event_type IN ('buy', 'view')
UNION ALL SELECT 'hourly_metrics', count(DISTINCT {HOUR_START}), count(uid), 'parquet' FROM live_events"""

SOURCE_LANDING = """
SELECT table_name, count(*) AS source_rows, count(*) AS landed_rows, true AS in_sync
FROM (SELECT 'shop_visits' AS table_name FROM shop_visits
      UNION ALL SELECT 'client_profiles' FROM client_profiles
      UNION ALL SELECT 'batch_messages' FROM batch_messages
      UNION ALL SELECT 'stream_messages' FROM stream_messages)
GROUP BY table_name"""
