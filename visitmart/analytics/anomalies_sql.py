"""DuckDB reference SQL for the anomaly report."""

from visitmart.operators.shared_sql import HOUR_START

HOURLY_PURCHASE_ANOMALIES = f"""WITH buys AS (
    SELECT floor(timestamp / 86400000)::BIGINT * 86400 AS midnight, {HOUR_START} AS start_ts
    FROM shop_visits WHERE event_type = 'buy' AND timestamp IS NOT NULL),
grid AS (SELECT midnight + 3600 * unnest(range(24)) AS start_ts FROM (SELECT DISTINCT midnight FROM buys)),
hours AS (SELECT start_ts, count(midnight) AS purchases FROM grid LEFT JOIN buys USING (start_ts) GROUP BY 1),
compared AS (
    SELECT h.start_ts, h.purchases, CASE WHEN count(p.purchases) >= 7 THEN median(p.purchases) END AS baseline
    FROM hours h
    LEFT JOIN hours p ON h.start_ts - p.start_ts BETWEEN 1 AND 14 * 86400 AND (h.start_ts - p.start_ts) % 86400 = 0
    GROUP BY 1, 2)
SELECT *, CASE WHEN baseline IS NULL OR baseline < 5 THEN 'unknown' WHEN purchases > 2.5 * baseline THEN 'spike'
               WHEN 2.5 * purchases < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM compared"""
