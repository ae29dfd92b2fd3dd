"""DuckDB reference queries for the final output of the hourly streams."""

from visitmart.operators.shared_sql import CLIENTS, HOUR_START, LIVE_EVENTS, label
from visitmart.plans.metrics_sql import HOURLY_COLUMNS

HOURLY_METRICS_RESTART = f"""WITH {LIVE_EVENTS}
SELECT {HOURLY_COLUMNS}, bool_or(arrived_us < epoch_us(TIMESTAMP '2020-10-26')) AS sent_before,
       bool_or(arrived_us >= epoch_us(TIMESTAMP '2020-10-26')) AS sent_after
FROM live_events GROUP BY 1, 2"""

HOURLY_ON_TIME = f"""WITH {LIVE_EVENTS}
SELECT {HOURLY_COLUMNS} FROM live_events
WHERE timestamp * 1000 - arrived_us BETWEEN -7200000000 AND 300000000 GROUP BY 1, 2"""

HOURLY_DEDUPLICATED = f"""WITH {LIVE_EVENTS}
SELECT {HOURLY_COLUMNS}, count(DISTINCT uid) AS unique_visitors
FROM (SELECT DISTINCT event_type, category, item_id, item_price, uid, timestamp FROM live_events)
GROUP BY 1, 2"""

SLIDING_CATEGORY_REVENUE = f"""WITH {LIVE_EVENTS}
SELECT start_ts, start_ts + 3600 AS end_ts, {label("category")} AS category,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'buy') AS purchases,
       coalesce(sum(item_price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue
FROM (SELECT *, (floor(timestamp / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS start_ts FROM live_events)
WHERE event_type IN ('buy', 'view') GROUP BY 1, 2, 3"""

SEGMENT_REVENUE = f"""WITH {LIVE_EVENTS}, {CLIENTS}
SELECT {HOUR_START} AS start_ts, clients.uid IS NOT NULL AS known, gender, age_cat,
       count(*) AS purchases, sum(item_price)::BIGINT AS revenue, revenue / purchases AS aov
FROM live_events LEFT JOIN clients ON live_events.uid = clients.uid
WHERE event_type = 'buy' GROUP BY 1, 2, 3, 4"""
