"""DuckDB reference queries for the user reports."""

from visitmart.operators.shared_sql import SHOP, numbered_sessions

_TIMED = f"WITH {SHOP}, timed AS (SELECT * FROM shop WHERE uid IS NOT NULL AND timestamp IS NOT NULL)"

EVENT_DEDUP = """
SELECT min(doc_id) AS doc_id, uid, event_type, category, item_id, item_price, timestamp, count(*) AS copies
FROM shop_visits GROUP BY ALL"""

SHOP_SESSIONS = f"""WITH {SHOP}
SELECT uid, session_no, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS events,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'buy') AS purchases,
       coalesce(sum(item_price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue,
       count(DISTINCT item) AS distinct_items
FROM {numbered_sessions("shop")} GROUP BY uid, session_no"""

BURST_VISITORS = f"""{_TIMED},
loads AS (
    SELECT uid, timestamp, count(*) OVER (PARTITION BY uid ORDER BY timestamp RANGE 59999 PRECEDING) AS load
    FROM timed)
SELECT uid, max(load) AS peak_events, first(timestamp ORDER BY load DESC, timestamp) AS peak_ms,
       count(*) AS events, count(*) / (SELECT count(*) FROM timed) AS event_share
FROM loads GROUP BY uid HAVING max(load) >= 20"""

ROLLING_ACTIVE_USERS = f"""{_TIMED},
active AS (SELECT DISTINCT uid, event_day AS day, min(event_day) OVER (PARTITION BY uid) AS first_day FROM timed)
SELECT event_day, count(DISTINCT uid) FILTER (day = event_day) AS users_1d,
       count(DISTINCT uid) FILTER (day > event_day - 7) AS users_7d, count(DISTINCT uid) AS users_28d,
       count(DISTINCT uid) FILTER (first_day = event_day) AS new_users
FROM (SELECT DISTINCT event_day FROM timed) JOIN active ON day BETWEEN event_day - 27 AND event_day
GROUP BY event_day"""

WEEKLY_COHORT_RETENTION = f"""{_TIMED},
weeks AS (SELECT DISTINCT uid, date_trunc('week', event_day)::DATE AS week FROM timed),
members AS (SELECT uid, min(week) AS cohort_week FROM weeks GROUP BY uid),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (uid) JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

CLIENT_RFM = f"""{_TIMED},
buyers AS (
    SELECT uid, max(timestamp) AS last_buy_ms, count(*) AS purchases, coalesce(sum(item_price), 0)::BIGINT AS spend
    FROM timed WHERE event_type = 'buy' GROUP BY uid)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_buy_ms) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers"""
