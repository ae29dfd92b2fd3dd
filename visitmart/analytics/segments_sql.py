"""DuckDB reference queries for the segment reports."""

from visitmart.operators.shared_sql import CLIENTS, SHOP

SEGMENT_CATEGORY_AFFINITY = f"""WITH {CLIENTS}, {SHOP},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_cat) AS segment_size, count(*) OVER () AS all_clients
    FROM clients),
interests AS (SELECT DISTINCT uid, category FROM shop WHERE category IS NOT NULL)
SELECT gender, age_cat, category, count(*) AS interested, segment_size, count(*) / segment_size AS reach,
       count(*) / segment_size / (sum(count(*)) OVER (PARTITION BY category) / all_clients) AS lift
FROM sized JOIN interests USING (uid) GROUP BY gender, age_cat, category, segment_size, all_clients"""

REVENUE_CUBE = f"""WITH {CLIENTS}, {SHOP}
SELECT grouping(gender, age_cat, category)::INTEGER AS rolled_up, gender, age_cat, category,
       sum(item_price)::BIGINT AS revenue, count(*) AS purchases, count(DISTINCT uid) AS buyers,
       sum(item_price) / count(*) AS aov
FROM shop LEFT JOIN clients USING (uid) WHERE event_type = 'buy'
GROUP BY CUBE (gender, age_cat, category) HAVING count(*) > 0"""
