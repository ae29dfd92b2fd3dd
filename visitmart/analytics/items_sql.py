"""DuckDB reference queries for the item reports."""

from visitmart.operators.shared_sql import SHOP

DAILY_TOP_ITEMS = f"""WITH {SHOP},
sales AS (
    SELECT event_day, category, item, coalesce(sum(item_price), 0)::BIGINT AS revenue, count(*) AS purchases
    FROM shop WHERE event_type = 'buy' AND category IS NOT NULL AND item IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT event_day, category, (row_number() OVER best_first)::INTEGER AS item_rank, item, revenue, purchases
FROM sales WINDOW best_first AS (PARTITION BY event_day, category ORDER BY revenue DESC, purchases DESC, item)
QUALIFY item_rank <= 3"""

ITEM_PRICE_HISTORY = f"""WITH {SHOP},
daily AS (
    SELECT item, event_day, item_price AS price FROM shop
    WHERE item IS NOT NULL AND item_price IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item, event_day ORDER BY count(*) DESC, item_price) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY event_day)
              - row_number() OVER (PARTITION BY item, price ORDER BY event_day) AS run
    FROM daily)
SELECT item, min(event_day) AS valid_from,
       lead(min(event_day)) OVER (PARTITION BY item ORDER BY min(event_day)) AS valid_to,
       price, count(*)::INTEGER AS days_seen
FROM runs GROUP BY item, price, run"""

VIEW_TO_BUY_FUNNEL = f"""WITH {SHOP},
trades AS (
    SELECT * FROM shop
    WHERE event_type IN ('buy', 'view') AND uid IS NOT NULL AND item IS NOT NULL AND timestamp IS NOT NULL)
SELECT t.item, count(DISTINCT t.uid) FILTER (t.event_type = 'view') AS viewers,
       count(DISTINCT t.uid) FILTER (t.event_type = 'buy') AS buyers, count(DISTINCT v.uid) AS converted,
       converted / nullif(viewers, 0) AS conversion
FROM trades t
LEFT JOIN trades v ON v.uid = t.uid AND v.item = t.item AND v.event_type = 'view' AND t.event_type != v.event_type
                  AND v.timestamp BETWEEN t.timestamp - 86400000 AND t.timestamp
GROUP BY t.item"""
