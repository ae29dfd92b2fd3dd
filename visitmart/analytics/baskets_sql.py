"""DuckDB reference queries for the market basket and item similarity reports."""

from visitmart.operators.shared_sql import SHOP

ITEMS_BOUGHT_TOGETHER = f"""WITH {SHOP},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS holders
    FROM (SELECT DISTINCT uid, event_day, item FROM shop
          WHERE event_type = 'buy' AND uid IS NOT NULL AND item IS NOT NULL AND timestamp IS NOT NULL))
SELECT a.item, b.item AS other_item, count(*) AS baskets, count(*) / a.holders AS confidence,
       count(*) / a.holders / (b.holders / (SELECT count(DISTINCT (uid, event_day)) FROM contents)) AS lift
FROM contents a JOIN contents b ON a.uid = b.uid AND a.event_day = b.event_day AND a.item != b.item
GROUP BY a.item, b.item, a.holders, b.holders HAVING count(*) >= 2"""

ITEM_NEIGHBOURS = f"""WITH {SHOP},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS viewers
    FROM (SELECT DISTINCT uid, item FROM shop WHERE event_type = 'view' AND uid IS NOT NULL AND item IS NOT NULL)),
pairs AS (
    SELECT a.item, b.item AS neighbour, count(*) AS shared_users, count(*) / sqrt(a.viewers * b.viewers) AS cosine
    FROM audiences a JOIN audiences b ON a.uid = b.uid AND a.item != b.item
    GROUP BY a.item, b.item, a.viewers, b.viewers)
SELECT item, (row_number() OVER nearest_first)::INTEGER AS neighbour_rank, neighbour, shared_users, cosine
FROM pairs WINDOW nearest_first AS (PARTITION BY item ORDER BY round(cosine, 9) DESC, neighbour)
QUALIFY neighbour_rank <= 10"""
