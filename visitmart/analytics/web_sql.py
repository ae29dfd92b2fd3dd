"""DuckDB reference queries for the web reports."""

from visitmart.operators.shared_sql import LISTINGS, SHOP, VISITS

WEB_CATEGORY_SECOND_LEVEL = rf"""WITH {VISITS}, {LISTINGS},
visited AS (SELECT uid, lower(regexp_extract(host, '([^.]*\.)?[^.]*$')) AS name FROM visits),
listed AS (SELECT DISTINCT lower(regexp_extract(trim(site, ' '), '([^.]*\.)?[^.]*$')) AS name, category FROM listings)
SELECT uid, category, count(*) AS visits, count(DISTINCT name) AS domains
FROM visited JOIN listed USING (name) GROUP BY uid, category"""

WEB_SHOP_AFFINITY = f"""WITH {SHOP}, {VISITS}, {LISTINGS},
pairs AS (
    SELECT * FROM (SELECT DISTINCT uid, category AS web_category FROM visits JOIN listings USING (site))
    JOIN (SELECT DISTINCT uid, category AS shop_category FROM shop WHERE event_type = 'buy' AND category IS NOT NULL)
    USING (uid)),
readers AS (SELECT web_category, count(DISTINCT uid) AS web_users FROM pairs GROUP BY 1),
buyers AS (SELECT shop_category, count(DISTINCT uid) AS shop_users FROM pairs GROUP BY 1)
SELECT web_category, shop_category, count(*) AS both_users, web_users, shop_users,
       count(*) * (SELECT count(DISTINCT uid) FROM pairs) / (web_users * shop_users) AS lift
FROM pairs JOIN readers USING (web_category) JOIN buyers USING (shop_category)
GROUP BY web_category, shop_category, web_users, shop_users"""
