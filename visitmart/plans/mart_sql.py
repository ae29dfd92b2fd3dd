"""DuckDB reference SQL for the mart queries."""

from visitmart.operators.shared_sql import CLIENTS, LISTINGS, SHOP, VISITS

_HITS = f"""WITH {CLIENTS}, {SHOP}, {VISITS}, {LISTINGS},
shop_hits AS (
    SELECT uid, 'shop_' || category AS column_name, timestamp FROM shop
    WHERE uid IS NOT NULL AND category IS NOT NULL),
web_hits AS (SELECT uid, 'web_' || category AS column_name, timestamp FROM visits JOIN listings USING (site)),
hits AS (SELECT * FROM shop_hits UNION ALL SELECT * FROM web_hits)"""

CLIENT_AGE_BANDS = f"WITH {CLIENTS} SELECT * FROM clients"

SHOP_CATEGORY_COUNTS = f"{_HITS} SELECT uid, column_name, count(*) AS visit_count FROM shop_hits GROUP BY ALL"

WEB_CATEGORY_COUNTS = f"{_HITS} SELECT uid, column_name, count(*) AS visit_count FROM web_hits GROUP BY ALL"

CLIENT_MART = f"""{_HITS}
SELECT * FROM clients
LEFT JOIN (SELECT uid, column_name, count(*) AS visit_count FROM hits GROUP BY ALL) USING (uid)"""

CLIENT_MART_DECLARED_COLUMNS = f"""{_HITS}
SELECT * FROM clients LEFT JOIN (
    PIVOT (SELECT uid, column_name, count(*) AS n FROM hits GROUP BY ALL)
    ON column_name IN ('shop_audio_gear', 'shop_camping_outdoor_kit', 'shop_footwear', 'shop_garden_tools',
                       'shop_sailing', 'web_do_it_yourself', 'web_local_news', 'web_recipes',
                       'web_search_portals', 'web_sport')
    USING max(n)) USING (uid)"""

CLIENT_MART_REFRESH = f"""{_HITS}
SELECT uid, column_name,
       nullif(count(*) FILTER (timestamp < epoch_ms(TIMESTAMP '2020-04-30')), 0) AS count_before,
       count(*) AS visit_count
FROM hits JOIN clients USING (uid) GROUP BY uid, column_name"""

CLIENT_MART_WITH_MATRIX = f"""{_HITS},
all_hits AS (
    SELECT uid, column_name FROM hits
    UNION ALL SELECT uid, event_type || '_' || item FROM shop WHERE event_type IN ('buy', 'view'))
SELECT uid, gender, age_cat,
       count(*) FILTER (starts_with(column_name, 'shop_')) AS shop_total,
       count(*) FILTER (starts_with(column_name, 'web_')) AS web_total,
       count(*) FILTER (starts_with(column_name, 'buy_')) AS buy_total,
       count(*) FILTER (starts_with(column_name, 'view_')) AS view_total,
       count(DISTINCT column_name)::INTEGER AS nonzero_columns
FROM clients LEFT JOIN all_hits USING (uid) GROUP BY uid, gender, age_cat"""
