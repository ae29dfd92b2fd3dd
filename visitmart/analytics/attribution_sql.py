"""DuckDB reference SQL for last-touch attribution."""

from visitmart.operators.shared_sql import VISITS

PURCHASE_WEB_ATTRIBUTION = f"""WITH {VISITS}
SELECT doc_id, b.uid, item_price, b.timestamp AS bought_ms, site, v.timestamp AS visited_ms
FROM shop_visits b
LEFT JOIN (SELECT * FROM visits WHERE site IS NOT NULL) v
       ON v.uid = b.uid AND v.timestamp BETWEEN b.timestamp - 86400000 AND b.timestamp
WHERE event_type = 'buy' AND b.uid IS NOT NULL AND b.timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY v.timestamp DESC, site) = 1"""
