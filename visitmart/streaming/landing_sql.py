"""DuckDB reference query for the final output of the web visit count stream."""

from visitmart.operators.shared_sql import LINE_VISITS, LISTINGS

LINE_CATEGORY_COUNTS = f"""WITH {LINE_VISITS}, {LISTINGS}
SELECT uid, 'web_' || category AS column_name, count(*) AS visit_count
FROM line_visits JOIN listings USING (site) GROUP BY 1, 2"""
