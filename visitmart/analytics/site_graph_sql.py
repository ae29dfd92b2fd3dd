"""DuckDB reference query for the edges of the site transition graph."""

from visitmart.operators.shared_sql import VISITS

SITE_MOVES = f"""WITH {VISITS},
steps AS (
    SELECT lag(site) OVER in_order AS source, site AS target, timestamp - lag(timestamp) OVER in_order AS gap
    FROM visits WHERE site IS NOT NULL AND timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY uid ORDER BY timestamp, site))
SELECT source, target, count(*) AS weight FROM steps WHERE source != target AND gap <= 1800000 GROUP BY 1, 2"""
