"""DuckDB reference SQL for the ingestion queries."""

from visitmart.operators.shared_sql import VISITS, json_integer

WEB_VISIT_HOSTS = rf"WITH {VISITS} SELECT *, regexp_replace(host, '^www\.', '') AS site_strict FROM visits"

RELATIONAL_PARALLEL_COPY = "SELECT uid, gender, age FROM client_profiles"

WEBLOG_INGEST = rf"""WITH parsed AS (
    SELECT line_id, line, try_cast(line AS JSON) AS doc, json_extract(doc, '$.visits[*]') AS elements
    FROM weblog_lines),
rated AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.visits') NOT IN ('NULL', 'ARRAY')
          OR len(list_filter(elements, lambda visit: json_type(visit) NOT IN ('NULL', 'OBJECT')
                 OR json_type(visit, '$.timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) > 0 THEN 'mistyped'
        WHEN (doc ->> 'uid') IS NULL THEN 'anonymous'
        WHEN len(elements) = 0 THEN 'empty'
        ELSE 'loaded' END AS status
    FROM parsed)
SELECT line_id, status, visit_no::INTEGER AS visit_no, doc ->> 'uid' AS uid,
       {json_integer("visit", "timestamp", "BIGINT")} AS timestamp, visit ->> 'url' AS url
FROM (SELECT line_id, status, doc, unnest(elements) AS visit, generate_subscripts(elements, 1) - 1 AS visit_no
      FROM rated WHERE status = 'loaded')
UNION ALL BY NAME
SELECT line_id, status FROM rated WHERE status != 'loaded'"""
