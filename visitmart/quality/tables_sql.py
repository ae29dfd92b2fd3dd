"""DuckDB SQL equivalents of the table data quality checks."""

from visitmart.operators.shared_sql import VISITS, label

KEY_UNIQUENESS_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS key_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys, count(*) AS distinct_keys,
       count(key) FILTER (n > 1) AS repeated_keys, coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key,
       row_count = distinct_keys AS is_unique
FROM (SELECT {key} AS key, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, key in [
        ("client_profiles", "uid"),
        ("shop_visits", "doc_id"),
        ("weblogs", "uid"),
        ("domain_categories", "domain"),
    ]
)

LABEL_DICTIONARY = f"""WITH raw_labels AS (
    SELECT 'shop' AS family, category AS raw_label FROM shop_visits
    UNION ALL SELECT 'web', category FROM domain_categories
    UNION ALL SELECT event_type, item_id FROM shop_visits WHERE event_type IN ('buy', 'view'))
SELECT *, count(*) OVER (PARTITION BY column_name) AS spellings
FROM (SELECT family, raw_label, family || '_' || {label("raw_label")} AS column_name, count(*) AS row_count
      FROM raw_labels WHERE raw_label IS NOT NULL GROUP BY 1, 2)"""

UID_SOURCE_COVERAGE = """WITH
shop AS (SELECT uid, count(*) AS events FROM shop_visits WHERE uid IS NOT NULL GROUP BY uid),
web AS (SELECT uid, coalesce(sum(len(visits)), 0) AS visits FROM weblogs WHERE uid IS NOT NULL GROUP BY uid),
register AS (SELECT uid, 1 AS profile FROM client_profiles)
SELECT profile IS NOT NULL AS in_profiles, events IS NOT NULL AS in_shop, visits IS NOT NULL AS in_web,
       count(*) AS uids, coalesce(sum(events), 0)::BIGINT AS shop_events,
       coalesce(sum(visits), 0)::BIGINT AS web_visits
FROM register FULL JOIN shop USING (uid) FULL JOIN web USING (uid) GROUP BY 1, 2, 3
UNION ALL
SELECT false, false, false, 0, (SELECT count(*) FROM shop_visits WHERE uid IS NULL),
       (SELECT coalesce(sum(len(visits)), 0)::BIGINT FROM weblogs WHERE uid IS NULL)"""

UNCATEGORISED_SITES = f"""WITH {VISITS}
SELECT site, site IN (SELECT domain FROM domain_categories WHERE domain IS NOT NULL) AS listed,
       count(*) AS visits, count(DISTINCT uid) AS users,
       count(*) / (SELECT count(site) FROM visits) AS visit_share
FROM visits
WHERE site IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM domain_categories WHERE domain = site AND category IS NOT NULL)
GROUP BY site"""
