"""DuckDB reference implementations of the shared operators, as CTEs.

Each ``*_sql`` module defines the expected output of the corresponding queries in plain SQL, and the tests
compare the two. The SQL favours clarity over performance and is not used by any job.
"""


def label(column: str) -> str:
    return f"translate(lower({column}), '- ', '__')"


def utc_date(epoch_ms: str) -> str:
    return f"(DATE '1970-01-01' + floor({epoch_ms} / 86400000)::INTEGER)"


def json_integer(document: str, field: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON field if it is an integer that fits ``sql_type``, and null otherwise."""
    is_integer = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({document} ->> '{field}' AS {sql_type}) END"


def numbered_sessions(events_table: str) -> str:
    """Return a subquery that selects events with a non-null uid and timestamp and adds ``session_no``."""
    return f"""(
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY uid ORDER BY timestamp))::INTEGER AS session_no
    FROM (SELECT *, coalesce(timestamp - lag(timestamp) OVER in_order > 1800000, true) AS opens
          FROM {events_table} WHERE uid IS NOT NULL AND timestamp IS NOT NULL
          WINDOW in_order AS (PARTITION BY uid ORDER BY timestamp)))"""


HOUR_START = "floor(timestamp / 3600000)::BIGINT * 3600"
ITEM_COLUMN = f"coalesce(event_type || '_' || {label('item_id')}, 'null')"

SALES_AGGREGATES = """
    (sum(item_price) FILTER (event_type = 'buy'))::BIGINT AS revenue,
    nullif(count(uid), 0) AS visitors,
    nullif(count(*) FILTER (event_type = 'buy'), 0) AS purchases,
    revenue / purchases AS aov"""

CLIENTS = """clients AS (
    SELECT uid, gender,
           CASE WHEN age >= 55 THEN '>=55' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
                WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' END AS age_cat
    FROM client_profiles)"""

SHOP = f"""shop AS (
    SELECT * REPLACE ({label("category")} AS category), {label("item_id")} AS item,
           {utc_date("timestamp")} AS event_day
    FROM shop_visits)"""

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@\s]*@)?([A-Za-z0-9.-]+)(?::[0-9]*)?(?:[/?#]\S*)?$"
VISITS = f"""visits AS (
    SELECT uid, visit.timestamp AS timestamp, visit.url AS url,
           nullif(regexp_extract(visit.url, '{_URL}', 1), '') AS host,
           regexp_replace(host, 'www.', '', 'g') AS site
    FROM (SELECT uid, unnest(weblogs.visits) AS visit FROM weblogs WHERE uid IS NOT NULL))"""

LINE_VISITS = f"""line_visits AS (
    SELECT uid, regexp_replace(nullif(regexp_extract(visit ->> 'url', '{_URL}', 1), ''), 'www.', '', 'g') AS site
    FROM (SELECT doc ->> 'uid' AS uid, unnest(json_extract(doc, '$.visits[*]')) AS visit
          FROM (SELECT try_cast(line AS JSON) AS doc FROM weblog_lines))
    WHERE uid IS NOT NULL)"""

LISTINGS = f"""listings AS (
    SELECT domain AS site, {label("category")} AS category FROM domain_categories WHERE category IS NOT NULL)"""

_EVENT_FIELDS = f"""doc ->> 'event_type' AS event_type, doc ->> 'category' AS category,
           doc ->> 'item_id' AS item_id, {json_integer("doc", "item_price", "INTEGER")} AS item_price,
           doc ->> 'uid' AS uid"""

LIVE_EVENTS = f"""live_events AS (
    SELECT * FROM (
        SELECT msg_partition, msg_offset, epoch_us(arrived_at) AS arrived_us, {_EVENT_FIELDS},
               {json_integer("doc", "timestamp", "BIGINT")} AS timestamp
        FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS doc FROM stream_messages))
    WHERE timestamp IS NOT NULL)"""

BATCH_EVENTS = f"""batch_lists AS (
    SELECT * EXCLUDE (docs),
           CASE WHEN len(list_filter(docs, lambda doc: coalesce(json_type(doc), '') != 'OBJECT')) = 0
                THEN docs END AS docs
    FROM (SELECT * EXCLUDE (payload),
                 CASE json_type(payload) WHEN 'OBJECT' THEN [payload]
                      WHEN 'ARRAY' THEN json_extract(payload, '$[*]') END AS docs
          FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS payload FROM batch_messages))),
batch_events AS (
    SELECT msg_partition, msg_offset, arrived_at, event_no, {_EVENT_FIELDS}, doc ->> 'timestamp' AS timestamp,
           strftime({utc_date("try_cast(left(timestamp, -3) AS BIGINT) * 1000")}, '%Y%m%d') AS date,
           date AS p_date
    FROM (SELECT *, unnest(docs) AS doc, generate_subscripts(docs, 1) - 1 AS event_no FROM batch_lists))"""
