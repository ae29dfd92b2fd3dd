"""DuckDB SQL equivalents of the topic data quality checks."""

from visitmart.operators.shared_sql import BATCH_EVENTS

MESSAGE_QUARANTINE = f"""WITH {BATCH_EVENTS}
SELECT * FROM (
    SELECT msg_partition, msg_offset, NULL::INTEGER AS event_no,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_payload'
                WHEN docs IS NULL THEN 'malformed'
                WHEN len(docs) = 0 THEN 'no_events' END AS reason
    FROM batch_lists
    UNION ALL
    SELECT msg_partition, msg_offset, event_no::INTEGER,
           CASE WHEN coalesce(event_type, '') NOT IN ('buy', 'view') THEN 'bad_type'
                WHEN NOT regexp_full_match(coalesce(timestamp, ''), '[0-9]{{13}}') THEN 'bad_timestamp'
                WHEN coalesce(item_id, '') = '' THEN 'no_item'
                WHEN item_price IS NULL THEN 'bad_price' END
    FROM batch_events)
WHERE reason IS NOT NULL"""

MESSAGE_FIELD_PROFILE = """WITH objects AS (
    SELECT * FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS doc FROM stream_messages)
    WHERE json_type(doc) = 'OBJECT'),
fields AS (
    SELECT field.key AS field_name, arg_max(field.type, field.id) AS kind
    FROM objects, json_each(objects.doc) AS field GROUP BY msg_partition, msg_offset, field.key)
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN kind = 'DOUBLE' THEN 'fraction'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) / (SELECT count(*) FROM objects) AS share,
       field_name IN ('event_type', 'category', 'item_id', 'item_price', 'uid', 'timestamp') AS declared
FROM fields GROUP BY 1, 2"""

TOPIC_OFFSET_REPORT = """WITH both_topics AS (
    SELECT 'batch_messages' AS topic, * FROM batch_messages
    UNION ALL SELECT 'stream_messages', * FROM stream_messages)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       count(*) AS messages, next_offset - first_offset - messages AS missing_offsets,
       count(*) - count(value) AS null_values, coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (value = preceding_value) AS retries
FROM (SELECT *, lag(value) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS preceding_value
      FROM both_topics)
GROUP BY topic, msg_partition"""
