"""Data quality checks for the message topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    isnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    reverse,
    sha2,
    size,
    substr,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, StringType

from visitmart.functions.payloads import decode_payload, with_parsed_json
from visitmart.operators.events import all_not_null, is_buy_or_view, with_event_array
from visitmart.operators.sequences import with_previous
from visitmart.schemas import SHOP_EVENT
from visitmart.sources import files
from visitmart.sources.tables import read_table
from visitmart.sources.topics import start_specification
from visitmart.workspace import materialize, new_output_path

TOPICS = ("batch_messages", "stream_messages")
OFFSETS_PER_BLOCK = 4096

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _event_error_reason() -> Column:
    """Return the first reason the split job would drop or misroute an event, or null if the event is valid."""
    checks = {
        "bad_type": is_buy_or_view(),
        "bad_timestamp": col("timestamp").rlike(r"\A[0-9]{13}\z"),
        "no_item": col("item_id") != "",
        "bad_price": all_not_null("item_price"),
    }
    return coalesce(
        *[
            when(~coalesce(passed, lit(False)), reason)
            for reason, passed in checks.items()
        ]
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per event and per message without events, with an error ``reason`` for invalid rows.

    The first row of each message also holds its event count in ``parsed_events``.
    """
    message_error = (
        when(zeroifnull(octet_length("value")) == 0, "no_payload")
        .when(isnull("parsed_events"), "malformed")
        .when(col("parsed_events") == 0, "no_events")
    )
    message_columns = ["msg_partition", "msg_offset", "value"]
    parsed_df = with_event_array(messages).withColumn(
        "parsed_events", array_size("events")
    )
    events = parsed_df.select(
        *message_columns,
        "parsed_events",
        posexplode_outer("events").alias("event_no", "event"),
    )
    return (
        events.select(*message_columns, "parsed_events", "event_no", "event.*")
        .withColumn("reason", coalesce(message_error, _event_error_reason()))
        .withColumn("parsed_events", when(col("event_no") == 0, col("parsed_events")))
    )


def quarantine_messages(
    messages: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Sort a batch topic into ``outcome=sound`` and ``outcome=quarantine`` below ``folder``, in one pass.

    Quarantined rows keep the original payload. The folder appears only if the stored sound and faulty events
    add up to all parsed events. Returns the sound events and the quarantine.
    """
    spark = messages.sparkSession
    is_invalid = all_not_null("reason")
    validated_df = validate_messages(messages).withColumns(
        {
            "value": when(is_invalid, col("value")),
            "outcome": when(is_invalid, "quarantine").otherwise("sound"),
        }
    )
    is_valid = col("outcome") == "sound"
    with files.publishing(spark, output_dir) as staging_path:
        validated_df.write.partitionBy("outcome").parquet(staging_path)
        totals = (
            zeroifnull(F.sum("parsed_events")),
            count_if(is_valid),
            count_if(~is_valid & all_not_null("event_no")),
        )
        parsed_count, valid_count, invalid_count = (
            spark.read.schema(validated_df.schema)
            .parquet(staging_path)
            .agg(*totals)
            .collect()[0]
        )
        if valid_count + invalid_count != parsed_count:
            raise RuntimeError(
                f"{valid_count} sound and {invalid_count} faulty events were stored, but {parsed_count} were parsed"
            )
    stored_df = (
        spark.read.schema(validated_df.schema).parquet(output_dir).drop("parsed_events")
    )
    return stored_df.filter(is_valid).drop(
        "outcome", "value", "reason"
    ), stored_df.filter(~is_valid).drop("outcome")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the batch topic and return each invalid message and event with its error reason."""
    messages = read_table(spark, data_dir, "batch_messages")
    _, quarantined_df = quarantine_messages(
        messages, new_output_path(spark, "validated-messages")
    )
    return quarantined_df.select("msg_partition", "msg_offset", "event_no", "reason")


def field_profile(messages: DataFrame) -> DataFrame:
    """Count JSON object payloads by top-level field name and JSON type.

    Parsing values as strings would lose the difference between ``1`` and ``"1"``, so every JSON string is
    first prefixed with ``s``. The type can then be inferred from the first character of the parsed value.
    """
    prefixed_json = regexp_replace(decode_payload(col("value")), _JSON_STRING, '"s$1"')
    parsed_df = with_parsed_json(
        messages, prefixed_json, MapType(StringType(), StringType())
    )
    objects = parsed_df.filter(
        col("parsed.whole") & all_not_null("parsed.object") & isnull("parsed.misfit")
    )
    names = map_keys("parsed.object")
    types = transform(map_values("parsed.object"), _json_type)
    schema_counts = materialize(
        objects.groupBy(names.alias("names"), types.alias("types")).count()
    )
    fields = schema_counts.select("*", posexplode("names").alias("position", "name"))
    is_last_occurrence = array_position(reverse("names"), col("name")) == size(
        "names"
    ) - col("position")
    group_keys = substr("name", lit(2)).alias("field_name"), get(
        "types", "position"
    ).alias("json_type")
    return (
        fields.filter(is_last_occurrence)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("messages"))
        .withColumn(
            "share", col("messages") / schema_counts.agg(F.sum("count")).scalar()
        )
        .withColumn("declared", col("field_name").isin(SHOP_EVENT.names))
    )


def _json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(ltrim(value, lit("-0123456789")) == "", "integer")
        .otherwise("fraction")
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the live topic's payloads and report drift from the declared schema."""
    return field_profile(read_table(spark, data_dir, "stream_messages"))


def offset_report(messages: DataFrame) -> DataFrame:
    """Report the offset range, missing offsets, payload size and producer retries per ``topic`` and partition.

    A retry is a message with the same payload as the previous one. Payloads are compared by SHA-256 digest to
    avoid shuffling them.
    """
    partition_keys = ["topic", "msg_partition"]
    offset = col("msg_offset")
    digest = unhex(sha2("value", 256)).alias("digest")
    digests = messages.select(
        *partition_keys, offset, octet_length("value").alias("bytes"), digest
    )
    lagged_df = with_previous(
        digests,
        partition_keys,
        ["msg_offset"],
        floor(offset / OFFSETS_PER_BLOCK),
        ["digest"],
    )
    return lagged_df.groupBy(*partition_keys).agg(
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("next_offset"),
        count("*").alias("messages"),
        (F.max(offset) + 1 - F.min(offset) - count("*")).alias("missing_offsets"),
        count_if(isnull("bytes")).alias("null_values"),
        zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        count_if(col("digest") == col("previous.digest")).alias("retries"),
    )


def write_next_offsets(report: DataFrame, path: str) -> None:
    """Write the report's ``next_offset`` values as the starting offsets for the next run."""
    offsets = {}
    for topic, partition, offset in report.select(
        "topic", "msg_partition", "next_offset"
    ).collect():
        offsets.setdefault(topic, {})[partition] = offset
    files.write_text(report.sparkSession, path, start_specification(offsets))


def topic_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets of both topics and save the starting offsets for the next run."""
    batch, live = (
        read_table(spark, data_dir, name).withColumn("topic", lit(name))
        for name in TOPICS
    )
    output_dir = new_output_path(spark, "offsets")
    report = materialize(offset_report(batch.unionByName(live)), f"{output_dir}/report")
    write_next_offsets(report, f"{output_dir}/next_offsets.json")
    return report
