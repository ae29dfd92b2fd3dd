"""Parse shop events from messages, derive their partition dates and filter them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, forall, inline, isnotnull, lit, when
from pyspark.sql.types import ArrayType

from visitmart.functions.labels import normalize_label
from visitmart.functions.payloads import decode_payload, with_parsed_json
from visitmart.functions.times import format_epoch_day, epoch_day, parse_epoch_day
from visitmart.schemas import BATCH_EVENT, BUY, SHOP_EVENT, BUY_VIEW_TYPES, VIEW


def is_buy() -> Column:
    """Match buy events. The comparison is exact: ``Buy`` and ``buy `` do not match."""
    return col("event_type") == BUY


def is_view() -> Column:
    return col("event_type") == VIEW


def is_buy_or_view() -> Column:
    """Match buy and view events."""
    return col("event_type").isin(*BUY_VIEW_TYPES)


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def is_before_cutoff(timestamp: Column, cutoff_ms: int) -> Column:
    """Match timestamps before ``cutoff_ms``. A null timestamp evaluates to false, never null."""
    return timestamp.isNotNull() & (timestamp < cutoff_ms)


def with_item(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``item_id`` and add its normalised value as ``item``."""
    return events.filter(all_not_null("item_id")).withColumn(
        "item", normalize_label("item_id")
    )


def with_event_array(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON array of event objects into ``events``, which is null for any other payload.

    A bare object is treated as a single-element array.
    """
    parsed_object = col("parsed.object")
    parsed_array = col("parsed.array")
    events = when(parsed_object.isNotNull(), array(parsed_object)).when(
        forall(parsed_array, isnotnull), parsed_array
    )
    return (
        with_parsed_json(
            messages, decode_payload(col("value")), BATCH_EVENT, ArrayType(BATCH_EVENT)
        )
        .withColumn("events", when(col("parsed.whole"), events))
        .drop("parsed")
    )


def batch_events(messages: DataFrame) -> DataFrame:
    """Explode JSON array messages into one row per event, dropping malformed messages."""
    return with_event_array(messages.select("value")).select(inline("events"))


def parse_stream_events(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per message that is a JSON event object with an integer timestamp, keeping ``passthrough_cols``."""
    parsed = with_parsed_json(messages, decode_payload(col("value")), SHOP_EVENT)
    return parsed.filter(
        col("parsed.whole") & all_not_null("parsed.object.timestamp")
    ).select(*passthrough_cols, "parsed.object.*")


def with_date_from_string_timestamp(events: DataFrame) -> DataFrame:
    """Add the UTC date of a string ``timestamp`` as the data column ``date`` and the partition column ``p_date``."""
    with_epoch_day = events.withColumn("date", parse_epoch_day(col("timestamp")))
    return with_epoch_day.withColumn("date", format_epoch_day(col("date"))).withColumn(
        "p_date", col("date")
    )


def with_partition_date(events: DataFrame) -> DataFrame:
    """Add the partition column ``p_date``, the UTC date of a numeric ``timestamp``."""
    return events.withColumn("p_date", format_epoch_day(epoch_day("timestamp")))
