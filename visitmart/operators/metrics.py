"""Sales metrics per period, shared by batch and streaming jobs.

``visitors`` counts events with a non-null uid, not distinct users. A metric with no contributing rows is
null rather than 0, and is omitted from the period's JSON message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    nullifzero,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from visitmart.functions.payloads import row_to_json
from visitmart.functions.times import HOUR_MS, SECOND_MS, ms_to_timestamp, time_bucket
from visitmart.operators.events import all_not_null, is_buy

HOURLY_MESSAGE_SCHEMA = "start_ts long, end_ts long, revenue long, visitors long, purchases long, aov double"
HOUR_SECONDS = HOUR_MS // SECOND_MS


def sales_aggregates() -> list[Column]:
    """Return the aggregates ``revenue``, ``visitors``, ``purchases`` and ``aov`` (average order value)."""
    revenue = F.sum(when(is_buy(), col("item_price")))
    visitors = nullifzero(count("uid"))
    purchases = nullifzero(count_if(is_buy()))
    return [
        revenue.alias("revenue"),
        visitors.alias("visitors"),
        purchases.alias("purchases"),
        (revenue / purchases).alias("aov"),
    ]


def revenue_or_zero() -> Column:
    """Return the ``revenue`` aggregate for reports that show 0 instead of null."""
    return zeroifnull(F.sum(when(is_buy(), col("item_price")))).alias("revenue")


def hour_start() -> Column:
    """Return ``start_ts``, the start of the event's UTC hour in epoch seconds."""
    return (time_bucket("timestamp", HOUR_MS) * HOUR_SECONDS).alias("start_ts")


def with_hour_end(df: DataFrame) -> DataFrame:
    """Add ``end_ts`` directly after ``start_ts``."""
    other_cols = [name for name in df.columns if name != "start_ts"]
    return df.select(
        "start_ts", (col("start_ts") + HOUR_SECONDS).alias("end_ts"), *other_cols
    )


def hourly_metrics(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Aggregate sales metrics per UTC hour. Hours are epoch-based, so DST changes neither merge nor skip one.

    By default, a stream counts every late event and keeps one state row per hour indefinitely. A ``watermark``
    such as ``"2 hours"`` evicts hours that are more than that far behind the latest event time.
    """
    if watermark is None:
        return with_hour_end(
            events.filter(all_not_null("timestamp"))
            .groupBy(hour_start())
            .agg(*sales_aggregates())
        )
    timestamped = events.withColumn("event_time", ms_to_timestamp(col("timestamp")))
    windows = timestamped.withWatermark("event_time", watermark).groupBy(
        window("event_time", "1 hour")
    )
    hourly = windows.agg(*sales_aggregates()).withColumn(
        "start_ts", unix_seconds("window.start")
    )
    return with_hour_end(hourly.drop("window"))


def to_messages(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message in the ``value`` column."""
    return df.select(row_to_json().alias("value"))


def from_hourly_messages(messages: DataFrame) -> DataFrame:
    """Parse the ``value`` of hourly messages back into columns, keeping any other columns."""
    other_cols = [name for name in messages.columns if name != "value"]
    return messages.select(
        inline(array(from_json("value", HOURLY_MESSAGE_SCHEMA))), *other_cols
    )
