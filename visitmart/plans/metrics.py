"""Batch jobs for sales metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitmart.functions.times import epoch_day_to_date, local_day, local_midnight
from visitmart.operators.events import all_not_null, parse_stream_events
from visitmart.operators.metrics import (
    from_hourly_messages,
    hourly_metrics,
    to_messages,
    sales_aggregates,
)
from visitmart.sources.batch_log import BatchLog, message_folder
from visitmart.sources.tables import read_table
from visitmart.sources.topics import MessageSink
from visitmart.workspace import new_output_path

SHOP_TIME_ZONE = "Europe/London"


def send_hourly_history(events: DataFrame, sink: MessageSink) -> None:
    """Send one metrics message per hour of ``events``, in the same format as the hourly stream."""
    if isinstance(sink, BatchLog) and sink.batch_ids(events.sparkSession):
        raise FileExistsError(f"{sink.path} already holds messages")
    sink.append(to_messages(hourly_metrics(events)), batch_id=0)


def daily_metrics(events: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate sales metrics by calendar day in ``time_zone``. DST transition days are 23 or 25 hours long."""
    day = col("day")
    daily_df = events.groupBy(local_day(col("timestamp"), time_zone).alias("day")).agg(
        *sales_aggregates()
    )
    return daily_df.filter(all_not_null("day")).select(
        epoch_day_to_date(day).alias("local_day"),
        local_midnight(day, time_zone).alias("start_ts"),
        local_midnight(day + 1, time_zone).alias("end_ts"),
        *daily_df.columns[1:],
    )


def parsed_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the live topic's events as its consumers do, keeping each message's partition and offset."""
    return parse_stream_events(
        read_table(spark, data_dir, "stream_messages"), "msg_partition", "msg_offset"
    )


def topic_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live topic's hourly metrics in batch, for reconciliation with the streaming output."""
    return hourly_metrics(
        parse_stream_events(read_table(spark, data_dir, "stream_messages"))
    )


def hourly_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly metrics messages for the full shop history and return the parsed messages."""
    sink = message_folder(new_output_path(spark, "hourly-messages"))
    send_hourly_history(read_table(spark, data_dir, "shop_visits"), sink)
    return from_hourly_messages(sink.read(spark).select("value"))


def daily_metrics_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Compute the live topic's daily metrics in the shop's local time zone."""
    return daily_metrics(
        parse_stream_events(read_table(spark, data_dir, "stream_messages")), time_zone
    )
