"""Hourly sales metrics computed from the live event topic."""

from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    max_by,
    timestamp_millis,
    try_multiply,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitmart.functions.labels import normalize_label
from visitmart.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    midnight_ms,
    time_bucket,
)
from visitmart.operators import metrics
from visitmart.operators.events import (
    all_not_null,
    is_buy,
    is_buy_or_view,
    is_view,
    parse_stream_events,
)
from visitmart.plans.mart import client_segments
from visitmart.schemas import CLIENT_PROFILE, SHOP_EVENT
from visitmart.sources.batch_log import BatchLog, message_folder
from visitmart.sources.keyed_table import KeyedTable
from visitmart.sources.serving_table import ServingTable
from visitmart.sources.tables import read_table, stream_table
from visitmart.sources.topics import MessageSink
from visitmart.streaming.replay import assign_batch_by_arrival, replay
from visitmart.streaming.runtime import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    StreamRun,
    create_available_now_run,
)
from visitmart.workspace import cached, new_output_path

MAX_LATE_MS = 2 * HOUR_MS
MAX_EARLY_MS = 5 * MINUTE_MS
SLIDE_MS = 15 * MINUTE_MS
SEGMENT_KEY = ("start_ts", "known", "gender", "age_cat")


def hourly_table(spark: SparkSession, path: str) -> ServingTable:
    """Return the serving table, with one row per hour. It is small, so every batch republishes it in full."""
    return ServingTable(spark, path, ["start_ts"])


def send_hourly_metrics(
    messages: DataFrame, run: StreamRun, sink: MessageSink, watermark: str | None = None
) -> StreamingQuery:
    """Send one JSON message with the current totals for each hour updated by a micro-batch."""
    hourly_df = metrics.hourly_metrics(parse_stream_events(messages), watermark)
    if isinstance(sink, BatchLog):
        run.check_output(messages.sparkSession, sink.path)
    return run.start(metrics.to_messages(hourly_df), sink.append, SMALL_STATE_CONF)


def serve_hourly_metrics(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Upsert the running hourly totals into ``table``."""
    return run.upsert(
        metrics.hourly_metrics(parse_stream_events(messages)), table, SMALL_STATE_CONF
    )


def get_latest_messages(sent_messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest parsed message per hour, plus ``extra_aggs`` computed over all of that hour's messages."""
    parsed_df = metrics.from_hourly_messages(sent_messages)
    latest_aggs = [
        max_by(name, "batch_id").alias(name)
        for name in parsed_df.drop("start_ts", "batch_id").columns
    ]
    return parsed_df.groupBy("start_ts").agg(*latest_aggs, *extra_aggs)


def is_on_time() -> Column:
    """Check whether the event time is within the allowed range of the message's arrival time, bounds inclusive."""
    arrived_us = unix_micros("arrived_at")
    bounds_us = arrived_us - MAX_LATE_MS * 1000, arrived_us + MAX_EARLY_MS * 1000
    return coalesce(
        try_multiply("timestamp", lit(1000)).between(*bounds_us), lit(False)
    )


def on_time_table(spark: SparkSession, path: str) -> ServingTable:
    """Return the table that accumulates on-time event metrics across batches, with one row per hour."""
    return ServingTable(
        spark, path, ["start_ts"], _sum_aggregations("revenue", "visitors", "purchases")
    )


def serve_on_time_metrics(
    messages: DataFrame, run: StreamRun, table: KeyedTable, diverted_dir: str
) -> list[StreamingQuery]:
    """Aggregate on-time events into an :func:`on_time_table` and write all other events to ``diverted_dir``.

    Lateness is measured against each message's own arrival time, and the stream keeps no state between batches. Every
    event is therefore either counted or diverted, regardless of the order in which topic partitions are read.
    """
    events = parse_stream_events(messages, "msg_partition", "msg_offset", "arrived_at")
    return [
        run.branch("totals").add_up(
            events.filter(is_on_time()), metrics.hourly_metrics, table
        ),
        run.branch("diverted")
        .writer(events.filter(~is_on_time()))
        .start(diverted_dir, "parquet"),
    ]


def _sum_aggregations(*columns: str) -> dict[str, Column]:
    """Build aggregations that merge sales totals across batches or groups: sum ``columns`` and recompute ``aov``."""
    return {
        **{name: F.sum(name) for name in columns},
        "aov": F.sum("revenue") / F.sum("purchases"),
    }


def deduplicate_events_and_visitors(events: DataFrame) -> DataFrame:
    """Emit each distinct event, and one ``marked_uid`` row per hour and uid, only in the batch where it first appears.

    This uses an aggregation because streaming ``dropDuplicates`` has no partial aggregation before the shuffle. It
    would skew a burst of redeliveries, or all marker rows of a shared account, onto a single task.
    """
    is_event = col("is_event")
    exploded_df = events.withColumn("is_event", explode(lit([True, False])))
    keys_df = exploded_df.filter(is_event | all_not_null("uid")).select(
        metrics.hour_start(),
        when(~is_event, col("uid")).alias("marked_uid"),
        *[when(is_event, col(name)).alias(name) for name in SHOP_EVENT.names],
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same when a batch is replayed.
    grouped = keys_df.withColumn("batch_time", current_timestamp()).groupBy(
        keys_df.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _aggregate_deduplicated_metrics(sightings: DataFrame) -> DataFrame:
    unique_visitors = count("marked_uid").alias("unique_visitors")
    return metrics.with_hour_end(
        sightings.groupBy("start_ts").agg(*metrics.sales_aggregates(), unique_visitors)
    )


def deduplicated_table(spark: SparkSession, path: str) -> ServingTable:
    """Return the table that accumulates deduplicated event and visitor metrics, with one row per hour."""
    merge_aggs = _sum_aggregations(
        "revenue", "visitors", "purchases", "unique_visitors"
    )
    return ServingTable(spark, path, ["start_ts"], merge_aggs)


def serve_deduplicated_metrics(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Maintain hourly totals with exact ``unique_visitors``, dropping duplicate events however late they arrive."""
    return run.add_up(
        deduplicate_events_and_visitors(parse_stream_events(messages)),
        _aggregate_deduplicated_metrics,
        table,
        LARGE_STATE_CONF,
    )


def sliding_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sliding window table, with one row per window and category."""
    return KeyedTable(spark, path, ["start_ts", "category"])


def serve_sliding_revenue(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Maintain views, purchases and revenue per category over one-hour windows that slide every 15 minutes."""
    events = (
        parse_stream_events(messages)
        .filter(is_buy_or_view())
        .withColumn("category", normalize_label("category"))
    )
    slide_offsets = explode(lit(list(range(HOUR_MS // SLIDE_MS))))
    window_start = (time_bucket("timestamp", SLIDE_MS) - col("steps_back")) * (
        SLIDE_MS // SECOND_MS
    )
    by_window = events.withColumn("steps_back", slide_offsets).groupBy(
        window_start.alias("start_ts"), "category"
    )
    count_aggs = count_if(is_view()).alias("views"), count_if(is_buy()).alias(
        "purchases"
    )
    return run.upsert(
        metrics.with_hour_end(by_window.agg(*count_aggs, metrics.revenue_or_zero())),
        table,
    )


def segment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that accumulates purchases and revenue across batches, with one row per hour and segment."""
    return KeyedTable(
        spark, path, SEGMENT_KEY, _sum_aggregations("purchases", "revenue")
    )


def cached_client_profiles(profiles: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache client profiles, partitioned and sorted by ``uid``, so batches do not reread, shuffle or sort them."""
    return cached(
        profiles.select(CLIENT_PROFILE.names)
        .repartition("uid")
        .sortWithinPartitions("uid")
    )


def segment_revenue(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue by hour, gender and age band. ``known`` flags buyers who have a profile."""
    by_buyer = events.filter(is_buy()).groupBy(metrics.hour_start(), "uid")
    buyer_totals_df = by_buyer.agg(
        count("*").alias("purchases"), F.sum("item_price").alias("revenue")
    )
    clients_df = client_segments(profiles).withColumn("known", lit(True))
    by_segment = (
        buyer_totals_df.join(clients_df, "uid", "left")
        .fillna({"known": False})
        .groupBy(*SEGMENT_KEY)
    )
    return by_segment.agg(
        *[
            agg.alias(name)
            for name, agg in _sum_aggregations("purchases", "revenue").items()
        ]
    )


def upsert_segment_revenue(
    messages: DataFrame, run: StreamRun, table: KeyedTable, profiles: DataFrame
) -> StreamingQuery:
    """Add each micro-batch's revenue per segment to ``table``.

    Pre-aggregating by buyer before the lookup, which a stream-static join cannot do, avoids skew from shared accounts
    and unidentified buyers once the profile table is too large to broadcast.
    """
    return run.add_up(
        parse_stream_events(messages),
        partial(segment_revenue, profiles=profiles),
        table,
    )


def hourly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live topic from the beginning and return the latest update message for each hour."""
    sink = message_folder(new_output_path(spark, "hourly-messages"))
    messages = stream_table(spark, data_dir, "stream_messages")
    send_hourly_metrics(
        messages, create_available_now_run(spark), sink
    ).awaitTermination()
    return get_latest_messages(sink.read(spark))


def hourly_metrics_restart(
    spark: SparkSession, data_dir: str, stop_at: date = date(2020, 10, 26)
) -> DataFrame:
    """Stream the topic up to ``stop_at``, restart from the checkpoint, and report which runs emitted each hour."""
    sink = message_folder(new_output_path(spark, "hourly-messages"))
    is_after_restart = col("arrived_at") >= timestamp_millis(lit(midnight_ms(stop_at)))
    last_batch_ids = []
    replay(
        read_table(spark, data_dir, "stream_messages"),
        is_after_restart.cast("int"),
        partial(send_hourly_metrics, sink=sink),
        runs=[[0], [1]],
        after_run=lambda: last_batch_ids.append(max(sink.batch_ids(spark), default=-1)),
    )
    in_first_run = col("batch_id") <= last_batch_ids[0]
    run_flags = bool_or(in_first_run).alias("sent_before"), bool_or(
        ~in_first_run
    ).alias("sent_after")
    return get_latest_messages(sink.read(spark), *run_flags)


def hourly_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in three batches into the serving table and return the table."""
    messages = read_table(spark, data_dir, "stream_messages")
    table = hourly_table(spark, new_output_path(spark, "hourly-metrics"))
    replay(
        messages,
        assign_batch_by_arrival(messages, 3),
        partial(serve_hourly_metrics, table=table),
        runs=[[0, 1, 2]],
    )
    return table.read()


def stream_hourly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in arrival order and return the hourly metrics of its on-time events."""
    messages = read_table(spark, data_dir, "stream_messages")
    table = on_time_table(spark, new_output_path(spark, "on-time-metrics"))
    job = partial(
        serve_on_time_metrics,
        table=table,
        diverted_dir=new_output_path(spark, "diverted-events"),
    )
    replay(messages, assign_batch_by_arrival(messages, 2), job, runs=[[0, 1]])
    return table.read()


def stream_hourly_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic with a restart halfway and return the hourly metrics of its deduplicated events."""
    messages = read_table(spark, data_dir, "stream_messages")
    table = deduplicated_table(spark, new_output_path(spark, "deduplicated-metrics"))
    replay(
        messages,
        assign_batch_by_arrival(messages, 2),
        partial(serve_deduplicated_metrics, table=table),
        runs=[[0], [1]],
    )
    return table.read()


def stream_sliding_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live topic from the beginning and return sliding window metrics per category."""
    table = sliding_table(spark, new_output_path(spark, "sliding-revenue"))
    messages = stream_table(spark, data_dir, "stream_messages")
    serve_sliding_revenue(
        messages, create_available_now_run(spark), table
    ).awaitTermination()
    return table.read()


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live topic from the beginning and return hourly revenue by gender and age band."""
    table = segment_table(spark, new_output_path(spark, "segment-revenue"))
    messages = stream_table(spark, data_dir, "stream_messages")
    with cached_client_profiles(
        read_table(spark, data_dir, "client_profiles")
    ) as profiles:
        upsert_segment_revenue(
            messages, create_available_now_run(spark), table, profiles
        ).awaitTermination()
    return table.read()
