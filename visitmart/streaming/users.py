"""Per-user tables updated incrementally from the live event topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnull,
    least,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitmart.functions.labels import item_column, normalize_label
from visitmart.functions.times import MINUTE_MS, time_bucket
from visitmart.operators.events import (
    all_not_null,
    is_buy,
    is_buy_or_view,
    is_view,
    parse_stream_events,
)
from visitmart.operators.metrics import revenue_or_zero
from visitmart.operators.sessions import (
    number_sessions,
    aggregate_partial_sessions,
    session_span,
)
from visitmart.sources.keyed_table import KeyedTable
from visitmart.sources.tables import read_table, stream_table
from visitmart.streaming.replay import assign_batch_by_arrival, replay
from visitmart.streaming.runtime import (
    LARGE_STATE_CONF,
    StreamRun,
    create_available_now_run,
)
from visitmart.workspace import new_output_path

CONVERSION_WINDOW_MS = 30 * MINUTE_MS
CONVERSION_BUCKET_MS = 5 * MINUTE_MS


def item_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the long-format user-item matrix table, which accumulates event counts across batches."""
    merge_aggs = {"event_count": F.sum("event_count"), "last_ms": F.max("last_ms")}
    return KeyedTable(spark, path, ["uid", "column_name"], merge_aggs)


def _count_items(events: DataFrame) -> DataFrame:
    grouped = events.filter(is_buy_or_view() & all_not_null("uid")).groupBy(
        "uid", item_column().alias("column_name")
    )
    return grouped.agg(
        count("*").alias("event_count"), F.max("timestamp").alias("last_ms")
    )


def serve_item_counts(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Add each micro-batch's buy and view counts per user and item to ``table``."""
    return run.add_up(parse_stream_events(messages), _count_items, table)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of partial sessions, which :func:`get_current_sessions` merges into full sessions."""
    return KeyedTable(spark, path, ["uid", "slot"])


def serve_sessions(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Maintain partial sessions per user and 30-minute bucket in the checkpointed state and in ``table``.

    However late it is, an event updates exactly one bucket, so a batch writes only changed rows and needs no
    retractions. Spark's session windows would have to drop late events or rewrite all sessions in every batch.
    """
    session_aggs = {
        "events": count("*"),
        "purchases": count_if(is_buy()),
        "revenue": revenue_or_zero(),
    }
    return run.upsert(
        aggregate_partial_sessions(parse_stream_events(messages), session_aggs),
        table,
        LARGE_STATE_CONF,
    )


def get_current_sessions(table: KeyedTable) -> DataFrame:
    """Return the sessions as of the latest batch. A late event that bridges a gap merges the two adjacent sessions."""
    by_session = number_sessions(table.read()).groupBy("uid", "session_no")
    sum_aggs = [F.sum(name).alias(name) for name in ("events", "purchases", "revenue")]
    return by_session.agg(*session_span(), *sum_aggs).drop("session_no")


def conversion_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-view conversion table. Later batches can set ``bought_ms`` or move it earlier, never clear it."""
    merge_aggs = {"bought_ms": F.min("bought_ms"), "abandoned": bool_and("abandoned")}
    return KeyedTable(
        spark,
        path,
        ["msg_partition", "msg_offset", "uid", "item", "viewed_ms"],
        merge_aggs,
    )


def _bucket_views_and_buys(messages: DataFrame) -> DataFrame:
    """Collect views, buy times and the earliest later buy in the conversion window per user, item and time bucket."""
    events = parse_stream_events(messages, "msg_partition", "msg_offset").filter(
        is_buy_or_view() & all_not_null("uid", "item_id")
    )
    event_ms = col("timestamp")
    event_bucket = time_bucket("timestamp", CONVERSION_BUCKET_MS)
    first_bucket = event_bucket - when(
        is_buy(), CONVERSION_WINDOW_MS // CONVERSION_BUCKET_MS
    ).otherwise(0)
    bucketed_df = events.withColumn(
        "slot", explode(sequence(first_bucket, event_bucket))
    )
    is_event_bucket = col("slot") == event_bucket
    view_struct = struct("msg_partition", "msg_offset", event_ms.alias("viewed_ms"))
    return bucketed_df.groupBy(
        "uid", normalize_label("item_id").alias("item"), "slot"
    ).agg(
        collect_list(when(is_view(), view_struct)).alias("views"),
        collect_set(when(is_buy() & is_event_bucket, event_ms)).alias("buys"),
        F.min(when(~is_event_bucket, event_ms)).alias("next_buy"),
    )


def _label_view_conversions(slots: DataFrame) -> DataFrame:
    viewed_ms = col("viewed_ms")
    first_buy_ms = least(
        array_min(F.filter("buys", lambda buy_ms: buy_ms >= viewed_ms)), "next_buy"
    )
    bought_ms = when(
        first_buy_ms - viewed_ms <= CONVERSION_WINDOW_MS, first_buy_ms
    ).alias("bought_ms")
    views_df = slots.select("uid", "item", "buys", "next_buy", inline("views"))
    conversions_df = views_df.select(
        "msg_partition", "msg_offset", "uid", "item", viewed_ms, bought_ms
    )
    return conversions_df.withColumn("abandoned", isnull("bought_ms"))


def serve_conversions(
    messages: DataFrame, run: StreamRun, table: KeyedTable
) -> StreamingQuery:
    """Maintain each view's conversion status in ``table``, updating it when a matching buy arrives, however late.

    A stream-stream join would pair every view with every nearby buy and could only report abandoned views by dropping
    late events. Instead, state is keyed by user, item and time bucket, and a batch updates only the keys affected by
    its events. Each state entry holds a few minutes of one user's activity on one item.
    """
    return run.add_up(
        _bucket_views_and_buys(messages),
        _label_view_conversions,
        table,
        LARGE_STATE_CONF,
    )


def stream_user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in three batches into the user-item count table and return the table."""
    messages = read_table(spark, data_dir, "stream_messages")
    table = item_count_table(spark, new_output_path(spark, "item-counts"))
    replay(
        messages,
        assign_batch_by_arrival(messages, 3),
        partial(serve_item_counts, table=table),
        runs=[[0, 1, 2]],
    )
    return table.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in two batches and return all sessions, including open ones."""
    messages = read_table(spark, data_dir, "stream_messages")
    table = session_table(spark, new_output_path(spark, "sessions"))
    replay(
        messages,
        assign_batch_by_arrival(messages, 2),
        partial(serve_sessions, table=table),
        runs=[[0, 1]],
    )
    return get_current_sessions(table)


def stream_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live topic from the beginning and return each view with its matching buy, if any."""
    table = conversion_table(spark, new_output_path(spark, "conversions"))
    messages = stream_table(spark, data_dir, "stream_messages")
    serve_conversions(
        messages, create_available_now_run(spark), table
    ).awaitTermination()
    return table.read()
