"""Streaming versions of the event split and the data mart's web visit counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from visitmart.operators.joins import Lookup
from visitmart.operators.visits import (
    filter_identified_users,
    parse_weblog_lines,
    site_visits,
    web_column_lookup,
)
from visitmart.operators.wide import count_cells
from visitmart.plans.split import dated_events
from visitmart.sources.keyed_table import KeyedTable
from visitmart.sources.tables import read_table
from visitmart.sources.trees import EventTrees
from visitmart.streaming.replay import (
    assign_batch_by_arrival,
    assign_range_bucket,
    replay,
)
from visitmart.streaming.runtime import StreamRun
from visitmart.workspace import new_output_path


def split_continuously(
    messages: DataFrame, run: StreamRun, trees: EventTrees
) -> StreamingQuery:
    """Append each micro-batch's buys and views to the partitioned event datasets. Replaying a batch is idempotent."""

    def append_batch(events: DataFrame, batch_id: int) -> None:
        trees.append(events, f"{run.stream_id(trees.spark)}-{batch_id}")

    return run.start(dated_events(messages), append_batch)


def web_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the long-format table that accumulates the data mart's web visit counts across batches."""
    return KeyedTable(
        spark, path, ["uid", "column_name"], {"visit_count": F.sum("visit_count")}
    )


def _count_web_visits(lines: DataFrame, columns: Lookup) -> DataFrame:
    visits = site_visits(
        filter_identified_users(parse_weblog_lines(lines.toDF("line")))
    )
    return count_cells(columns.join(visits)).withColumnRenamed("n", "visit_count")


def serve_web_counts(
    lines: DataFrame, run: StreamRun, table: KeyedTable, domains: DataFrame
) -> StreamingQuery:
    """Add the visits in a text stream of raw web log lines to the per-user category counts in ``table``."""
    return run.add_up(
        lines, partial(_count_web_visits, columns=web_column_lookup(domains)), table
    )


def stream_split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batch topic in three batches with one restart and read back the partitioned event datasets."""
    messages = read_table(spark, data_dir, "batch_messages")
    datasets = EventTrees(spark, new_output_path(spark, "trees"))
    replay(
        messages,
        assign_batch_by_arrival(messages, 3),
        partial(split_continuously, trees=datasets),
        runs=[[0, 1], [2]],
    )
    return datasets.read()


def stream_web_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the web logs as text files in two batches, with a restart in between, and return the visit counts."""
    lines = read_table(spark, data_dir, "weblog_lines")
    table = web_count_table(spark, new_output_path(spark, "web-counts"))
    job = partial(
        serve_web_counts,
        table=table,
        domains=read_table(spark, data_dir, "domain_categories"),
    )
    replay(
        lines,
        assign_range_bucket(lines, col("line_id"), 2),
        job,
        runs=[[0], [1]],
        as_text="line",
    )
    return table.read()
