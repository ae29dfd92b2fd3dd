"""Jobs that read from the operational stores: the search index, the wide-column store and the message broker.

Each store is configured through ``spark.visitmart.store.<table>``, a location that includes its connection
and consistency options. Tables without a configured store fall back to the source table directory.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64, zeroifnull

from visitmart.operators import wide
from visitmart.plans import mart
from visitmart.plans.raw_weblogs import read_weblog_files
from visitmart.plans.split import split_topic
from visitmart.schemas import MESSAGE, TABLES
from visitmart.sources import files
from visitmart.sources.locations import store_at, topic_at
from visitmart.sources.stores import IndexExport, Store
from visitmart.sources.tables import read_table, table_path
from visitmart.sources.topics import BROKER_FORMAT, KafkaTopic, Topic
from visitmart.sources.trees import EventTrees
from visitmart.streaming.hourly import hourly_table, serve_hourly_metrics
from visitmart.streaming.runtime import StreamRun
from visitmart.workspace import materialize, new_output_path

LOCATION_SETTING = "spark.visitmart.store."
OPERATIONAL_TABLES = (
    "shop_visits",
    "client_profiles",
    "batch_messages",
    "stream_messages",
)
JOB_INPUTS = {
    "shop_mart": ("shop_visits", "client_profiles"),
    "event_split": ("batch_messages",),
    "hourly_metrics": ("stream_messages",),
}


def configured_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the source location of each operational table for this session."""
    return {
        name: spark.conf.get(LOCATION_SETTING + name, table_path(data_dir, name))
        for name in OPERATIONAL_TABLES
    }


def _resolve_source(name: str, location: str) -> Store | IndexExport | Topic:
    return topic_at(location) if TABLES[name] == MESSAGE else store_at(location)


def get_source_format(name: str, location: str) -> str:
    """Return the data source used to read a table: a connector name or a file format."""
    source = _resolve_source(name, location)
    if isinstance(source, Topic):
        return BROKER_FORMAT if isinstance(source, KafkaTopic) else "parquet"
    return source.format


def read_source(
    spark: SparkSession, name: str, location: str, rejected_dir: str | None = None
) -> DataFrame:
    """Read the source table ``name`` from ``location`` and validate it against its declared schema.

    For JSON Lines web logs, malformed lines are counted in a warning and written to ``rejected_dir`` if given.
    """
    source = _resolve_source(name, location)
    if isinstance(source, Topic):
        return source.read(spark)
    if not (
        name == "weblogs" and isinstance(source, Store) and source.format == "json"
    ):
        return source.read(spark, TABLES[name])
    weblogs = read_weblog_files(spark, source)
    if rejected_count := (
        weblogs.set_rejected_aside(rejected_dir)
        if rejected_dir
        else weblogs.rejected.count()
    ):
        logging.getLogger(__name__).warning(
            "%d lines of %s are no JSON objects", rejected_count, source.resource
        )
    return weblogs.records


def run_jobs_on_stores(
    spark: SparkSession, locations: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Run each store's downstream job, write the outputs under ``output_dir`` and return them.

    The search index and client profiles feed the shop columns of the client mart (returned in long format). The
    batch topic feeds the event trees. The live topic is streamed up to its latest offsets into the hourly metrics table.
    """
    profiles, events = (
        read_source(spark, name, locations[name])
        for name in ("client_profiles", "shop_visits")
    )
    with mart.wide_clients(
        mart.client_segments(profiles), mart.shop_hits(events)
    ) as mart_df:
        shop_mart = materialize(mart_df, f"{output_dir}/shop_mart")

    trees = EventTrees(spark, f"{output_dir}/trees")
    split_topic(topic_at(locations["batch_messages"]), trees)

    metrics_table = hourly_table(spark, f"{output_dir}/hourly_metrics")
    live_messages = topic_at(locations["stream_messages"]).read_stream(spark)
    serve_hourly_metrics(
        live_messages,
        StreamRun(f"{output_dir}/checkpoint", interval=None),
        metrics_table,
    ).awaitTermination()
    return {
        "shop_mart": wide.unpivot_cells(shop_mart, mart.CLIENT_COLUMNS),
        "event_split": trees.read(),
        "hourly_metrics": metrics_table.read(),
    }


def external_store_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart, event split and hourly streaming jobs against the configured stores and summarise their output.

    Returns one row per ``job`` with its ``stored_rows``, the ``identified_events`` those rows represent, and the
    source formats in ``read_from`` (``parquet`` when no store is configured).
    """
    locations = configured_locations(spark, data_dir)
    identified_counts = {
        "shop_mart": F.sum("n"),
        "event_split": count("uid"),
        "hourly_metrics": F.sum("visitors"),
    }
    reports = []
    for job, output_df in run_jobs_on_stores(
        spark, locations, new_output_path(spark, "store-jobs")
    ).items():
        formats = ", ".join(
            sorted(
                {get_source_format(name, locations[name]) for name in JOB_INPUTS[job]}
            )
        )
        reports.append(
            output_df.agg(
                lit(job), count("*"), zeroifnull(identified_counts[job]), lit(formats)
            )
        )
    return reduce(DataFrame.union, reports).toDF(
        "job", "stored_rows", "identified_events", "read_from"
    )


def _row_hashes(df: DataFrame, name: str, side: str) -> DataFrame:
    digest = xxhash64(*TABLES[name].names).cast("decimal(20, 0)")
    return df.select(
        lit(name).alias("table_name"), lit(side).alias("side"), digest.alias("digest")
    )


def land_sources(
    spark: SparkSession, locations: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Copy each source into ``data_dir`` atomically and return a lazy reconciliation report.

    Evaluating the report rereads each source and its copy to get their row counts and an ``in_sync`` flag based on
    an order-independent checksum. A store that has changed since the copy is reported as out of sync.
    """
    hash_dfs = []
    for name, location in locations.items():
        source_df = read_source(spark, name, location)
        with files.publishing(spark, table_path(data_dir, name)) as staging_path:
            source_df.write.parquet(staging_path)
        hash_dfs += [
            _row_hashes(source_df, name, "source"),
            _row_hashes(read_table(spark, data_dir, name), name, "landed"),
        ]

    def get_digest(side: str) -> Column:
        return when(col("side") == side, col("digest"))

    return (
        reduce(DataFrame.union, hash_dfs)
        .groupBy("table_name")
        .agg(
            count(get_digest("source")).alias("source_rows"),
            count(get_digest("landed")).alias("landed_rows"),
            F.sum(get_digest("source"))
            .eqNullSafe(F.sum(get_digest("landed")))
            .alias("in_sync"),
        )
    )


def source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the configured stores to Parquet to avoid scanning them repeatedly, and reconcile the copies."""
    return land_sources(
        spark, configured_locations(spark, data_dir), new_output_path(spark, "landing")
    )
