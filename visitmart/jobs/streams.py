"""Entry points for the streaming jobs."""

from pyspark.sql import SparkSession

from visitmart.jobs.parameters import Parameter, job, location, one_of, switch
from visitmart.learning import demographics
from visitmart.plans.transfer import read_source
from visitmart.schemas import WEBLOG_LINE
from visitmart.sources import files
from visitmart.sources.locations import sink_at, topic_at
from visitmart.sources.tables import stream_lines, stream_parquet
from visitmart.sources.topics import EARLIEST, MessageSink, Topic
from visitmart.sources.trees import EventTrees
from visitmart.streaming import hourly, landing, users
from visitmart.streaming.runtime import DEFAULT_INTERVAL, StreamRun, await_all

_CATCH_UP = "catch-up"
_RUN_PARAMS = [
    Parameter("checkpoint", "shared folder for the stream's checkpoint"),
    Parameter(
        "interval",
        f"trigger interval, or '{_CATCH_UP}' to stop at the input's end",
        DEFAULT_INTERVAL,
    ),
]
_STREAM_PARAMS = [
    Parameter("source", "location of the topic to read", convert=topic_at),
    Parameter(
        "start",
        "where a new checkpoint starts: 'earliest', 'latest' or offsets",
        EARLIEST,
    ),
    *_RUN_PARAMS,
]
_TABLE_DIR_PARAM = Parameter("output_dir", "folder of the table")

# Live table name -> (function that opens the table, function that starts the query updating it).
LIVE_TABLES = {
    "hourly": (hourly.hourly_table, hourly.serve_hourly_metrics),
    "hourly-deduplicated": (
        hourly.deduplicated_table,
        hourly.serve_deduplicated_metrics,
    ),
    "sliding-revenue": (hourly.sliding_table, hourly.serve_sliding_revenue),
    "item-counts": (users.item_count_table, users.serve_item_counts),
    "sessions": (users.session_table, users.serve_sessions),
    "conversions": (users.conversion_table, users.serve_conversions),
}
# Table name -> function that opens the table, for all streaming output tables.
STORED_TABLES = {
    **{name: open_table for name, (open_table, _) in LIVE_TABLES.items()},
    "on-time": hourly.on_time_table,
    "segment-revenue": hourly.segment_table,
    "web-counts": landing.web_count_table,
}


def _run(checkpoint: str, interval: str) -> StreamRun:
    return StreamRun(checkpoint, None if interval == _CATCH_UP else interval)


@job(
    "hourly-metrics",
    *_STREAM_PARAMS,
    Parameter(
        "sink", "location of the topic or folder for the messages", convert=sink_at
    ),
    Parameter(
        "watermark",
        "forget hours this far behind the newest event, such as '5 days'",
        None,
    ),
)
def hourly_metrics(
    spark: SparkSession,
    source: Topic,
    start: str,
    sink: MessageSink,
    watermark: str | None,
    **run: str,
) -> None:
    """Aggregate the live event topic into hourly revenue, visitors, purchases and average order value."""
    hourly.send_hourly_metrics(
        source.read_stream(spark, start), _run(**run), sink, watermark
    ).awaitTermination()


@job(
    "stream-split",
    *_STREAM_PARAMS,
    Parameter("output_dir", "folder for the buy and view trees"),
)
def stream_split(
    spark: SparkSession, source: Topic, start: str, output_dir: str, **run: str
) -> None:
    """Continuously append a topic's buy and view events to their partitioned datasets."""
    datasets = EventTrees(spark, output_dir)
    landing.split_continuously(
        source.read_stream(spark, start), _run(**run), datasets
    ).awaitTermination()


@job(
    "live-table",
    *_STREAM_PARAMS,
    Parameter("table", ", ".join(LIVE_TABLES), convert=one_of(LIVE_TABLES)),
    _TABLE_DIR_PARAM,
)
def live_table(
    spark: SparkSession,
    source: Topic,
    start: str,
    table: str,
    output_dir: str,
    **run: str,
) -> None:
    """Continuously update a keyed table from the live event topic."""
    open_table, start_query = LIVE_TABLES[table]
    start_query(
        source.read_stream(spark, start), _run(**run), open_table(spark, output_dir)
    ).awaitTermination()


@job(
    "on-time-metrics",
    *_STREAM_PARAMS,
    _TABLE_DIR_PARAM,
    Parameter("diverted_dir", "folder for the events that are not on time"),
)
def on_time_metrics(
    spark: SparkSession,
    source: Topic,
    start: str,
    output_dir: str,
    diverted_dir: str,
    **run: str,
) -> None:
    """Maintain hourly metrics for on-time events with bounded state, and route all other events to a side output."""
    messages = source.read_stream(spark, start)
    table = hourly.on_time_table(spark, output_dir)
    await_all(hourly.serve_on_time_metrics(messages, _run(**run), table, diverted_dir))


@job("segment-revenue", *_STREAM_PARAMS, location("client_profiles"), _TABLE_DIR_PARAM)
def segment_revenue(
    spark: SparkSession,
    source: Topic,
    start: str,
    client_profiles: str,
    output_dir: str,
    **run: str,
) -> None:
    """Maintain hourly revenue by gender and age band from the live topic and a startup snapshot of client profiles."""
    table = hourly.segment_table(spark, output_dir)
    with hourly.cached_client_profiles(
        read_source(spark, "client_profiles", client_profiles)
    ) as profiles:
        hourly.upsert_segment_revenue(
            source.read_stream(spark, start), _run(**run), table, profiles
        ).awaitTermination()


@job(
    "web-counts",
    Parameter("inbox_dir", "folder in which JSON lines web logs land"),
    location("domain_categories"),
    *_RUN_PARAMS,
    _TABLE_DIR_PARAM,
)
def web_counts(
    spark: SparkSession,
    inbox_dir: str,
    domain_categories: str,
    output_dir: str,
    **run: str,
) -> None:
    """Incrementally update the mart's web counts as web log files arrive in a landing directory."""
    domains = read_source(spark, "domain_categories", domain_categories)
    lines = stream_lines(spark, inbox_dir)
    table = landing.web_count_table(spark, output_dir)
    landing.serve_web_counts(lines, _run(**run), table, domains).awaitTermination()


@job(
    "gender-scores",
    Parameter(
        "inbox_dir", "folder in which Parquet files of numbered web log lines land"
    ),
    location("domain_categories"),
    Parameter("model_dir", "the model that 'train-gender' saved"),
    *_RUN_PARAMS,
    Parameter("output_dir", "folder for the scores"),
)
def gender_scores(
    spark: SparkSession,
    inbox_dir: str,
    domain_categories: str,
    model_dir: str,
    output_dir: str,
    **run: str,
) -> None:
    """Score incoming web log records, including anonymous ones, with a saved gender model."""
    lines = stream_parquet(spark, inbox_dir, WEBLOG_LINE)
    score_log = demographics.open_score_log(output_dir)
    domains = read_source(spark, "domain_categories", domain_categories)
    demographics.serve_gender_scores(
        lines, _run(**run), score_log, model_dir, domains
    ).awaitTermination()


@job(
    "export-table",
    Parameter("table", ", ".join(STORED_TABLES), convert=one_of(STORED_TABLES)),
    Parameter("table_dir", "folder in which the stream keeps the table"),
    Parameter("output_dir", "folder for the export"),
    Parameter("replace", "write over an earlier export", False, switch),
)
def export_table(
    spark: SparkSession, table: str, table_dir: str, output_dir: str, replace: bool
) -> None:
    """Export a streaming output table, as of its latest batch, to plain Parquet with one row per key."""
    stored_table = STORED_TABLES[table](spark, table_dir)
    with files.publishing(spark, output_dir, replace) as staging_dir:
        (
            users.get_current_sessions(stored_table)
            if table == "sessions"
            else stored_table.read()
        ).write.parquet(staging_dir)


JOBS = (
    hourly_metrics,
    stream_split,
    live_table,
    on_time_metrics,
    segment_revenue,
    web_counts,
    gender_scores,
    export_table,
)
