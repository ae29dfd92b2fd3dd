"""Reports on shop user behaviour over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    when,
    zeroifnull,
)

from visitmart.functions.labels import normalize_label
from visitmart.functions.times import (
    MINUTE_MS,
    epoch_day_to_date,
    epoch_day,
    week_start,
)
from visitmart.operators.events import all_not_null, is_buy, is_view
from visitmart.operators.metrics import revenue_or_zero
from visitmart.operators.ranking import with_range_partitioned_prefix_sum
from visitmart.operators.sequences import assign_overlapping_blocks
from visitmart.operators.sessions import (
    number_sessions,
    aggregate_partial_sessions,
    session_span,
)
from visitmart.schemas import SHOP_DOCUMENT, SHOP_EVENT
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize, new_output_path

ACTIVITY_WINDOWS = (1, 7, 28)
RFM_BUCKETS = 5
RFM_SCORE_COLUMNS = {
    "last_buy_ms": "recency_score",
    "purchases": "frequency_score",
    "spend": "monetary_score",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its smallest ``doc_id`` and its occurrence count as ``copies``."""
    deduped = events.groupBy(SHOP_EVENT.names).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return deduped.select(*SHOP_DOCUMENT.names, "copies")


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the shop events. Duplicates would inflate counts in the mart and the matrix."""
    return materialize(
        deduplicate_events(read_table(spark, data_dir, "shop_visits")),
        new_output_path(spark, "events"),
    )


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, with its start and end times, event counts, revenue and distinct item count.

    Each partial session stores its items as a set, so the data per user is bounded by the catalogue size and
    the length of the history, regardless of the user's event count.
    """
    metrics = {
        "events": count("*"),
        "views": count_if(is_view()),
        "purchases": count_if(is_buy()),
        "revenue": revenue_or_zero(),
    }
    partial_sessions = aggregate_partial_sessions(
        events, {**metrics, "items": collect_set(normalize_label("item_id"))}
    )
    exploded = number_sessions(partial_sessions).select(
        "*", posexplode_outer("items").alias("item_no", "item")
    )
    is_first_item = zeroifnull("item_no") == 0
    return exploded.groupBy("uid", "session_no").agg(
        *session_span(),
        *[F.sum(when(is_first_item, col(name))).alias(name) for name in metrics],
        count_distinct("item").alias("distinct_items"),
    )


def shop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut each user's shop events into sessions at gaps of more than 30 minutes."""
    return sessions(read_table(spark, data_dir, "shop_visits"))


def compute_peak_rates(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Return each uid's peak event count in a sliding window of ``window_ms``, and when it was first reached.

    Events are counted per millisecond and partitioned into blocks ten windows long, each with a copy of the
    preceding window. A window's count is the difference of two running sums, so its cost does not grow with
    the burst size.
    """
    valid_events = events.filter(all_not_null("uid", "timestamp"))
    event_ts = col("timestamp")
    counts_per_ms = assign_overlapping_blocks(
        valid_events.groupBy("uid", "timestamp").count(),
        "timestamp",
        window_ms,
        10 * window_ms,
    )
    # Clamp the timestamp so the window start cannot overflow if a producer sends the minimum 64-bit integer.
    block_window = Window.partitionBy("uid", "block").orderBy(
        greatest(event_ts, lit(window_ms - 2**63))
    )

    def running_count(offset_ms: int) -> Column:
        return zeroifnull(
            F.sum("count").over(
                block_window.rangeBetween(Window.unboundedPreceding, offset_ms)
            )
        )

    rates = counts_per_ms.withColumn(
        "load", running_count(0) - running_count(-window_ms)
    ).filter(~col("is_context"))
    rate_stats = rates.groupBy("uid", "load").agg(
        F.min(event_ts).alias("first_ms"), F.sum("count").alias("count")
    )
    peak_aggs = F.max("load").alias("peak_events"), max_by("first_ms", "load").alias(
        "peak_ms"
    )
    peaks = materialize(
        rate_stats.groupBy("uid").agg(*peak_aggs, F.sum("count").alias("events"))
    )
    return peaks.withColumn(
        "event_share", col("events") / peaks.agg(F.sum("events")).scalar()
    )


def burst_visitors(spark: SparkSession, data_dir: str, min_peak: int = 20) -> DataFrame:
    """Detect bots and shared accounts: uids with at least ``min_peak`` events in a one-minute sliding window."""
    return compute_peak_rates(read_table(spark, data_dir, "shop_visits")).filter(
        col("peak_events") >= min_peak
    )


def active_users(events: DataFrame) -> DataFrame:
    """Count new users and exact distinct users over the trailing 1, 7 and 28 days, for each day with events.

    On each report day, a user is counted only through their most recent active day. Each active day is assigned
    the number of days it remains the most recent, and user counts are aggregated before these intervals are
    exploded into days.
    """
    user_days = (
        events.filter(all_not_null("uid", "timestamp"))
        .select("uid", epoch_day("timestamp").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("uid").orderBy("day")
    duration_days = least(
        lead("day").over(user_window) - col("day"), lit(max(ACTIVITY_WINDOWS))
    )
    intervals = user_days.select(
        "day",
        duration_days.alias("lasts"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    days_since_active = col("age")
    user_counts = intervals.groupBy(intervals.columns).count()
    user_counts = user_counts.withColumn(
        "age", explode(sequence(lit(0), col("lasts") - 1))
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    per_day = user_counts.groupBy(
        epoch_day_to_date(col("day") + days_since_active).alias("event_day")
    ).agg(
        *[
            count_users_if(days_since_active < days).alias(f"users_{days}d")
            for days in ACTIVITY_WINDOWS
        ],
        count_users_if((days_since_active == 0) & col("is_first")).alias("new_users"),
    )
    return per_day.filter(col("users_1d") > 0)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop's rolling 1-day, 7-day and 28-day active users for each day."""
    return active_users(read_table(spark, data_dir, "shop_visits"))


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Group users by the week of their first event and count how many are active in each later week."""
    week = week_start(epoch_day("timestamp")).alias("week")
    user_weeks = (
        events.filter(all_not_null("uid", "timestamp")).select("uid", week).distinct()
    )
    grouped = user_weeks.withColumn(
        "cohort", F.min("week").over(Window.partitionBy("uid"))
    ).groupBy("cohort", "week")
    # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return grouped.count().select(
        epoch_day_to_date(col("cohort")).alias("cohort_week"),
        ((col("week") - col("cohort")) / 7).try_cast("int").alias("weeks_since"),
        col("count").alias("active_users"),
        cohort_size.alias("cohort_size"),
        (col("count") / cohort_size).alias("retention"),
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new shop users. Weeks start on Monday, UTC."""
    return compute_cohort_retention(read_table(spark, data_dir, "shop_visits"))


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer's last purchase time, purchase count and spend by the share of buyers with a lower value.

    Distinct values are ranked in parallel across range partitions. Only the minimum value for each score (at
    most fifteen thresholds in total) is collected to the driver, and buyers are scored against those thresholds.
    """
    grouped = events.filter(is_buy() & all_not_null("uid", "timestamp")).groupBy("uid")
    spend = zeroifnull(F.sum("item_price")).alias("spend")
    buyers = materialize(
        grouped.agg(
            F.max("timestamp").alias("last_buy_ms"),
            count("*").alias("purchases"),
            spend,
        )
    )
    value_counts = (
        buyers.unpivot([], list(RFM_SCORE_COLUMNS), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_range_partitioned_prefix_sum(
        value_counts, ["measure"], ["value"], col("count")
    )
    score_buckets = ranked.groupBy(
        "measure", expr(f"1 + {RFM_BUCKETS} * total_before div key_total")
    )
    thresholds = sorted(score_buckets.agg(F.min("value")).collect(), reverse=True)

    def compute_score(measure: str) -> Column:
        cases = [
            when(col(measure) >= min_value, score)
            for name, score, min_value in thresholds
            if name == measure
        ]
        return coalesce(*cases, lit(1))

    return buyers.withColumns(
        {
            column: compute_score(measure)
            for measure, column in RFM_SCORE_COLUMNS.items()
        }
    )


def client_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(read_table(spark, data_dir, "shop_visits"))
