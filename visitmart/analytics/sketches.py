"""Approximate reports using mergeable, bounded-size sketches. Each needs one scan and minimal shuffling."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_subtract,
    unix_millis,
    xxhash64,
)

from visitmart.functions.labels import normalize_label
from visitmart.functions.planning import collection_literal
from visitmart.functions.times import HOUR_MS, epoch_day_to_date, epoch_day, week_start
from visitmart.operators.events import all_not_null, is_buy, parse_stream_events
from visitmart.operators.visits import site_visits
from visitmart.operators.wide import feature_names
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize, new_output_path

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LATE_THRESHOLD_MS = 2 * HOUR_MS


def _prepare_categorised_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("uid", "category")).withColumn(
        "category", normalize_label("category")
    )


def _user_sketch() -> Column:
    # Hash the uid first: the sketch ignores empty strings, but an empty string is a valid uid.
    return hll_sketch_agg(xxhash64("uid"), SKETCH_PRECISION).alias("sketch")


def _expand_percentiles(df: DataFrame, col_names: list[str]) -> DataFrame:
    return df.withColumns(
        {name: col("percentiles")[i] for i, name in enumerate(col_names)}
    ).drop("percentiles")


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Compute the number of ``events`` and an HLL ``sketch`` of uids per epoch ``day`` and ``category``."""
    grouped = _prepare_categorised_events(
        events.filter(all_not_null("timestamp"))
    ).groupBy(epoch_day("timestamp").alias("day"), "category")
    return grouped.agg(count("*").alias("events"), _user_sketch())


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct visitors per category: daily, weekly, overall."""
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "all": lit(None),
    }
    periods = [
        struct(
            lit(grain).alias("grain"), epoch_day_to_date(start).alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    visitors = hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    exploded = sketches.select("*", inline(array(periods)))
    return exploded.groupBy("grain", "period_start", "category").agg(
        F.sum("events").alias("events"), visitors
    )


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and category, then compute all rollups from the sketches alone."""
    sketches = build_daily_visitor_sketches(read_table(spark, data_dir, "shop_visits"))
    return roll_up_visitors(
        materialize(sketches, new_output_path(spark, "visitor-sketches"))
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories.

    Users are first aggregated into one sketch per category, so only sketches are joined, one pair per output row.
    """
    sketches = materialize(
        _prepare_categorised_events(events).groupBy("category").agg(_user_sketch())
    )
    categories = collection_literal(
        feature_names(sketches.withColumnRenamed("category", "column_name")),
        "array<string>",
    )
    category_b = explode(
        F.filter(categories, lambda category: category > col("category_a"))
    )
    left_sketches = sketches.toDF("category_a", "sketch_a").withColumn(
        "category_b", category_b
    )
    pairs = left_sketches.join(sketches.toDF("category_b", "sketch_b"), "category_b")
    size_a = hll_sketch_estimate("sketch_a")
    size_b = hll_sketch_estimate("sketch_b")
    union_size = greatest(
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")), size_a, size_b
    )
    overlap_size = greatest(size_a + size_b - union_size, lit(0))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_users"),
        overlap_size.alias("both_users"),
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users any two shop categories share, for campaign planning."""
    return estimate_audience_overlap(read_table(spark, data_dir, "shop_visits"))


def estimate_price_quantiles(events: DataFrame) -> DataFrame:
    """Count purchases with a non-null price and estimate price percentiles per category."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    grouped = events.filter(is_buy() & all_not_null("item_price")).groupBy(
        normalize_label("category").alias("category")
    )
    percentiles = percentile_approx(
        "item_price", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return _expand_percentiles(
        grouped.agg(count("*").alias("purchases"), percentiles.alias("percentiles")),
        [*quantiles],
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of purchase prices in each category."""
    return estimate_price_quantiles(read_table(spark, data_dir, "shop_visits"))


def estimate_arrival_lag(messages: DataFrame) -> DataFrame:
    """Summarise the lag from event time to topic arrival per UTC arrival day. Only the percentiles are approximate."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    arrived_ms = unix_millis("arrived_at")
    lag = try_subtract(arrived_ms, "timestamp")
    grouped = parse_stream_events(messages, "arrived_at").groupBy(
        epoch_day_to_date(epoch_day(arrived_ms)).alias("arrival_day")
    )
    summary = grouped.agg(
        count("*").alias("events"),
        count_if(lag > LATE_THRESHOLD_MS).alias("late_events"),
        F.max(lag).alias("max_lag_ms"),
        percentile_approx(lag, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "percentiles"
        ),
    )
    return _expand_percentiles(summary, [*quantiles])


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag on the live topic, to help choose a streaming watermark delay."""
    return estimate_arrival_lag(read_table(spark, data_dir, "stream_messages"))


def find_heavy_hitter_sites(weblogs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy-hitter sites with their estimated visit counts.

    Every site with at least ``min_share`` of all visits is included, and none with less than half that share.
    A frequent-items sketch with ``16 / min_share`` counters has an error below ``min_share / 4``, so a
    threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = call_function(
        "approx_top_k", col("site"), lit(math.ceil(2 / min_share)), lit(num_counters)
    )
    summary = site_visits(weblogs).agg(
        top_k.alias("top"), count("*").alias("total_visits")
    )
    sites = summary.select(inline("top").alias("site", "visits"), "total_visits")
    return sites.filter(col("visits") >= 0.75 * min_share * col("total_visits"))


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites that dominate web traffic without keeping a count for every site."""
    return find_heavy_hitter_sites(read_table(spark, data_dir, "weblogs"))
