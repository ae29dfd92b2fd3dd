"""Anomaly detection for hourly purchase counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from visitmart.functions.times import HOUR_MS, epoch_day, time_bucket
from visitmart.operators.events import all_not_null, is_buy
from visitmart.operators.metrics import HOUR_SECONDS
from visitmart.sources.tables import read_table

BASELINE_DAYS = 14
MIN_TRADING_DAYS = 7
MIN_BASELINE = 5
ANOMALY_FACTOR = 2.5


def detect_purchase_anomalies(events: DataFrame) -> DataFrame:
    """Classify each hour's purchase count against the trailing median for the same hour of day.

    Days without purchases are excluded from both the baseline and the output.
    """
    hour_of_day = pmod(time_bucket("timestamp", HOUR_MS), lit(24))
    purchase_events = events.filter(is_buy() & all_not_null("timestamp"))
    counts = purchase_events.groupBy(
        epoch_day("timestamp").alias("day"), hour_of_day.alias("hour")
    ).count()
    daily = counts.groupBy("day").agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour")
    )
    hourly = daily.withColumn("hour", explode(sequence(lit(0), lit(23))))
    hourly = hourly.withColumn(
        "purchases", zeroifnull(try_element_at("by_hour", "hour"))
    )

    window = Window.partitionBy("hour").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    has_enough_history = count("*").over(window) >= MIN_TRADING_DAYS
    hourly = hourly.withColumn(
        "baseline", when(has_enough_history, percentile("purchases", 0.5).over(window))
    )
    purchases = col("purchases")
    baseline = col("baseline")
    label = (
        when(baseline.isNull() | (baseline < MIN_BASELINE), "unknown")
        .when(purchases > ANOMALY_FACTOR * baseline, "spike")
        .when(ANOMALY_FACTOR * purchases < baseline, "drop")
        .otherwise("normal")
    )
    start_ts = (col("day") * 24 + col("hour")) * HOUR_SECONDS
    return hourly.select(
        start_ts.alias("start_ts"), purchases, baseline, label.alias("verdict")
    )


def hourly_purchase_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in hourly purchase counts, including hours with no purchases."""
    return detect_purchase_anomalies(read_table(spark, data_dir, "shop_visits"))
