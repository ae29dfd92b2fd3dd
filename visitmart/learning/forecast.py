"""Forecast hourly purchases per category for the coming week."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    percentile,
    pmod,
    posexplode,
    zeroifnull,
)

from visitmart.functions.labels import normalize_label
from visitmart.functions.planning import collection_literal
from visitmart.functions.times import HOUR_MS, WEEK_MS, midnight_ms, time_bucket
from visitmart.operators.events import all_not_null, is_buy
from visitmart.operators.metrics import HOUR_SECONDS
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize

WEEK_HOURS = WEEK_MS // HOUR_MS
# Age at which a day has about half the weight of yesterday. Weights keep decaying with age but never reach 0.
HALF_LIFE_DAYS = 28


def _recency_weight() -> Column:
    """Return the time-decay weight for ``hour``, an offset from the cutoff."""
    return 1 / (1 + F.pow(floor(col("hour") / 24) / HALF_LIFE_DAYS, 2))


def _estimate_weekly_profile(history: DataFrame) -> np.ndarray:
    """Estimate purchases for each hour of the week from the historical ``count`` per ``hour``.

    Each weekday's level is the weighted median over its days with sales, which is robust to spikes and outages. The
    hour-of-day distribution is pooled across all days.
    """
    daily_counts = history.groupBy((col("hour") - pmod("hour", 24)).alias("hour")).agg(
        F.sum("count").alias("count")
    )
    weighted_median = percentile("count", 0.5, ceil(1e6 * _recency_weight()))
    with_weekday = daily_counts.withColumn("weekday", pmod(floor(col("hour") / 24), 7))
    medians = dict(with_weekday.rollup("weekday").agg(weighted_median).collect())
    levels = [medians.get(weekday, medians.get(None, 0)) for weekday in range(7)]
    hourly_totals = dict(
        history.groupBy(pmod("hour", 24))
        .agg(F.sum(col("count") * _recency_weight()))
        .collect()
    )
    return np.outer(
        levels, [hourly_totals.get(hour, 0) for hour in range(24)]
    ).ravel() / (sum(hourly_totals.values()) or 1)


def forecast_purchases(events: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` purchases per category and hour for the week starting at ``cutoff``.

    Individual categories are too sparse to estimate their own seasonality, so the shop-wide weekly profile is
    allocated by each category's share of sales. The full history is used, weighted by recency.
    """
    cutoff_hour = midnight_ms(cutoff) // HOUR_MS
    purchases = events.filter(
        is_buy()
        & all_not_null("category")
        & (col("timestamp") < midnight_ms(cutoff) + WEEK_MS)
    )
    hour_offset = (time_bucket("timestamp", HOUR_MS) - cutoff_hour).alias("hour")
    hourly_counts = materialize(
        purchases.groupBy(
            normalize_label("category").alias("category"), hour_offset
        ).count()
    )
    history = hourly_counts.filter("hour < 0")
    weighted_sales = F.sum(col("count") * _recency_weight())
    weekly_profile = posexplode(
        collection_literal(_estimate_weekly_profile(history).tolist(), "array<double>")
    ).alias("hour", "typical")
    shares = history.groupBy("category").agg(
        (weighted_sales / lit(history.agg(weighted_sales).first()[0])).alias("share")
    )
    return (
        shares.select("*", weekly_profile)
        .join(hourly_counts, ["category", "hour"], "left")
        .select(
            "category",
            ((col("hour").cast("bigint") + cutoff_hour) * HOUR_SECONDS).alias(
                "start_ts"
            ),
            zeroifnull("count").alias("actual"),
            (col("share") * col("typical")).alias("forecast"),
        )
    )


def hourly_purchase_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 5, 4)
) -> DataFrame:
    """Forecast each category's purchases for every hour of the coming week."""
    return forecast_purchases(read_table(spark, data_dir, "shop_visits"), cutoff)
