"""Predict next-week purchase propensity from the recency and frequency of each user's visits and purchases."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    log1p,
    when,
)

from visitmart.functions.times import DAY_MS, WEEK_MS, epoch_day, midnight_ms
from visitmart.learning.training import fit_logistic, with_probabilities
from visitmart.operators.events import all_not_null, is_buy
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize

LOOKBACK_DAYS = (7, 28)


def _rfm_aggregates(days_ago: Column) -> list[Column]:
    """Return log-scaled recency, frequency and volume aggregates, with ``days_ago`` counted back from the cutoff."""
    days_before_cutoff = when(days_ago > 0, days_ago)
    aggregates = [
        least(F.min(days_before_cutoff), lit(max(LOOKBACK_DAYS))),
        least(F.max(days_before_cutoff), lit(max(LOOKBACK_DAYS))),
    ]
    for window_days in LOOKBACK_DAYS:
        in_window = days_ago.between(1, window_days)
        aggregates += [
            count_if(in_window),
            count_if(in_window & (col("purchases") > 0)),
        ]
        aggregates += [
            F.sum(when(in_window, col(name)).otherwise(0))
            for name in ("events", "purchases")
        ]
    return [log1p(aggregate) for aggregate in aggregates]


def _build_examples_at_cutoff(daily_activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build historical ``features`` and a next-week ``bought`` label for users active before ``cutoff_day``."""
    days_ago = cutoff_day - col("day")
    users = daily_activity.groupBy("uid").agg(
        F.sum(when(days_ago > 0, col("purchases"))).alias("past_purchases"),
        bool_or(days_ago.between(-6, 0) & (col("purchases") > 0)).alias("bought"),
        array_to_vector(array(_rfm_aggregates(days_ago))).alias("features"),
    )
    return users.filter(all_not_null("past_purchases"))


def predict_purchase_probabilities(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each known user's purchase probability ``p_buy`` and outcome ``bought`` for the week from ``cutoff``.

    The model is trained with a cutoff one week earlier, so all training labels are known before ``cutoff``.
    """
    user_events = events.filter(
        all_not_null("uid") & (col("timestamp") < midnight_ms(cutoff) + WEEK_MS)
    )
    by_user_day = user_events.groupBy("uid", epoch_day("timestamp").alias("day"))
    daily_activity = materialize(
        by_user_day.agg(
            count("*").alias("events"), count_if(is_buy()).alias("purchases")
        )
    )
    cutoff_day = midnight_ms(cutoff) // DAY_MS
    examples = _build_examples_at_cutoff(daily_activity, cutoff_day - 7).withColumn(
        "label", col("bought").cast("int")
    )
    classifier = fit_logistic(
        examples, classes=2, features=len(_rfm_aggregates(col("day")))
    )
    scored = with_probabilities(
        classifier, _build_examples_at_cutoff(daily_activity, cutoff_day)
    )
    return scored.withColumn("p_buy", col("probabilities")[1]).drop("probabilities")


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 5, 4)
) -> DataFrame:
    """Predict which known shop users will buy in the coming week."""
    return predict_purchase_probabilities(
        read_table(spark, data_dir, "shop_visits"), cutoff
    )
