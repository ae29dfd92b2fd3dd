"""Last-touch and Markov chain attribution of purchases to external site visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    stack,
    try_divide,
    when,
)

from visitmart.functions.times import DAY_MS, time_bucket
from visitmart.operators.events import all_not_null, is_buy
from visitmart.operators.graphs import expected_visits
from visitmart.operators.joins import Lookup
from visitmart.operators.sequences import BLOCK_MS, as_of_join, with_previous
from visitmart.operators.visits import first_site_category, timed_visits
from visitmart.sources.tables import read_tables
from visitmart.workspace import materialize


def attribute_last_touch(
    events: DataFrame, weblogs: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Return each purchase with the last ``site`` its buyer visited in the ``lookback_ms`` up to it, if any."""
    bought_ms = col("timestamp").alias("bought_ms")
    purchases = events.filter(is_buy() & all_not_null("uid", "timestamp")).select(
        "doc_id", "uid", "item_price", bought_ms
    )
    visits = timed_visits(weblogs).withColumnRenamed("timestamp", "visited_ms")
    attributed = as_of_join(
        purchases, visits, ["uid"], "bought_ms", "visited_ms", lookback_ms
    )
    return attributed.select(*purchases.columns, "site", "visited_ms")


def purchase_web_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last external site its buyer visited in the preceding 24 hours."""
    return attribute_last_touch(*read_tables(spark, data_dir, "shop_visits", "weblogs"))


def count_journey_transitions(
    weblogs: DataFrame, domains: DataFrame, events: DataFrame
) -> DataFrame:
    """Count transitions between web categories in user journeys, up to each user's first purchase.

    Returns one row per ``source`` and ``target``, where a null source is the start state. ``steps`` counts all
    transitions and ``buyer_steps`` counts those made by buyers. Visits with the same user, timestamp and category
    are pre-aggregated so they are sorted as a single row.
    """
    visits = Lookup.measure(first_site_category(domains), "site").join(
        timed_visits(weblogs)
    )
    purchases = events.filter(is_buy() & all_not_null("uid", "timestamp"))
    first_purchases = materialize(
        purchases.groupBy("uid").agg(F.min("timestamp").alias("bought_ms"))
    )
    journeys = Lookup.measure(first_purchases, "uid").join(visits.drop("site"), "left")
    journeys = journeys.filter(
        isnull("bought_ms") | (col("timestamp") <= col("bought_ms"))
    )
    order_cols = ["timestamp", "category"]
    touchpoints = journeys.groupBy(
        "uid", all_not_null("bought_ms").alias("is_buyer"), *order_cols
    ).count()
    touchpoints = with_previous(
        touchpoints,
        ["uid"],
        order_cols,
        time_bucket("timestamp", BLOCK_MS),
        ["category"],
    )
    stacked = stack(
        lit(2), "previous.category", lit(1).cast("bigint"), "category", col("count") - 1
    )
    transitions = touchpoints.select(
        stacked.alias("source", "steps"), col("category").alias("target"), "is_buyer"
    )
    buyer_steps = F.sum(when(col("is_buyer"), col("steps")).otherwise(0)).alias(
        "buyer_steps"
    )
    return transitions.groupBy("source", "target").agg(
        F.sum("steps").alias("steps"), buyer_steps
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each category, and the resulting removal effect.

    ``transitions`` comes from :func:`count_journey_transitions`. Removing a category reduces conversion by the
    probability of ever reaching it times the probability of converting from it. Both are derived from the expected
    visit counts, so the Markov chain is solved once rather than once per category.
    """
    transitions = materialize(transitions)
    # A buyer's last visit leads to the purchase, so conversions are inbound minus outbound buyer transitions.
    inbound = transitions.selectExpr(
        "target", "steps", "if(source IS NULL, steps, 0)", "buyer_steps"
    )
    outbound = transitions.filter(all_not_null("source")).selectExpr(
        "source", "0", "0", "-buyer_steps"
    )
    counts = (
        inbound.union(outbound)
        .groupBy("target")
        .sum()
        .toDF("category", "touches", "firsts", "buys")
    )
    states = materialize(counts)
    n_journeys = lit(states.agg(F.sum("firsts")).first()[0])
    p_start = (col("firsts") / n_journeys).alias("start")
    p_buy = (col("buys") / col("touches")).alias("buy")
    sources = states.select(col("category").alias("source"), "touches", p_start)

    transition_probs = transitions.join(sources, "source").selectExpr(
        "source", "target", "steps / touches AS chance"
    )
    visits = expected_visits(states.select("category"), transition_probs).join(
        sources, "source"
    )
    visits = visits.join(
        states.select(col("category").alias("target"), p_buy), "target"
    )
    conversion_probs = visits.groupBy(col("source").alias("category"), "touches").agg(
        expr("sum(visits * buy) AS buys_from")
    )
    p_reach = expr(
        "sum(start * visits) / sum(visits) FILTER (WHERE source = target) AS ever_enters"
    )
    p_conversion = lit(visits.agg(expr("sum(start * visits * buy)")).first()[0]).cast(
        "double"
    )
    p_without = greatest(p_conversion - col("ever_enters") * col("buys_from"), lit(0.0))
    probs = conversion_probs.join(
        visits.groupBy(col("target").alias("category")).agg(p_reach), "category"
    )
    probs = probs.select(
        "category",
        "touches",
        p_conversion.alias("p_bought"),
        p_without.alias("p_without"),
    )
    return probs.withColumn("removal_effect", 1 - try_divide("p_without", "p_bought"))


def web_category_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to web categories by the drop in conversion when each one is removed."""
    tables = read_tables(spark, data_dir, "weblogs", "domain_categories", "shop_visits")
    return compute_removal_effects(count_journey_transitions(*tables))
