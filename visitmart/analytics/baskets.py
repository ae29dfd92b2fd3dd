"""Market basket analysis and item similarity. Items are identified by their normalised labels."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, size, sqrt

from visitmart.functions.times import epoch_day
from visitmart.operators.cooccurrence import cooccurrences
from visitmart.operators.events import all_not_null, is_buy, is_view, with_item
from visitmart.operators.frequent import find_frequent_itemsets
from visitmart.operators.ranking import top_n_per_key
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize


def mine_association_rules(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return ordered item pairs that co-occur in at least ``min_baskets`` baskets.

    A basket is the set of items purchased by one uid on one UTC day.
    """
    purchases = with_item(events.filter(is_buy() & all_not_null("uid", "timestamp")))
    purchases = materialize(
        purchases.select("uid", epoch_day("timestamp").alias("day"), "item")
    )
    total_baskets = purchases.agg(count_distinct("uid", "day")).scalar()
    confidence = col("shared") / col("member_groups")
    return (
        cooccurrences(purchases, ["uid", "day"], "item")
        .filter(col("shared") >= min_baskets)
        .select(
            col("member").alias("item"),
            col("other").alias("other_item"),
            col("shared").alias("baskets"),
            confidence.alias("confidence"),
            (confidence / (col("other_groups") / total_baskets)).alias("lift"),
        )
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the item pairs that the same user buys on the same day, with confidence and lift."""
    return mine_association_rules(read_table(spark, data_dir, "shop_visits"))


def find_similar_items(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each item's ``top_n`` nearest neighbours by cosine similarity of their viewer sets."""
    views = with_item(events.filter(is_view() & all_not_null("uid")))
    cosine = col("shared") / sqrt(
        col("member_groups").cast("double") * col("other_groups")
    )
    pairs = cooccurrences(views, ["uid"], "item").withColumn("cosine", cosine)
    pairs = pairs.withColumnsRenamed(
        {"member": "item", "other": "neighbour", "shared": "shared_users"}
    )
    # Round to nine decimals so floating-point error does not break ties between equal similarities.
    ranked = top_n_per_key(
        pairs,
        ["item"],
        [F.round("cosine", 9).desc(), "neighbour"],
        top_n,
        "neighbour_rank",
    )
    return ranked.select(
        "item", "neighbour_rank", "neighbour", "shared_users", "cosine"
    )


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar items for each item, based on shared viewers."""
    return find_similar_items(read_table(spark, data_dir, "shop_visits"))


def mine_frequent_itemsets(
    events: DataFrame, min_buyers: int = 3, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all itemsets purchased by at least ``min_buyers`` buyers and a ``min_support`` fraction of all buyers."""
    purchases = with_item(events.filter(is_buy() & all_not_null("uid")))
    user_items = materialize(
        purchases.select(
            col("uid").alias("group"), col("item").alias("member")
        ).distinct()
    )
    num_buyers = user_items.select("group").distinct().count()
    return find_frequent_itemsets(
        user_items, num_buyers, max(min_buyers, math.ceil(min_support * num_buyers))
    ).select(
        col("members").alias("item_set"),
        size("members").alias("set_size"),
        col("holders").alias("buyers"),
        (col("holders") / num_buyers).alias("support"),
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size in users' purchase histories."""
    return mine_frequent_itemsets(read_table(spark, data_dir, "shop_visits"))
