"""Infer categories for sites whose visits the mart drops because they are missing from the domain table.

Consecutive visits tend to share a topic, so each site is classified by a weighted vote of the labelled sites visited
immediately before and after it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, min_by, stack, struct

from visitmart.learning.training import is_held_out
from visitmart.operators.joins import Lookup
from visitmart.operators.visits import (
    first_site_category,
    filter_identified_users,
    count_site_transitions,
    site_visits,
)
from visitmart.sources.tables import read_tables
from visitmart.workspace import materialize

# Fallback prediction, used only when there are no training labels.
UNKNOWN_CATEGORY = "unknown"


def _compute_neighbour_votes(transitions: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum ``votes`` per ``site`` and ``category``, downweighting high-traffic neighbours as they are less specific."""
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "voter", "site"
    )
    edges = transitions.select(both_directions, "weight")
    traffic = edges.groupBy("voter").agg(F.sum("weight").alias("traffic"))
    neighbours = materialize(
        traffic.join(labels.select(col("site").alias("voter"), "category"), "voter")
    )
    grouped_edges = (
        Lookup.measure(neighbours, "voter").join(edges).groupBy("site", "category")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    return grouped_edges.agg(
        F.round(F.sum(col("weight") / log(2 + col("traffic"))), 9).alias("votes")
    )


def _top_voted_category() -> Column:
    """Return an aggregate expression selecting the category with the most ``votes``, breaking ties alphabetically."""
    return min_by("category", struct(-col("votes"), "category")).alias("predicted")


def infer_site_categories(weblogs: DataFrame, domains: DataFrame) -> DataFrame:
    """Return every visited site with its listed ``category``, ``held_out`` flag and ``predicted`` category.

    Sites without votes fall back to the most frequent category in the training set.
    """
    labels = materialize(
        first_site_category(domains).withColumn(
            "held_out", is_held_out("site", "category")
        )
    )
    train_labels = labels.filter(~col("held_out"))
    predictions = (
        _compute_neighbour_votes(
            materialize(count_site_transitions(weblogs)), train_labels
        )
        .groupBy("site")
        .agg(_top_voted_category())
    )
    majority_category = (
        train_labels.groupBy("category")
        .agg(count("*").alias("votes"))
        .agg(_top_voted_category())
        .scalar()
    )
    sites = site_visits(filter_identified_users(weblogs)).select("site").distinct()
    return (
        sites.join(labels, "site", "left")
        .join(predictions, "site", "left")
        .fillna({"held_out": False})
        .withColumn(
            "predicted", coalesce("predicted", majority_category, lit(UNKNOWN_CATEGORY))
        )
    )


def site_category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlisted sites from browsing transitions to and from listed sites."""
    return infer_site_categories(
        *read_tables(spark, data_dir, "weblogs", "domain_categories")
    )
