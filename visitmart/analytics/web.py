"""Reports on users' interests on external sites and how those interests relate to purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    regexp_replace,
    trim,
)

from visitmart.functions.planning import evaluate_once
from visitmart.functions.urls import absolute_host, second_level_domain
from visitmart.operators.cooccurrence import cooccurrences
from visitmart.operators.events import is_buy
from visitmart.operators.joins import Lookup
from visitmart.operators.visits import (
    flatten_visits,
    filter_identified_users,
    site_categories,
)
from visitmart.plans.mart import shop_hits, web_hits
from visitmart.sources.tables import read_tables
from visitmart.workspace import materialize


def count_second_level_visits(weblogs: DataFrame, domains: DataFrame) -> DataFrame:
    """Count visits and distinct domains per uid and category, joining on second-level domain (last two labels)."""
    domain_categories = site_categories(
        domains.withColumn("domain", second_level_domain(trim("domain")))
    )
    site = evaluate_once(second_level_domain(absolute_host(col("url")))).alias("site")
    per_site = (
        flatten_visits(filter_identified_users(weblogs))
        .select("uid", site)
        .groupBy("uid", "site")
        .count()
    )
    grouped = (
        Lookup.measure(domain_categories, "site")
        .join(per_site)
        .groupBy("uid", "category")
    )
    return grouped.agg(F.sum("count").alias("visits"), count("*").alias("domains"))


def web_category_second_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's web visits per category, including visits that exact host matching would miss."""
    return count_second_level_visits(
        *read_tables(spark, data_dir, "weblogs", "domain_categories")
    )


def compute_interest_lift(
    weblogs: DataFrame, domains: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute lift (observed / expected shared users) for each pair of web category and purchased shop category.

    Only users with at least one web category and one shop category are counted.
    """
    is_web = col("column_name").startswith("web_")
    interests = (
        web_hits(weblogs, domains).union(shop_hits(events.filter(is_buy()))).distinct()
    )
    user_window = Window.partitionBy("uid")
    has_both = bool_or(is_web).over(user_window) & bool_or(~is_web).over(user_window)
    population = materialize(
        interests.withColumn("has_both", has_both).filter("has_both").drop("has_both")
    )
    total_users = population.agg(count_distinct("uid")).scalar()
    pairs = cooccurrences(population, ["uid"], "column_name")
    expected = col("member_groups").cast("double") * col("other_groups") / total_users
    return pairs.filter(
        col("member").startswith("web_") & col("other").startswith("shop_")
    ).select(
        regexp_replace("member", r"\Aweb_", "").alias("web_category"),
        regexp_replace("other", r"\Ashop_", "").alias("shop_category"),
        col("shared").alias("both_users"),
        col("member_groups").alias("web_users"),
        col("other_groups").alias("shop_users"),
        (col("shared") / expected).alias("lift"),
    )


def web_shop_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the affinity between visited web categories and purchased shop categories."""
    return compute_interest_lift(
        *read_tables(spark, data_dir, "weblogs", "domain_categories", "shop_visits")
    )
