"""Client segment reports. A segment is a (gender, age band) pair, with null treated as a regular value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from visitmart.functions.labels import normalize_label
from visitmart.operators.events import all_not_null, is_buy
from visitmart.operators.sequences import with_prefix_sum
from visitmart.plans.mart import client_segments
from visitmart.sources.tables import read_tables

SEGMENT_COLUMNS = ["gender", "age_cat"]
_SAMPLE_BUCKET_BITS = 12


def compute_category_affinity(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each segment's clients with events in each shop category, and its lift over all clients."""
    clients = client_segments(profiles).select(
        "uid", struct(*SEGMENT_COLUMNS).alias("segment")
    )
    category = normalize_label("category").alias("category")
    interests = (
        events.filter(all_not_null("uid", "category"))
        .select("uid", category)
        .distinct()
    )
    user_counts = (
        interests.join(clients, "uid")
        .groupBy("segment", "category")
        .agg(count("*").alias("interested"))
    )
    segment_sizes = clients.groupBy("segment").agg(count("*").alias("segment_size"))
    overall_reach = (
        F.sum("interested").over(Window.partitionBy("category"))
        / profiles.agg(count("*")).scalar()
    )
    return (
        user_counts.join(segment_sizes, "segment")
        .select("segment.*", "category", "interested", "segment_size")
        .withColumn("reach", col("interested") / col("segment_size"))
        .withColumn("lift", col("reach") / overall_reach)
    )


def segment_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which shop categories each gender and age segment favours."""
    return compute_category_affinity(
        *read_tables(spark, data_dir, "client_profiles", "shop_visits")
    )


def build_sales_cube(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sales by gender, age band and category, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (gender = 4, age band = 2, category = 1) that
    distinguishes subtotals from actual nulls. Purchases are pre-aggregated per buyer, with and without the
    category. Each buyer belongs to one segment, so buyer counts are additive and no distinct count is needed.
    """
    purchases = events.filter(is_buy()).withColumn(
        "category", normalize_label("category")
    )
    per_buyer = purchases.groupingSets(
        [["uid", "category"], ["uid"]], "uid", "category"
    ).agg(
        grouping("category").alias("any_category"),
        F.sum("item_price").alias("revenue"),
        count("*").alias("purchases"),
    )
    category_cols = ["any_category", "category"]
    grouping_sets = [
        [*segment_cols, *category_cols]
        for segment_cols in (SEGMENT_COLUMNS, ["gender"], ["age_cat"], [])
    ]
    cube = per_buyer.join(client_segments(profiles), "uid", "left").groupingSets(
        grouping_sets, *SEGMENT_COLUMNS, *category_cols
    )
    totals = cube.agg(
        (4 * grouping("gender") + 2 * grouping("age_cat")).alias("any_segment"),
        F.sum("revenue").alias("revenue"),
        F.sum("purchases").alias("purchases"),
        count("uid").alias("buyers"),
    )
    rolled_up = (
        (col("any_segment") + col("any_category")).cast("int").alias("rolled_up")
    )
    aov = (col("revenue") / col("purchases")).alias("aov")
    return totals.select(
        rolled_up, *SEGMENT_COLUMNS, "category", "revenue", "purchases", "buyers", aov
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, purchases, buyers and average order value by gender, age band and category."""
    return build_sales_cube(
        *read_tables(spark, data_dir, "client_profiles", "shop_visits")
    )


def sample_control_group(
    profiles: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of exactly ``ceil(segment size / one_in_n)`` clients per segment.

    Clients are ordered by a hash of the seed and their uid, so the sample does not depend on row order. The
    hash's leading bits split each segment into buckets that are numbered in parallel.
    """
    clients = client_segments(profiles).withColumn(
        "lot", xxhash64(lit(seed).cast("bigint"), "uid")
    )
    clients = clients.withColumn("block", shiftright("lot", 64 - _SAMPLE_BUCKET_BITS))
    numbered = with_prefix_sum(
        clients, SEGMENT_COLUMNS, ["block"], ["lot", "uid"], lit(1)
    )
    sampled = numbered.filter(col("total_before") * one_in_n < col("key_total"))
    return sampled.select(
        "uid", *SEGMENT_COLUMNS, col("key_total").alias("stratum_size")
    )


def client_control_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample a reproducible 10% control group of clients, stratified by gender and age band."""
    return sample_control_group(
        *read_tables(spark, data_dir, "client_profiles"), seed=seed
    )
