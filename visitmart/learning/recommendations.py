"""Item recommendations by matrix factorisation of implicit feedback (Hu, Koren and Volinsky 2008).

The model uses all user-item interaction counts, log-scaled, as the confidence that a user likes an item.
"""

from datetime import date
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    floor,
    inline,
    log,
    log1p,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import StructType

from visitmart.frames import create_empty_df
from visitmart.functions.times import midnight_ms
from visitmart.operators.events import all_not_null, is_buy_or_view, with_item
from visitmart.operators.joins import Lookup
from visitmart.operators.ranking import with_range_partitioned_prefix_sum
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize

ALS_PARAMS = {"rank": 24, "regParam": 0.3, "alpha": 8.0, "maxIter": 6}
# Users are scored in buckets within which history lengths differ by at most this factor.
_CLASS_RATIO = 32
_RECOMMENDATION_SCHEMA = "uid string, item_rank int, item string, score double"


def _with_sequential_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Add a sequential ``index_col`` ordered by ``key``. The input must have one row per key."""
    ranked = with_range_partitioned_prefix_sum(df, [], [key])
    return materialize(
        ranked.select(*df.columns, col("total_before").cast("int").alias(index_col))
    )


def _recommend_unseen_items(model: ALSModel, users: DataFrame, top_n: int) -> DataFrame:
    """Add each user's ``top_n`` unseen items as ``offers``.

    Already seen items may rank highest, so over-fetch by the longest history in each bucket before filtering them out.
    """
    size_bucket = floor(log(float(_CLASS_RATIO), size("seen")))
    bucket_recs = [
        model.recommendForUserSubset(
            users.filter(size_bucket == bucket), max_seen + top_n
        )
        for bucket, max_seen in users.groupBy(size_bucket)
        .agg(F.max(size("seen")))
        .collect()
    ]
    unseen = F.filter(
        "recommendations", lambda rec: ~array_contains("seen.item_no", rec.item_no)
    )
    return users.join(reduce(DataFrame.union, bucket_recs), "user_no").withColumn(
        "offers", F.slice(unseen, 1, top_n)
    )


def recommend_items(events: DataFrame, top_n: int = 10, seed: int = 0) -> DataFrame:
    """Recommend the ``top_n`` items that each user has neither viewed nor bought, ranked by descending score."""
    spark = events.sparkSession
    interactions = materialize(
        with_item(events.filter(is_buy_or_view() & all_not_null("uid")))
        .groupBy("uid", "item")
        .count()
    )
    if interactions.isEmpty():
        return create_empty_df(spark, StructType.fromDDL(_RECOMMENDATION_SCHEMA))
    item_lookup = Lookup.measure(
        _with_sequential_index(
            interactions.select("item").distinct(), "item", "item_no"
        ),
        "item",
    )
    # A uid has at most one entry per item, which bounds the size of the collected list.
    seen = collect_list(struct("item_no", log1p("count").alias("rating"))).alias("seen")
    users = _with_sequential_index(
        item_lookup.join(interactions).groupBy("uid").agg(seen), "uid", "user_no"
    )

    als = ALS(
        **ALS_PARAMS,
        implicitPrefs=True,
        userCol="user_no",
        itemCol="item_no",
        seed=seed
    )
    model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(
        users.select("user_no", inline("seen"))
    )
    recs = _recommend_unseen_items(model, users, top_n).select(
        "uid", posexplode("offers").alias("place", "offer")
    )
    ranked = recs.selectExpr(
        "uid",
        "place + 1 AS item_rank",
        "offer.item_no",
        "double(offer.rating) AS score",
    )
    return (
        item_lookup.keyed_by("item_no")
        .join(materialize(ranked))
        .select("uid", "item_rank", "item", "score")
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2020, 5, 4)
) -> DataFrame:
    """Recommend ten unseen items to every user, using only events before the ``as_of`` date."""
    return recommend_items(
        read_table(spark, data_dir, "shop_visits").filter(
            col("timestamp") < midnight_ms(as_of)
        )
    )
