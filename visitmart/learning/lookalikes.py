"""Find lookalike users by the similarity of their viewed items, for campaign audience expansion."""

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.events import all_not_null, is_view, with_item
from visitmart.operators.similarity import BAND_HASHES, similar_sets
from visitmart.sources.tables import read_table


def find_similar_users(
    events: DataFrame,
    partners: int = 5,
    min_jaccard: float = 0.5,
    min_items: int = 5,
    hashes_per_band: int = BAND_HASHES,
) -> DataFrame:
    """Find up to ``partners`` lookalikes by Jaccard similarity for each user with at least ``min_items`` viewed items."""
    views = with_item(events.filter(is_view() & all_not_null("uid")))
    pairs = similar_sets(
        views, "uid", "item", min_jaccard, partners, min_items, hashes_per_band
    )
    return pairs.toDF("uid", "lookalike_uid", "shared_items", "jaccard")


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five lookalikes per user based on the overlap of their viewed items."""
    return find_similar_users(read_table(spark, data_dir, "shop_visits"))
