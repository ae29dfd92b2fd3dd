"""User segmentation with k-means on each user's distribution of shop events across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, count, get, greatest, lit, transform

from visitmart.functions.labels import normalize_label
from visitmart.functions.planning import collection_literal
from visitmart.operators import wide
from visitmart.operators.events import all_not_null
from visitmart.sources.tables import read_table
from visitmart.workspace import cached, materialize


def build_preference_profiles(events: DataFrame) -> DataFrame:
    """Return each uid's total categorised ``events``, category counts (``cells``) and shares (sparse ``features``)."""
    hits = events.filter(all_not_null("uid", "category")).select(
        "uid", normalize_label("category").alias("column_name")
    )
    with cached(wide.count_cells(hits)) as counts:
        categories = wide.feature_names(counts)
        users = wide.pack_cells(counts, categories).withColumn(
            "events", wide.cell_total()
        )
        shares = transform("cells.n", lambda n: n / col("events"))
        return materialize(
            users.withColumn(
                "features",
                wide.to_sparse_vector(len(categories), col("cells.position"), shares),
            )
        )


def _assigned_cluster_stats(assignments: DataFrame, num_clusters: int) -> Column:
    """Return the ``size``, centroid (``mean``) and squared centroid norm (``square``) of each row's cluster.

    Centroids are recomputed because the model's own centres lag the final assignments by one iteration.
    """
    cluster_rows = (
        assignments.groupBy("cluster")
        .agg(count("*"), Summarizer.mean(col("features")))
        .collect()
    )
    summaries = [None] * num_clusters
    for cluster_id, size, mean in cluster_rows:
        summaries[cluster_id] = {
            "size": size,
            "mean": mean.toArray().tolist(),
            "square": float(mean.dot(mean)),
        }
    return get(
        collection_literal(
            summaries,
            "array<struct<size: bigint, mean: array<double>, square: double>>",
        ),
        "cluster",
    )


def cluster_by_preference(
    events: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster users by category preference. ``distance`` is the squared distance to the cluster centroid."""
    profiles = build_preference_profiles(events)
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=20, tol=0.005, predictionCol="cluster"
        ).fit(profiles)
        assignments = model.transform(profiles)
    stats = _assigned_cluster_stats(assignments, num_clusters)

    def add_distance_term(acc: Column, entry: Column) -> Column:
        share = entry.n / col("events")
        return acc + share * (share - 2 * stats["mean"][entry.position])

    distance = greatest(
        aggregate("cells", stats["square"], add_distance_term), lit(0.0)
    )
    return assignments.select(
        "uid",
        "events",
        "cluster",
        stats["size"].alias("cluster_size"),
        distance.alias("distance"),
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shop users into eight segments by category preference."""
    return cluster_by_preference(read_table(spark, data_dir, "shop_visits"))
