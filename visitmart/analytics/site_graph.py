"""Graph analytics on user transitions between external sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct

from visitmart.operators.graphs import page_rank, functional_graph_components
from visitmart.operators.joins import Lookup
from visitmart.operators.visits import count_site_transitions
from visitmart.sources.tables import read_table
from visitmart.workspace import materialize


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by their PageRank in the site transition graph."""
    ranks = page_rank(count_site_transitions(read_table(spark, data_dir, "weblogs")))
    return ranks.toDF("site", "moves_in", "moves_out", "score")


def cluster_sites(transitions: DataFrame) -> DataFrame:
    """Link each site to its most frequent successor and group the sites by connected component."""
    sort_key = struct(-col("weight"), "target")
    endpoints = transitions.select(
        stack(lit(2), "source", sort_key, "target", lit(None)).alias("node", "choice")
    )
    sites = functional_graph_components(
        endpoints.groupBy("node").agg(F.min("choice").target.alias("successor"))
    )
    components = sites.groupBy("component").agg(
        F.min("node").alias("group_site"), count("*").alias("group_size")
    )
    clustered = Lookup.measure(materialize(components), "component").join(sites)
    return clustered.selectExpr(
        "node AS site", "successor AS next_site", "group_site", "group_size"
    )


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by following each site's most frequent outgoing transition."""
    return cluster_sites(count_site_transitions(read_table(spark, data_dir, "weblogs")))
