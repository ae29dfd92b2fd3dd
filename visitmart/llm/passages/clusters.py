"""Cluster paragraphs with colliding MinHash bands without materializing every candidate pair in an LSH bucket.

Each paragraph is first compared with one pivot per bucket, which resolves a bucket of near-duplicates in a linear
number of comparisons. Paragraphs outside the pivot's connected component are then compared with their whole bucket,
in tiles of bounded size. The resulting clusters are identical to those from verifying every candidate pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from visitmart.llm.components import connected_components
from visitmart.llm.lanes import Lanes
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

TILE_PARAGRAPHS = 512
_SHINGLES_PER_MATMUL = 4096


def find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the number of ``copies`` per ``band`` and ``digest``, for bands shared by distinct paragraphs."""
    bands = paragraphs.select(explode("bands").alias("band"), "digest")
    has_multiple_digests = (F.min(F.hash("digest")) != F.max(F.hash("digest"))).alias(
        "differ"
    )
    shared_bands = materialize(
        bands.groupBy("band").agg(has_multiple_digests).filter("differ").select("band")
    )
    return (
        Lookup.measure(shared_bands, "band")
        .join(bands)
        .groupBy("band", "digest")
        .agg(F.count("*").alias("copies"))
    )


def cluster_paragraphs(
    members: DataFrame, shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign a ``cluster`` to each ``digest`` with a near-duplicate, given bucket members and their ``shingles``."""
    # Use the bucket's most frequent paragraph as the pivot, since the others most likely derive from it.
    pivot = F.max(struct("copies", "digest"))["digest"].alias("pivot")
    buckets = materialize(
        members.groupBy("band").agg(pivot, F.count("*").alias("size"))
    )
    members = materialize(Lookup.measure(buckets, "band").join(members.drop("copies")))

    pivot_components = connected_components(
        _link_to_pivots(members, shingles, min_similarity)
    )
    tiles = _tile_unresolved_buckets(members.filter("size > 2"), pivot_components).join(
        shingles, "digest"
    )
    by_tile = tiles.groupBy("bucket", "row", "column")
    extra_edges = materialize(
        by_tile.applyInArrow(
            _make_similarity_linker(min_similarity), "a string, b string"
        )
    )
    if extra_edges.isEmpty():
        return pivot_components.toDF("digest", "cluster")
    merged = connected_components(extra_edges)
    nodes = pivot_components.unionByName(
        merged.join(pivot_components, "node", "left_anti").withColumn(
            "component", col("node")
        )
    )
    relabeled = Lookup.measure(merged.toDF("component", "cluster"), "component").join(
        nodes, "left"
    )
    return relabeled.select(
        col("node").alias("digest"), coalesce("cluster", "component").alias("cluster")
    )


def _link_to_pivots(
    members: DataFrame, shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return edges from each member to its similar pivots. Hot pivots are salted to spread the join across tasks."""
    pairs = materialize(
        members.filter("digest != pivot").select("digest", "pivot").distinct()
    )
    salting = Lanes.count(pairs, "pivot")
    pivots = salting.repeat(shingles.toDF("pivot", "pivot_shingles"))
    candidates = (
        salting.deal(pairs, by="digest")
        .join(pivots, ["pivot", "lane"])
        .join(shingles, "digest")
    )
    intersection_size = size(array_intersect("shingles", "pivot_shingles"))
    similarity = intersection_size / (
        size("shingles") + size("pivot_shingles") - intersection_size
    )
    return (
        candidates.filter(similarity >= min_similarity)
        .select("digest", "pivot")
        .toDF("a", "b")
    )


def _tile_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Tile multi-component buckets: rows are members outside the pivot's component, columns are all members."""
    labeled = Lookup.measure(components.toDF("digest", "component"), "digest").join(
        members, "left"
    )
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "digest"))
    )
    pivot_labels = labeled.filter("digest = pivot").select(
        "band", col("component").alias("home")
    )
    flagged = (
        Lookup.measure(pivot_labels, "band")
        .join(labeled)
        .withColumn("is_stray", col("component") != col("home"))
    )
    # Similar paragraphs collide in many bands, so deduplicate buckets with identical members.
    bucket_hash = bit_xor(xxhash64("digest")).alias("bucket")
    summaries = (
        flagged.groupBy("band")
        .agg(bucket_hash, count_if("is_stray").alias("strays"))
        .filter("strays > 0")
    )
    distinct_buckets = materialize(
        summaries.groupBy("bucket", "strays").agg(F.min("band").alias("band"))
    )
    unresolved_members = Lookup.measure(distinct_buckets, "band").join(flagged)

    n_rows, n_columns = (
        ceil(col(count_col) / TILE_PARAGRAPHS) for count_col in ("strays", "size")
    )
    row, column = (pmod(xxhash64("digest"), count) for count in (n_rows, n_columns))

    def make_tile(row, column, is_column_side: bool):
        return struct(
            row.alias("row"),
            column.alias("column"),
            lit(is_column_side).alias("is_across"),
        )

    column_side = transform(
        sequence(lit(0), n_rows - 1), lambda i: make_tile(i, column, True)
    )
    row_side = transform(
        sequence(lit(0), n_columns - 1), lambda j: make_tile(row, j, False)
    )
    tile_assignments = when(col("is_stray"), concat(column_side, row_side)).otherwise(
        column_side
    )
    return unresolved_members.select(
        "bucket", "digest", "component", inline(tile_assignments)
    )


def _make_similarity_linker(min_similarity: float) -> Callable[[pa.Table], pa.Table]:
    def link_components(tile: pa.Table) -> pa.Table:
        """Compare a tile's two sides by exact Jaccard and return the fewest edges that merge matching components."""
        is_column_side = tile["is_across"].to_numpy()
        ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
        is_similar = (
            _pairwise_jaccard(tile["shingles"].combine_chunks(), is_column_side)
            >= min_similarity
        )
        roots = np.arange(len(ids))
        for label, matches in zip(labels[~is_column_side], is_similar):
            roots[np.isin(roots, roots[labels[is_column_side][matches]])] = roots[label]
        merged = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table(
            {
                "a": pa.array(ids[merged], pa.string()),
                "b": pa.array(ids[roots[merged]], pa.string()),
            }
        )

    return link_components


def _pairwise_jaccard(sets: pa.ListArray, is_column_side: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of all row-side and column-side set pairs using incidence matrix products."""
    sizes = sets.value_lengths().to_numpy()
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    set_ids = set_ids[is_shared]
    shingle_ids = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    intersection_sizes = np.zeros(
        (np.count_nonzero(~is_column_side), np.count_nonzero(is_column_side))
    )
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_MATMUL):
        in_chunk = (shingle_ids >= start) & (shingle_ids < start + _SHINGLES_PER_MATMUL)
        incidence = np.zeros(
            (len(sets), shingle_ids[in_chunk].max() - start + 1), np.float32
        )
        incidence[set_ids[in_chunk], shingle_ids[in_chunk] - start] = 1
        intersection_sizes += incidence[~is_column_side] @ incidence[is_column_side].T
    return intersection_sizes / (
        sizes[~is_column_side, None] + sizes[is_column_side] - intersection_sizes
    )
