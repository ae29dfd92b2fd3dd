"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet 2012).

Two fingerprints within a given Hamming radius are within a smaller radius in at least one segment. Enumerating a small
Hamming ball around each segment and looking up those values therefore finds every fingerprint within the full radius.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    posexplode,
    shiftrightunsigned,
)

from visitmart.functions.planning import collection_literal
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

BITS = 64
# Two 32-bit segments give only a few random collisions per lookup, even with 10^10 fingerprints.
SELF_JOIN_SEGMENTS = 2
MAX_BUCKET_SIZE = 32


def distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all masks with at most ``radius`` of the lowest ``width`` bits set, as signed 64-bit integers."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def segment_keys(fingerprint: Column, num_segments: int) -> list[Column]:
    """Return one key per segment: its bits, prefixed with the segment index. ``num_segments`` must be 2, 4 or 8."""
    width = BITS // num_segments
    return [
        shiftrightunsigned(fingerprint, i * width)
        .bitwiseAND((1 << width) - 1)
        .bitwiseOR(i << width)
        for i in range(num_segments)
    ]


def with_probes(df: DataFrame, num_segments: int, max_bits: int) -> DataFrame:
    """Explode each row into one row per bucket ``key`` that may contain a neighbour of its ``fingerprint``.

    ``flipped`` is the XOR mask between the probe key and the row's segment key. The sum of (radius + 1) over all
    segments exceeds ``max_bits``, so by the pigeonhole principle every neighbour matches at least one probe.
    """
    segment_masks = [
        hamming_ball_masks(BITS // num_segments, (max_bits - i) // num_segments)
        for i in range(num_segments)
    ]
    exact_keys = posexplode(
        array(segment_keys(col("fingerprint"), num_segments))
    ).alias("segment", "key")
    flip_mask = explode(
        collection_literal(segment_masks, "array<array<bigint>>")[col("segment")]
    ).alias("flipped")
    probes = df.select("*", exact_keys).select("*", flip_mask)
    return probes.withColumn("key", col("key").bitwiseXOR(col("flipped"))).drop(
        "segment"
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values as all pairs within ``max_bits`` would.

    Buckets larger than ``MAX_BUCKET_SIZE`` are excluded from the self-join to avoid an all-pairs comparison.
    Fingerprints that probe them go through :func:`_build_midpoint_edges` instead, which preserves connectivity.
    """
    exact_keys = explode(
        array(segment_keys(col("fingerprint"), SELF_JOIN_SEGMENTS))
    ).alias("key")
    index = fingerprints.select(exact_keys, col("fingerprint").alias("match"))
    bucket_sizes = index.groupBy("key").agg(count("*").alias("crowd"))
    hot_keys = Lookup.measure(
        materialize(bucket_sizes.filter(col("crowd") > MAX_BUCKET_SIZE)), "key"
    )

    # Matching is symmetric, so only the neighbour with the larger segment value needs to probe for the other.
    probes = (
        with_probes(fingerprints, SELF_JOIN_SEGMENTS, max_bits)
        .filter("key <= key ^ flipped")
        .drop("flipped")
    )
    filtered_probes, filtered_index = (
        hot_keys.join(side, "left").filter("crowd IS NULL").drop("crowd")
        for side in (probes, index)
    )
    pairs = filtered_probes.join(filtered_index, "key").filter(
        distance("fingerprint", "match").between(1, max_bits)
    )
    hot_fingerprints = hot_keys.join(probes).select("fingerprint").distinct()
    return (
        pairs.select("fingerprint", "match")
        .union(_build_midpoint_edges(hot_fingerprints, max_bits))
        .toDF("a", "b")
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Build edges without pairwise comparisons, using a fixed number of rows per fingerprint.

    Any two fingerprints within ``max_bits`` share a midpoint. Every fingerprint around a midpoint is within
    ``max_bits`` of the fingerprints closest to that midpoint, so one edge to the smallest of those replaces all pairs.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        masks = fingerprints.select(
            "*",
            explode(
                collection_literal(hamming_ball_masks(BITS, radius), "array<bigint>")
            ).alias("mask"),
        )
        return masks.selectExpr("fingerprint", "fingerprint ^ mask AS midpoint")

    representatives = (
        explode_midpoints(max_bits // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("match"))
    )
    pairs = explode_midpoints(max_bits - max_bits // 2).join(
        representatives, "midpoint"
    )
    return pairs.filter("fingerprint != match").select("fingerprint", "match")
