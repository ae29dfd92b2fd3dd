"""Co-occurrence counts for pairs of members, such as items, within groups, such as baskets.

The counts are the product of the group-by-member incidence matrix's transpose with the matrix. Each task multiplies its
partition of the groups and emits one partial count per member pair, so a group's pairs are never exploded into rows.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

BLOCK_MEMBERS = 1000


def cooccurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_size: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return one row per ordered pair of distinct members that share a group. Duplicate input rows are ignored.

    The columns are ``member``, ``other``, their co-occurrence count ``shared``, and each one's total number
    of groups, ``member_groups`` and ``other_groups``. The totals come from lookup joins, so the pairs are
    shuffled once and a downstream filter runs before any further shuffle.

    Members are hashed into blocks of about ``block_size`` and the product is computed tile by tile. This
    bounds the matrix size per task and splits arbitrarily large groups into bounded parts.
    """
    df = materialize(df.select(*group_cols, member_col).distinct())
    totals = materialize(df.groupBy(member_col).count()).toDF("member", "member_groups")
    num_blocks = max(1, math.ceil(totals.count() / block_size))
    block = pmod(F.hash(member_col), lit(num_blocks)).alias("block")
    left_blocks = df.groupBy(*group_cols, block).agg(
        collect_set(member_col).alias("left")
    )
    if num_blocks == 1:
        tiles = left_blocks.select(lit(0).alias("tile"), "left")
    else:
        right_blocks = left_blocks.withColumnsRenamed(
            {"block": "other_block", "left": "right"}
        )
        tile = (col("block").cast("bigint") * num_blocks + col("other_block")).alias(
            "tile"
        )
        num_salts = max(
            1, 4 * df.sparkSession.sparkContext.defaultParallelism // num_blocks**2
        )
        salt = pmod(F.hash(*group_cols), lit(num_salts)).alias("lane")
        tiles = left_blocks.join(right_blocks, list(group_cols)).select(
            tile, salt, "left", "right"
        )
        tiles = (
            tiles.repartition("tile", "lane").sortWithinPartitions("tile").drop("lane")
        )

    partial_counts = tiles.mapInArrow(
        _make_tile_multiplier(), "member string, other string, shared long"
    )
    pairs = (
        partial_counts.filter("member != other")
        .groupBy("member", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    member_lookup = Lookup.measure(totals, "member")
    other_lookup = Lookup(
        totals.toDF("other", "other_groups"), "other", member_lookup.is_small
    )
    return member_lookup.join(other_lookup.join(pairs))


def _make_tile_multiplier():
    """Build the ``mapInArrow`` function. Closures are pickled by value, so workers need not import this package."""

    def build_incidence_matrix(
        member_lists: pa.ListArray, member_index: dict[str, int]
    ) -> np.ndarray:
        encoded = member_lists.flatten().dictionary_encode()
        column_indices = np.array(
            [
                member_index.setdefault(name, len(member_index))
                for name in encoded.dictionary.to_pylist()
            ]
        )
        matrix = np.zeros((len(member_lists), len(member_index)), np.float32)
        matrix[
            np.repeat(np.arange(len(member_lists)), member_lists.value_lengths()),
            column_indices[encoded.indices],
        ] = 1
        return matrix

    def split_by_tile(batches):
        for batch in batches:
            tiles, starts, lengths = np.unique(
                batch["tile"], return_index=True, return_counts=True
            )
            yield from zip(tiles, map(batch.slice, starts, lengths))

    def multiply_tiles(batches):
        for _, tile_batches in groupby(split_by_tile(batches), key=itemgetter(0)):
            left_index, right_index = {}, {}
            counts = np.zeros((0, 0), np.int64)
            for _, batch in tile_batches:
                left = build_incidence_matrix(batch["left"], left_index)
                if "right" in batch.schema.names:
                    right = build_incidence_matrix(batch["right"], right_index)
                else:
                    right, right_index = left, left_index
                product = (left.T @ right).astype(np.int64)
                product[: counts.shape[0], : counts.shape[1]] += counts
                counts = product
            rows, cols = np.nonzero(counts)
            names = pa.array(list(left_index)).take(rows), pa.array(
                list(right_index)
            ).take(cols)
            yield pa.record_batch(
                [*names, counts[rows, cols]], ["member", "other", "shared"]
            )

    return multiply_tiles
