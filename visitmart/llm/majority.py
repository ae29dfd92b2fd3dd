"""Bitwise majority (SimHash) of many 64-bit columns, using built-in bitwise operations.

The 64 counters are stored as bit planes: one column holds the least significant bit of every counter, the next holds
the second bit, and so on. Adding a vote updates all counters in a few operations, within Spark's generated code.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Bit planes are projected to named columns after this many votes. A higher value bloats the expression trees, and a
# lower one bloats the generated methods.
VOTES_PER_PROJECTION = 4


def with_majorities(
    df: DataFrame, votes: Sequence[Column], sizes: Sequence[int]
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` with bit plane columns, and the majority of the first n votes for each n in ascending ``sizes``."""
    planes, majorities = [], []
    for prev_size, size in pairwise([0, *sizes]):
        for start in range(prev_size, size, VOTES_PER_PROJECTION):
            end = min(start + VOTES_PER_PROJECTION, size)
            sums = _carry_save_add(planes, votes[start:end], end.bit_length())
            plane_columns = {
                f"plane_{bit}_of_{end}": plane for bit, plane in enumerate(sums)
            }
            df = df.withColumns(plane_columns)
            planes = [col(name) for name in plane_columns]
        majorities.append(_exceeds(planes, size // 2))
    return df, majorities


def _carry_save_add(
    planes: Sequence[Column], votes: Sequence[Column], width: int
) -> list[Column]:
    """Add ``votes`` by carry-save addition: each plane takes two addends at a time and passes the carry to the next."""
    sums, addends = [], list(votes)
    for bit in range(width):
        total, *rest = [*planes[bit : bit + 1], *addends]
        addends = []
        for left, right in zip(rest[::2], rest[1::2]):
            partial_sum = left.bitwiseXOR(right)
            addends.append(
                left.bitwiseAND(right).bitwiseOR(total.bitwiseAND(partial_sum))
            )
            total = total.bitwiseXOR(partial_sum)
        if len(rest) % 2:
            addends.append(total.bitwiseAND(rest[-1]))
            total = total.bitwiseXOR(rest[-1])
        sums.append(total)
    return sums


def _exceeds(planes: Sequence[Column], threshold: int) -> Column:
    """Return a bitmask of the counters greater than ``threshold``, comparing from the least significant plane up."""
    mask = lit(0).cast("long")
    for bit, plane in enumerate(planes):
        mask = plane.bitwiseAND(mask) if threshold >> bit & 1 else plane.bitwiseOR(mask)
    return mask
