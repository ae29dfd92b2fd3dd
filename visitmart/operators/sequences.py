"""Ordered per-key operations that never sort all rows of a key in a single task.

Each operation splits the sort order into small *blocks* and applies a window within each block. Values needed
across a block boundary are either replicated or propagated by a second window over one or two rows per block.
However skewed a key is, a task holds only one block of its rows or one summary per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    try_subtract,
    zeroifnull,
)

from visitmart.functions.times import MINUTE_MS, time_bucket
from visitmart.workspace import materialize

BLOCK_MS = 10 * MINUTE_MS
# In an as-of join, left rows with the same key and time are salted across this many buckets.
_SALT_BUCKETS = 1024


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_overlapping_blocks(
    df: DataFrame, time_col: str, lookback_ms: int, block_ms: int
) -> DataFrame:
    """Assign each row to a time ``block`` that also contains all rows from the preceding ``lookback_ms``.

    Rows within the lookback of a later block are replicated into it and flagged with ``is_context``. Shorter
    blocks distribute a hot key more evenly, at the cost of more replication.
    """
    own_block = time_bucket(time_col, block_ms)
    last_block = time_bucket(col(time_col).cast("double") + lookback_ms, block_ms)
    replicated = df.withColumn("block", explode(sequence(own_block, last_block)))
    return replicated.withColumn("is_context", col("block") != own_block)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the ``carry`` columns of the key's preceding row, or null for its first row.

    ``block`` must be non-decreasing in ``order_by`` order, and ``order_by`` must be unique within each key.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lag_expr = lag(struct(*carry))
    lagged = df.select(
        "*",
        lag_expr.over(block_window).alias("previous"),
        lead(lit(1)).over(block_window).alias("successor"),
    )
    is_block_start = col("previous").isNull()
    is_block_end = col("successor").isNull()
    block_starts = (
        lagged.filter(is_block_start | is_block_end)
        .withColumn("carried", lag_expr.over(key_window))
        .filter(is_block_start)
        .select(*df.columns, col("carried").alias("previous"))
    )
    return lagged.filter(~is_block_start).drop("successor").unionByName(block_starts)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``weight`` per key, and ``key_total``, the key's full sum.

    Rows are ordered by ``block_cols``, then by ``order_by``. Null is treated as a regular key value.
    """
    group_cols = [*keys, *block_cols]
    offsets = (
        df.groupBy(*group_cols)
        .agg(F.sum(weight).alias("block_total"))
        .select(
            struct(*group_cols).alias("cell"),
            zeroifnull(
                F.sum("block_total").over(_preceding_rows_window(keys, block_cols))
            ).alias("total_before"),
            F.sum("block_total").over(Window.partitionBy(*keys)).alias("key_total"),
        )
    )
    block_prefix_sum = zeroifnull(
        F.sum(weight).over(_preceding_rows_window(["cell"], order_by))
    )
    with_offsets = df.withColumn("cell", struct(*group_cols)).join(offsets, "cell")
    return with_offsets.withColumn(
        "total_before", col("total_before") + block_prefix_sum
    ).drop("cell")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance_ms: int,
    forward: bool = False,
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, filling with nulls if there is no match.

    A match is at most ``tolerance_ms`` before the left row (after it, if ``forward``), bounds inclusive. Ties
    on time resolve to the smallest right row. To avoid generating candidate pairs, both sides are unioned into
    one timeline and the nearest right row is forward-filled.
    """

    def orient_time(time_col: str) -> Column:
        """Reverse the time order for a forward join. Unlike negation, bitwise NOT cannot overflow."""
        return bitwise_not(time_col) if forward else col(time_col)

    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    # The smallest struct is the best match: nearest in time, with ties broken by the remaining columns.
    candidate = struct(
        bitwise_not(orient_time(right_time)).alias("age"), right_time, *value_cols
    )
    candidates = right.select(
        *keys, orient_time(right_time).alias("time"), candidate.alias("mark")
    )
    salted = left.withColumn("lane", pmod(F.hash(*left.columns), lit(_SALT_BUCKETS)))
    probes = salted.select(*keys, orient_time(left_time).alias("time"), "lane")
    timeline = candidates.unionByName(probes, allowMissingColumns=True).distinct()
    matches = (
        _match_probe_rows(
            timeline.withColumn("block", time_bucket("time", block_ms)), keys
        )
        .filter(
            try_subtract("time", orient_time(f"match.{right_time}")) <= tolerance_ms
        )
        .select(*keys, orient_time("time").alias(left_time), "lane", "match.*")
    )
    return salted.join(matches, [*keys, left_time, "lane"], "left").select(
        *left.columns, right_time, *value_cols
    )


def _match_probe_rows(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the probe rows (null ``mark``), each with the minimum ``mark`` up to its time as ``match``."""
    is_probe = col("is_probe")
    block_window = Window.partitionBy(*keys, "block").orderBy("time", is_probe)
    filled = timeline.withColumn("is_probe", isnull("mark")).withColumns(
        {
            "match": F.min("mark").over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "closes_block": lead("time").over(block_window).isNull(),
        }
    )
    # Few rows pass this filter. Materialize them so that the two branches below do not each scan both inputs.
    filled = materialize(filled.filter(is_probe | col("closes_block")).drop("mark"))
    prior_match = (
        F.min("match").over(_preceding_rows_window(keys, ["block"])).alias("carried")
    )
    prior_matches = filled.filter("closes_block").select(*keys, "block", prior_match)
    probes = filled.filter(is_probe).join(prior_matches, [*keys, "block"])
    return probes.withColumn("match", coalesce("match", "carried"))
