"""Skew-tolerant ranking that avoids sorting all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from visitmart.operators.sequences import with_prefix_sum
from visitmart.workspace import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so skewed keys are not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_range_partitioned_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``total_before`` and ``key_total`` for sort columns with an arbitrary value distribution.

    Range partitions serve as the blocks of :func:`with_prefix_sum`. Their boundaries come from sampling, so
    the partitioned data is materialized before it is read twice.
    """
    ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    return with_prefix_sum(
        ranges, keys, ["range"], order_by, lit(1) if weight is None else weight
    ).drop("range")
