"""Pivot and unpivot per-user counts between long and wide format.

Long format has one *cell* per row: ``uid``, ``column_name`` and the count ``n``. Jobs shuffle this sparse
format and pivot last, so empty cells are never shuffled. Column names come from the data and may contain
any character, so expressions reference count columns by position rather than by name.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from visitmart.frames import create_df_from_columns
from visitmart.functions.planning import collection_literal, evaluate_once

MAX_COLUMNS_SETTING = "spark.sql.pivotMaxValues"
# Non-empty cells per pivot task: the minimum that justifies another core, and the maximum for a single task.
MIN_CELLS_PER_TASK = 20_000
MAX_CELLS_PER_TASK = 2_000_000


class TooManyColumns(ValueError):
    """Raised when the number of distinct labels exceeds the pivot column limit."""


def count_cells(hits: DataFrame, key: str = "uid") -> DataFrame:
    """Count rows by ``key`` and ``column_name``."""
    return hits.groupBy(key, "column_name").agg(count("*").alias("n"))


def collect_per_column(df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per pivot column, raising if it exceeds the column limit."""
    limit = int(df.sparkSession.conf.get(MAX_COLUMNS_SETTING))
    rows = df.orderBy("column_name").limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyColumns(
            f"More than {limit} columns: keep the long form or raise {MAX_COLUMNS_SETTING}"
        )
    return rows


def column_names(cells: DataFrame) -> list[str]:
    """Return the sorted distinct ``column_name`` values in ``cells``."""
    return [
        row.column_name
        for row in collect_per_column(cells.select("column_name").distinct())
    ]


def feature_names(cells: DataFrame) -> list[str]:
    """Like :func:`column_names`, but without the column limit, for models and reports with one entry per name."""
    return sorted(name for (name,) in cells.select("column_name").distinct().collect())


def pivot_counts(hits: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count and pivot raw rows into a short, fixed list of columns in a single shuffle."""
    name_col = col("column_name")
    counts = [F.sum(when(name_col == name, 1)).alias(name) for name in names]
    return hits.filter(name_col.isin(list(names))).groupBy("uid").agg(*counts)


def pack_cells(
    cells: DataFrame,
    names: Sequence[str],
    users: DataFrame | None = None,
    key: str = "uid",
) -> DataFrame:
    """Aggregate each key's counts into a ``cells`` array, sorted by their name's ``position`` in ``names``.

    Cells whose name is not in ``names`` are dropped, but their key still gets a row. If ``users`` is given,
    the result is left-joined onto it, preserving its rows and columns even for users without cells.

    Each key has at most one cell per name, which bounds the array size. The broadcast name lookup is no
    larger than the schema of the target wide table or the target model.
    """
    positions = create_df_from_columns(
        cells.sparkSession,
        "column_name string, position int",
        column_name=names,
        position=range(len(names)),
    )
    entry = when(col("position").isNotNull(), struct("position", "n"))
    packed = (
        cells.join(broadcast(positions), "column_name", "left")
        .groupBy(key)
        .agg(sort_array(collect_list(entry)).alias("cells"))
    )
    return packed if users is None else users.join(packed, key, "left")


def to_dense_array(width: int, fill: int | None) -> Column:
    """Convert a row's packed ``cells`` to a dense array of length ``width``, using ``fill`` for missing cells.

    Each gap between cells is filled in one step, which avoids a lookup for each of the many empty positions.
    """
    cells = col("cells")

    def fill_gap(prev_cell: Column, end: Column | int) -> Column:
        return array_repeat(lit(fill), end - coalesce(prev_cell.position + 1, lit(0)))

    segments = transform(
        cells,
        lambda cell, i: array_append(
            fill_gap(get(cells, i - 1), cell.position), cell.n
        ),
    )
    trailing_gap = fill_gap(try_element_at(cells, lit(-1)), width)
    return concat(coalesce(flatten(segments), array()), trailing_gap)


def to_sparse_vector(width: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector of size ``width`` from ascending ``indices`` and their ``values``.

    Spark SQL has no vector constructor, so the vector is parsed from a JSON representation of its fields.
    """
    fields = {"type": lit(0), "size": lit(width), "indices": indices, "values": values}
    vector = struct([value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def cell_total() -> Column:
    """Sum the counts in a row's packed ``cells``, returning 0 if there are none."""
    return zeroifnull(
        aggregate("cells", lit(0).cast("bigint"), lambda total, cell: total + cell.n)
    )


def repartition_by_user(cells: DataFrame, num_cells: int) -> DataFrame:
    """Repartition by ``uid`` based on ``num_cells``. Otherwise Spark sizes pivot tasks by the small sparse input."""
    parallelism = min(
        cells.sparkSession.sparkContext.defaultParallelism,
        num_cells // MIN_CELLS_PER_TASK,
    )
    return cells.repartition(
        max(parallelism, 1 + num_cells // MAX_CELLS_PER_TASK), "uid"
    )


def pivot_cells(
    cells: DataFrame,
    names: Sequence[str],
    fill: int | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Pivot the rows of :func:`pack_cells` to one column per name, using ``fill`` for missing cells."""
    dense_df = pack_cells(cells, names, users).withColumn(
        "cells", to_dense_array(len(names), fill)
    )
    id_columns = dense_df.columns[:-1]
    count_exprs = [f"get(cells, {i}) AS c{i}" for i in range(len(names))]
    return dense_df.selectExpr(*id_columns, *count_exprs).toDF(*id_columns, *names)


def numbered(
    wide_df: DataFrame, keep: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Rename count columns to SQL-safe positional aliases; return the DataFrame and the name-to-alias mapping."""
    aliases = {
        name: f"c{i}" for i, name in enumerate(wide_df.columns) if name not in keep
    }
    return wide_df.toDF(*[aliases.get(name, name) for name in wide_df.columns]), aliases


def align_columns(wide_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Align a matrix to exactly the count columns in ``names``, filling missing columns and nulls with 0."""
    aliased_df, aliases = numbered(wide_df, ["uid"])
    count_exprs = [
        f"coalesce({aliases.get(name, 'null')}, 0L) AS c{i}"
        for i, name in enumerate(names)
    ]
    return aliased_df.selectExpr("uid", *count_exprs).toDF("uid", *names)


def cell_array(aliases: Iterable[str]) -> Column:
    """Combine count columns aliased by :func:`numbered` into one array."""
    return expr(f"cast(array({', '.join(aliases)}) as array<bigint>)")


def unpivot_cells(
    wide_df: DataFrame, keep: Sequence[str] = ("uid",), keep_empty: bool = False
) -> DataFrame:
    """Unpivot a wide table to the ``keep`` columns, ``column_name`` and ``n``, dropping zero and null cells.

    ``zero_cells`` is the number of zeros in the source row. With ``keep_empty``, a row with no nonzero
    counts produces one row with a null name and count.
    """
    df, aliases = numbered(wide_df, keep)
    names = list(aliases)
    cells = col("cells")
    zero_count = size(cells) - size(array_remove(cells, 0))
    df = df.select(*keep, cell_array(aliases.values()).alias("cells")).withColumn(
        "zero_cells", evaluate_once(zero_count)
    )
    if keep_empty:
        # Append a sentinel cell that is nonzero only for empty rows, so they pass the filter below.
        cells = array_append(
            cells, (coalesce(array_max(cells), lit(0)) == 0).cast("bigint")
        )
    nonzero_df = df.select(
        *keep, "zero_cells", posexplode(cells).alias("position", "n")
    ).filter("n != 0")
    return nonzero_df.select(
        *keep,
        get(collection_literal(names, "array<string>"), "position").alias(
            "column_name"
        ),
        when(col("position") < len(names), col("n")).alias("n"),
        "zero_cells",
    )


def compare_cells(
    before: DataFrame, after: DataFrame, keep: Sequence[str] = ("uid",)
) -> DataFrame:
    """Unpivot ``after`` and add each cell's ``count_before``, which is null if ``before`` has no count for it."""
    join_keys = ["uid", "column_name"]
    before_cells = unpivot_cells(before, keep).select(
        *join_keys, col("n").alias("count_before")
    )
    # Force a sort-merge join: Spark estimates the unpivoted size from the file size and could broadcast it.
    return (
        unpivot_cells(after, keep)
        .join(before_cells.hint("merge"), join_keys, "left")
        .select(*join_keys, "count_before", "n")
    )
