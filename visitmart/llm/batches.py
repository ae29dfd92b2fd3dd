"""Running Python over the rows of a DataFrame, a few at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_CALL = 256


def map_batches(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``work`` with one list per column, for a few rows at a time. It yields the result rows as tuples."""
    result = StructType.fromDDL(schema)
    fields = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_column_lists(batches):
            if found := list(work(*columns)):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*found), fields)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(run, result)


def flat_map_rows(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``work`` with the values of each row. It yields any number of result rows."""
    return map_batches(
        rows,
        lambda *columns: (found for row in zip(*columns) for found in work(*row)),
        schema,
    )


def iter_column_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[list[list]]:
    """Arrow batches as Python lists, in slices small enough that their texts are not all held twice."""
    for batch in batches:
        for some in iter_chunks(batch, ROWS_PER_CALL):
            yield [column.to_pylist() for column in some.columns]


def iter_chunks(values: Sequence, length: int) -> Iterator[Sequence]:
    """All of ``values``, in consecutive slices of at most ``length``."""
    return (values[start : start + length] for start in range(0, len(values), length))
