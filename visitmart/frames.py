"""Helpers for creating and evaluating DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df_from_columns(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from column values, using Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(pa.table(columns), schema)


def create_df_from_rows(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from row tuples, using Arrow like :func:`create_df_from_columns`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` and discard the result. A stream commits a micro-batch's state only if the batch is evaluated."""
    df.write.format("noop").mode("append").save()
