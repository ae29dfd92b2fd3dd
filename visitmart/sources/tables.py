"""Readers for the shop's source tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from visitmart import schemas

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, failing fast if it does not match its declared schema."""
    return schemas.check_schema(
        spark.read.parquet(table_path(data_dir, name)), schemas.TABLES[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file or directory from the beginning, in micro-batches of bounded size."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source accepts a directory or a glob but not a single file, so pass the name as a glob.
    return (
        _rate_limited_reader(spark).schema(schema).parquet(f"{parent}{slash}{{{name}}}")
    )


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream text files as they arrive in a directory, in micro-batches of bounded size."""
    return _rate_limited_reader(spark).text(directory, lineSep="\n")


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])
