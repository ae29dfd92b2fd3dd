"""Append-only streaming sink that writes one directory per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitmart.frames import force_evaluation, create_empty_df
from visitmart.sources import files


@dataclass(frozen=True)
class BatchLog:
    """Stores rows matching ``schema`` under ``<path>/batch_id=<n>/``. Batch writes are atomic and idempotent."""

    path: str
    schema: StructType
    format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it is a replay of one that is already committed."""
        target = f"{self.path}/batch_id={batch_id}"
        if files.exists(df.sparkSession, target):
            force_evaluation(df)
            return
        with files.publishing(df.sparkSession, target) as staging_path:
            df.write.format(self.format).save(staging_path)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(
            int(name.removeprefix("batch_id="))
            for name in files.children(spark, self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows, each with its ``batch_id``."""
        schema = StructType(list(self.schema)).add("batch_id", "long")
        if not self.batch_ids(spark):
            return create_empty_df(spark, schema)
        return spark.read.format(self.format).schema(schema).load(self.path)


def message_folder(path: str) -> BatchLog:
    """Return a file-backed output topic with one line per message."""
    return BatchLog(path, StructType().add("value", "string"), "text")
