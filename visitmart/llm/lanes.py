"""Key salting for skewed joins, based on exact row counts per key.

Each key gets a number of salt buckets (``lanes``) proportional to its row count. The skewed side is distributed across
the buckets and the other side is replicated to each, so joining on key and salt avoids skew with minimal replication.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

ROWS_PER_LANE = 20_000


@dataclass(frozen=True)
class Lanes:
    """A lookup of the hot keys that need more than one salt bucket, with their bucket counts in ``lanes``."""

    hot: Lookup

    @classmethod
    def count(cls, df: DataFrame, key: str) -> "Lanes":
        salt_counts = df.groupBy(key).agg(
            ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
        )
        return cls(Lookup.measure(materialize(salt_counts.filter("lanes > 1")), key))

    def deal(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row a salt in ``lane`` by hashing only the ``by`` column, so retries are deterministic."""
        return (
            self._with_lanes(df)
            .withColumn("lane", pmod(xxhash64(by), col("lanes")))
            .drop("lanes")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``lane``) of its key."""
        exploded_salts = explode(sequence(lit(0), col("lanes") - 1))
        return self._with_lanes(df).withColumn("lane", exploded_salts).drop("lanes")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return self.hot.join(df, "left").fillna(1, "lanes")
