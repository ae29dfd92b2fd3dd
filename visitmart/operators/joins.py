"""Joins between a fact table and a lookup table of unknown size."""

from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Keys with at least this fraction of the fact rows are salted. There are at most a thousand such keys.
HOT_KEY_SHARE = 0.001
HOT_KEY_SALTS = 512
_FIELD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its join key and whether it is small enough to broadcast.

    JDBC and connector tables report no size statistics, so Spark would shuffle the whole fact table and send
    the hottest key to a single task. The size is measured once and can be reused for every micro-batch.
    """

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def measure(
        cls, table: DataFrame, key: str, max_bytes: int | None = None
    ) -> "Lookup":
        """Estimate the size of ``table`` on the executors and compare it with the broadcast threshold."""
        field_sizes = [
            coalesce(octet_length(table[name].cast("string")), lit(0))
            for name in table.columns
        ]
        row_bytes = reduce(add, field_sizes) + _FIELD_OVERHEAD_BYTES * len(field_sizes)
        total_bytes = table.agg(F.sum(row_bytes)).collect()[0][0] or 0
        return cls(
            table,
            key,
            total_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes),
        )

    def keyed_by(self, key: str) -> "Lookup":
        """Return a copy with a different join key, reusing the size measurement."""
        return replace(self, key=key)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` (inner or left), broadcasting the lookup table if it is small and salting hot keys if not."""
        if self.is_small:
            return facts.join(broadcast(self.table), self.key, how)
        is_hot = isnull(self.key) | self._key_hash().isin(self._hot_hashes(facts))
        num_salts = when(is_hot, HOT_KEY_SALTS).otherwise(1)
        # The salt is deterministic, so a retried task sends each row to the same partition.
        salted = facts.withColumn("salt", pmod(F.hash("*"), num_salts))
        replicated = self.table.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [self.key, "salt"], how).drop(
            "salt"
        )

    def _key_hash(self) -> Column:
        """Hash the join key so that hot keys can be identified regardless of their data type."""
        return xxhash64(
            col(self.key).cast(self.table.schema.toNullable()[self.key].dataType)
        )

    def _hot_hashes(self, facts: DataFrame) -> list[int]:
        """Find hot key hashes in one scan, which is far cheaper than replicating a large table for every salt."""
        if facts.isStreaming:
            return []
        return (
            facts.select(self._key_hash().alias("hash"))
            .freqItems(["hash"], HOT_KEY_SHARE)
            .collect()[0][0]
        )
