"""A Parquet table that supports micro-batch upserts from a stream."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from visitmart.frames import force_evaluation, create_empty_df
from visitmart.sources import files


class _Part(NamedTuple):
    """A partition directory that holds batches ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Part":
        return cls(*map(int, name.removeprefix("batches=").split("-")))

    @property
    def name(self) -> str:
        return f"batches={self.first:010d}-{self.last:010d}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per combination of ``keys``.

    A batch's value overwrites the stored one, unless ``combine`` defines an aggregate for the column, such as a sum.

    Each batch is stored as a hidden part, which :meth:`read` merges with the others. Compaction is tiered: every
    ``fold_every`` batches are compacted into one part, every ``fold_every`` of those into a larger one, and so on.
    This keeps the part count low and makes full rewrites less frequent as the table grows. With ``fold_every=1``
    every batch rewrites the table.

    Parts written by this instance are deleted ``grace_seconds`` after compaction, which gives active
    readers time to finish. Parts from earlier runs are never deleted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Mapping[str, Column] = field(default_factory=dict)
    fold_every: int = 10
    grace_seconds: float = 600
    _own_parts: dict[_Part, float] = field(default_factory=dict, init=False, repr=False)

    @property
    def parts_folder(self) -> str:
        return f"{self.path}/_parts"

    def create(self, schema: StructType) -> None:
        """Write the table's schema file if it does not exist yet."""
        if not files.exists(self.spark, self._schema_file()):
            files.write_text(
                self.spark, self._schema_file(), schema.toNullable().json()
            )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Replaying a committed batch leaves the table unchanged."""
        live_parts = self._live_parts()
        if live_parts and batch_id <= live_parts[-1].last:
            force_evaluation(batch_df)
            return
        parts_to_compact = [
            part for part in live_parts if part.last >= self._fold_from(batch_id)
        ]
        if parts_to_compact:
            incoming_df = batch_df.withColumn("batches", lit(f"{batch_id:010d}"))
            batch_df = self._merge(
                incoming_df.unionByName(self._scan(parts_to_compact))
            )
        part = _Part(
            parts_to_compact[0].first if parts_to_compact else batch_id, batch_id
        )
        with files.publishing(self.spark, self._folder(part)) as staging_path:
            batch_df.write.parquet(staging_path)
        self._retire(parts_to_compact, successor=part)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        live_parts = self._live_parts()
        if not live_parts:
            return create_empty_df(self.spark, self._schema())
        df = self._scan(live_parts)
        return self._merge(df) if len(live_parts) > 1 else df.drop("batches")

    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def _schema(self) -> StructType:
        schema_json = files.read_text(self.spark, self._schema_file())
        if schema_json is None:
            raise FileNotFoundError(f"No table was created at {self.path}")
        return StructType.fromJson(json.loads(schema_json))

    def _folder(self, part: _Part) -> str:
        return f"{self.parts_folder}/{part.name}"

    def _fold_from(self, batch_id: int) -> int:
        """Return the first batch ID of the largest compaction range that ends at ``batch_id``."""
        if self.fold_every == 1:
            return 0
        span = 1
        while (batch_id + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        return batch_id + 1 - span

    def _live_parts(self) -> list[_Part]:
        """List the parts that have not been superseded by compaction, oldest first."""
        live_parts = []
        all_parts = map(_Part.named, files.children(self.spark, self.parts_folder))
        for part in sorted(all_parts, key=lambda part: -part.last):
            if not live_parts or part.last < live_parts[0].first:
                live_parts.insert(0, part)
        return live_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.schema(self._schema().add("batches", "string")).option(
            "basePath", self.parts_folder
        )
        return reader.parquet(*map(self._folder, parts))

    def _merge(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "batches"]
        value_columns = [name for name in columns if name not in self.keys]
        agg_exprs = [
            self.combine.get(name, max_by(name, "batches")).alias(name)
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(columns)

    def _retire(self, compacted: Sequence[_Part], successor: _Part) -> None:
        """Update the expiry times of parts written by this instance and delete those that have expired."""
        now = time.monotonic()
        self._own_parts[successor] = float("inf")
        self._own_parts.update(
            {
                part: now + self.grace_seconds
                for part in compacted
                if part in self._own_parts
            }
        )
        for part in [
            part for part, expires_at in self._own_parts.items() if expires_at <= now
        ]:
            files.remove_own_folder(self.spark, self._folder(part))
            del self._own_parts[part]
