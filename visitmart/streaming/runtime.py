"""Streaming query setup: checkpoints, triggers, state stores and sinks."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitmart.sources import files
from visitmart.sources.keyed_table import KeyedTable
from visitmart.workspace import new_output_path

DEFAULT_INTERVAL = "5 seconds"

# State with one row per hour needs few partitions regardless of cluster size, because tasks partially aggregate before
# the shuffle. Extra partitions would only add checkpoint files to every batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

# Use RocksDB for state that grows with users or events, keeping it on executor disks instead of the JVM heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A stream started in the block retains them because it clones the session."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With ``interval=None``, the query uses the ``availableNow`` trigger: it processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def branch(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return StreamRun(f"{self.checkpoint}/{name}", self.interval)

    def stream_id(self, spark: SparkSession) -> str | None:
        """Return Spark's query ID, or None before the first start. The ID is stable for the checkpoint's lifetime."""
        metadata = files.read_text(spark, f"{self.checkpoint}/metadata")
        return metadata and json.loads(metadata)["id"]

    def check_output(self, spark: SparkSession, output_dir: str) -> None:
        """Reject a non-empty ``output_dir`` if the checkpoint is new: reused batch IDs would be skipped as replays."""
        if self.stream_id(spark) is None and files.children(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} holds batches that the checkpoint {self.checkpoint} does not know"
            )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this run's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def start(
        self,
        df: DataFrame,
        handler: BatchHandler,
        state_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``handler`` with each micro-batch's new or changed rows and its ID.

        ``state_conf`` may be :data:`SMALL_STATE_CONF` or :data:`LARGE_STATE_CONF`; session settings apply by default.
        """
        with _override_spark_conf(df.sparkSession, state_conf or {}):
            return self.writer(df).outputMode("update").foreachBatch(handler).start()

    def upsert(
        self,
        df: DataFrame,
        table: KeyedTable,
        state_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into ``table``."""
        self.check_output(df.sparkSession, table.parts_folder)
        table.create(df.schema)
        return self.start(df, table.upsert, state_conf)

    def add_up(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        table: KeyedTable,
        state_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Aggregate each micro-batch and merge it into ``table``, which holds the only copy of the running totals."""
        if not table.combine:
            raise ValueError(
                f"{table.path} replaces its values, so it cannot add up batches"
            )
        self.check_output(df.sparkSession, table.parts_folder)
        table.create(aggregate(df).schema)
        return self.start(
            df,
            lambda batch_df, batch_id: table.upsert(aggregate(batch_df), batch_id),
            state_conf,
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def create_available_now_run(spark: SparkSession) -> StreamRun:
    """Create a run with a new checkpoint that stops after processing all available input."""
    return StreamRun(new_output_path(spark, "checkpoint"), interval=None)
