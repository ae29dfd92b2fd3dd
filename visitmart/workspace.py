"""Working directories under the cluster's shared checkpoint directory.

Intermediate tables are written to storage shared by all executors, so an executor failure loses at most
the tasks it was running.
"""

import atexit
import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from visitmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="visitmart-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/visitmart-{sc.applicationId}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that must remain readable by a returned DataFrame."""
    return (
        f"{_temporary_root.get() or shared_root(spark)}/{prefix}-{files.unique_name()}"
    )


def scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory on shared storage that is deleted when the block exits."""
    return files.temporary_folder(spark, shared_root(spark))


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate query output on exit. Results must be consumed or saved inside the block."""
    with scratch_dir(spark) as temp_dir:
        token = _temporary_root.set(temp_dir)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back to truncate the lineage and give Spark size statistics."""
    spark = rows.sparkSession
    path = path or new_output_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
