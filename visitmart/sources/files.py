"""File and directory operations for any Hadoop-compatible file system.

Output is published by renaming it, so, like Spark's own streaming checkpoints, it requires a file system
with atomic renames. This module handles only paths and small control files, never table data.

Existing output is never deleted. Replaced output is moved to a ``_replaced`` directory, from which it
can be restored. Retention of these backups is left to the data owner.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
STAGING_DIR = "_staging"
REPLACED_DIR = "_replaced"
PARALLEL_RENAMES = 16


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    fs_path = _hadoop_path(spark, path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _get_filesystem_and_path(spark, path)
    return fs.exists(fs_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the success marker of a completed job."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def children(spark: SparkSession, directory: str) -> list[str]:
    """List sorted names in ``directory``, excluding those Spark treats as hidden. Return [] if it does not exist."""
    fs, fs_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(fs_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(fs_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, fs_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(fs_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_to_backup(spark: SparkSession, path: str, backup_dir: str) -> None:
    """Move ``path``, if it exists, into ``backup_dir``."""
    if exists(spark, path):
        make_folder(spark, backup_dir)
        move(spark, path, f"{backup_dir}/{_hadoop_path(spark, path).getName()}")


def merge_folder(spark: SparkSession, source: str, target: str) -> None:
    """Merge the directory ``source`` into ``target``, renaming whole subdirectories where possible.

    Existing files in ``target`` are left unchanged, so an interrupted merge is safe to retry.
    """
    fs, target_path = _get_filesystem_and_path(spark, target)

    def plan_renames(status, destination) -> Iterator[tuple]:
        if not fs.exists(destination):
            yield status.getPath(), destination
        elif status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                yield from plan_renames(
                    child, destination.suffix(f"/{child.getPath().getName()}")
                )

    if exists(spark, source):
        _rename_all(
            fs, plan_renames(fs.getFileStatus(_hadoop_path(spark, source)), target_path)
        )


def replace_suffixes(spark: SparkSession, dir_glob: str, old: str, new: str) -> None:
    """Change file name suffixes from ``old`` to ``new`` in all directories matching ``dir_glob``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{dir_glob}/*{old}")
    paths = (status.getPath() for status in fs.globStatus(pattern))
    _rename_all(
        fs,
        (
            (path, _hadoop_path(spark, path.toString().removesuffix(old) + new))
            for path in paths
        ),
    )


def _rename_all(fs, pairs: Iterable[tuple]) -> None:
    """Rename paths in parallel, since each rename is a round trip to the file system."""

    def rename(pair: tuple) -> None:
        if not fs.rename(*pair):
            raise OSError("Could not move {} to {}".format(*pair))

    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(rename, pairs))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small control file, or None if it does not exist."""
    fs, fs_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small control file. An existing file is never overwritten."""
    fs, fs_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{fs_path.getParent().toString()}/.draft-{unique_name()}"
    stream = fs.create(_hadoop_path(spark, temp_path), False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def unique_name() -> str:
    """Generate a name that is unique across runs. The UTC timestamp prefix makes stale files easy to identify."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


def remove_own_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, fs_path = _get_filesystem_and_path(spark, directory)
    fs.delete(fs_path, True)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit.

    ``keep_on_error`` preserves it when the block fails, so that a later run can resume the work.
    """
    temp_dir = f"{parent}/{unique_name()}"
    make_folder(spark, temp_dir)
    succeeded = False
    try:
        yield temp_dir
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            remove_own_folder(spark, temp_dir)


@contextmanager
def publishing(
    spark: SparkSession, target: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` if the block succeeds.

    An existing ``target`` is an error unless ``replace`` is set; it is then backed up once the staged output is ready.
    """
    if exists(spark, target) and not replace:
        raise FileExistsError(f"{target} already exists")
    fs, target_path = _get_filesystem_and_path(spark, target)
    parent = fs.makeQualified(target_path).getParent().toString()
    with temporary_folder(spark, f"{parent}/{STAGING_DIR}") as staging_dir:
        yield f"{staging_dir}/draft"
        if replace:
            move_to_backup(spark, target, f"{parent}/{REPLACED_DIR}/{unique_name()}")
        move(spark, f"{staging_dir}/draft", target)
