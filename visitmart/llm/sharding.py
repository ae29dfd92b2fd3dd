"""Range-partition documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan 1993).

An exact histogram of bytes between probe keys is computed from a narrow table of keys and sizes. If no probe is close
enough to an ideal shard boundary, finer probes are added and it is recomputed. The documents are then shuffled once.

A large shard is sorted by multiple tasks. The histogram gives each task its starting row offset, so slots are
contiguous within a shard even though no single task processes all of it.
"""

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    crc32,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from visitmart.functions.planning import collection_literal
from visitmart.llm import corpus
from visitmart.workspace import materialize, scratch_dir

SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
PROBES_PER_REFINEMENT = 64
TASK_BYTES = 256 * 1024 * 1024
_ID_BITS = 22


class KeyRange(NamedTuple):
    """A histogram bin between two probes: minimum key, maximum key, row count and size in bytes."""

    low: int
    high: int
    rows: int
    size: int


class ShardPartition(NamedTuple):
    """A partition sorted by one task: keys from ``low`` to the next partition, filling ``shard`` from ``first_slot``."""

    low: int
    shard: int
    first_slot: int


def record_size() -> Column:
    """Return a document's size in bytes, including the per-record overhead."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent. An id hash suffix lets them span shards."""
    text_hash_bits = shiftleft(xxhash64("text"), _ID_BITS)
    return text_hash_bits.bitwiseOR(
        shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    )


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    key: Column | None = None,
    tolerance: float = 0.005,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Sort ``docs`` by a deterministic integer ``key`` and add zero-based ``shard`` and ``slot`` columns.

    Each shard's byte size is within ``tolerance`` of the mean, unless a single key's size exceeds that margin. The
    boundary then falls on the nearer side of that key, and some shards may be empty. Rows with the same key, such as
    duplicates, get consecutive slots ordered by ``doc_id``. Null keys are treated as 0 and null texts as empty.
    Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key = zeroifnull(content_key() if key is None else key).cast("long")
    with scratch_dir(docs.sparkSession) as temp_dir:
        sizes = materialize(
            docs.select(key.alias("key"), record_size().alias("size")),
            f"{temp_dir}/sizes",
        )
        partitions = _plan_partitions(
            _refine_key_ranges(sizes, shards, tolerance, task_bytes), shards, task_bytes
        )
    lower_bounds, shard_ids, first_slots = zip(*partitions or [ShardPartition(0, 0, 0)])

    key_col, partition_col = (
        _unused_column_name(docs, name) for name in ("key", "part")
    )
    partition_id = col(partition_col)
    keyed_docs = docs.withColumn(key_col, key).withColumn(
        partition_col, _count_probes_up_to(col(key_col), lower_bounds[1:])
    )
    position = (
        row_number().over(Window.partitionBy(partition_id).orderBy(key_col, "doc_id"))
        - 1
    )
    shard_columns = {
        "shard": collection_literal(list(shard_ids), "array<int>")[partition_id],
        "slot": collection_literal(list(first_slots), "array<bigint>")[partition_id]
        + position,
    }
    return (
        keyed_docs.repartitionById(len(lower_bounds), partition_id)
        .withColumns(shard_columns)
        .drop(key_col, partition_col)
    )


def _unused_column_name(df: DataFrame, name: str) -> str:
    return name.rjust(1 + max(map(len, df.columns)), "_")


def _count_probes_up_to(key: Column, probes: list[int]) -> Column:
    """Count the sorted ``probes`` that are less than or equal to ``key``, using binary search."""
    probe_array = collection_literal(list(probes), "array<bigint>")
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "array<int>"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(probe_array, acc + step - 1) <= key, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def _refine_key_ranges(
    sizes: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> list[KeyRange]:
    """Split key ranges until every shard boundary is near a range endpoint and each range fits in one task.

    The data collected to the driver scales with the number of shards and tasks, not with the row count.
    """
    probes: list[int] = []
    while True:
        by_range = sizes.groupBy(_count_probes_up_to(col("key"), probes))
        histogram = by_range.agg(
            F.min("key"), F.max("key"), count("*"), F.sum("size")
        ).collect()
        ranges = sorted(KeyRange(*row[1:]) for row in histogram)
        unresolved = _count_unresolved_boundaries(ranges, shards, tolerance)
        new_probes = set()
        for i, (low, high, _, size) in enumerate(ranges):
            if low < high and (i in unresolved or size > task_bytes):
                n_splits = max(
                    PROBES_PER_REFINEMENT * max(unresolved.get(i, 0), 1),
                    math.ceil(2 * size / task_bytes),
                )
                new_probes.update(
                    high - (high - low) * split // n_splits
                    for split in range(1, n_splits)
                )
        if not new_probes:
            return ranges
        probes = sorted(new_probes.union(key_range.low for key_range in ranges))


def _count_unresolved_boundaries(
    ranges: list[KeyRange], shards: int, tolerance: float
) -> dict[int, int]:
    """Count, per range, the ideal shard boundaries that cannot be snapped to either endpoint within tolerance."""
    byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    mean_shard_bytes = byte_offsets[-1] / shards
    unresolved: dict[int, int] = {}
    for boundary in (shard * mean_shard_bytes for shard in range(1, shards) if ranges):
        i = bisect_right(byte_offsets, boundary) - 1
        if (
            min(boundary - byte_offsets[i], byte_offsets[i + 1] - boundary)
            > tolerance * mean_shard_bytes / 2
        ):
            unresolved[i] = unresolved.get(i, 0) + 1
    return unresolved


def _plan_partitions(
    ranges: list[KeyRange], shards: int, task_bytes: int
) -> list[ShardPartition]:
    """Assign each range to the shard containing its middle byte, and pack each shard's ranges into partitions."""
    total_bytes = sum(key_range.size for key_range in ranges)
    partitions: list[ShardPartition] = []
    byte_offset = partition_bytes = slot = 0
    for low, _, n_rows, size in ranges:
        shard = (2 * byte_offset + size) * shards // (2 * total_bytes)
        if not partitions or shard != partitions[-1].shard:
            slot = 0
        if slot == 0 or partition_bytes + size > task_bytes:
            partitions.append(ShardPartition(low, shard, slot))
            partition_bytes = 0
        byte_offset = byte_offset + size
        partition_bytes = partition_bytes + size
        slot = slot + n_rows
    return partitions


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = corpus.read_corpus(spark, data_dir).select(
        "doc_id", "text", record_size().alias("size"), checksum
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
