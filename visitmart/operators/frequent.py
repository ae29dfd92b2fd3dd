"""Frequent itemset mining over groups, such as buyers, and their members, such as items.

The data is partitioned by each itemset's first member, in ascending order of support, and by bounded chunks of groups.
A task receives only the groups in one chunk that contain that member, projected onto the members that follow it.

A globally frequent itemset meets the local support threshold in at least one chunk, so the first pass mines each
chunk for candidates and the second counts them in the remaining chunks (the SON algorithm; Savasere, Omiecinski and
Navathe 1995). The result is exact and takes two passes regardless of itemset size.

Within a task, each member is represented by a bitmap of its groups. A group's subsets are never enumerated, so even a
group that contains every member costs a task only one bit per member.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

MAX_CHUNK_GROUPS = 250_000

_SETS_PER_BATCH = 10_000
_ITEMSET_COUNT_SCHEMA = "first string, later array<string>, holders long"
_MINED_ITEMSET_SCHEMA = f"{_ITEMSET_COUNT_SCHEMA}, chunk int"


def find_frequent_itemsets(
    memberships: DataFrame, num_groups: int, threshold: int
) -> DataFrame:
    """Return each itemset (sorted ``members``) found in at least ``threshold`` groups, with its support (``holders``).

    ``memberships`` has distinct rows of ``group`` and a string ``member``; ``num_groups`` is the total group count.
    """
    num_chunks = max(1, math.ceil(num_groups / MAX_CHUNK_GROUPS))
    mine_candidates, count_candidates = _make_chunk_mining_functions(
        math.ceil(threshold / num_chunks)
    )
    total_support = F.sum("holders").alias("holders")
    is_frequent = col("holders") >= threshold

    frequent_members = materialize(
        memberships.groupBy("member")
        .agg(count("*").alias("holders"))
        .filter(is_frequent)
    )
    grouped_suffixes = _build_member_suffixes(
        Lookup.measure(frequent_members, "member").join(memberships), num_chunks
    ).groupBy("first", "chunk")
    local_itemsets = grouped_suffixes.applyInArrow(
        mine_candidates, _MINED_ITEMSET_SCHEMA
    )

    # A candidate is sent only to the chunks that have not counted it yet.
    pending_chunks = array_except(
        sequence(lit(0), lit(num_chunks - 1)), collect_list("chunk")
    )
    candidates = materialize(
        local_itemsets.groupBy("first", "later").agg(
            total_support, pending_chunks.alias("open")
        )
    )
    counts = candidates.drop("open")
    if num_chunks > 1:
        pending_candidates = candidates.select(
            "first", "later", explode("open").alias("chunk")
        ).groupBy("first", "chunk")
        counts = counts.union(
            grouped_suffixes.cogroup(pending_candidates).applyInArrow(
                count_candidates, _ITEMSET_COUNT_SCHEMA
            )
        )
    members = sort_array(array_append("later", col("first"))).alias("members")
    return (
        counts.groupBy(members)
        .agg(total_support)
        .filter(is_frequent)
        .union(frequent_members.select(array("member"), "holders"))
    )


def _build_member_suffixes(memberships: DataFrame, num_chunks: int) -> DataFrame:
    """Explode each group into rows of a member (``first``), the group's ``chunk`` and a non-empty suffix (``later``)."""
    members_by_support = sort_array(collect_list(struct("holders", "member")))["member"]
    groups = materialize(
        memberships.groupBy("group").agg(members_by_support.alias("members"))
    )
    chunk = pmod(xxhash64("group"), lit(num_chunks)).cast("int").alias("chunk")
    exploded = groups.select(
        chunk, "members", posexplode("members").alias("at", "first")
    ).filter("at + 1 < size(members)")
    return exploded.select(
        "first",
        "chunk",
        F.slice("members", col("at") + 2, size("members")).alias("later"),
    )


def _make_chunk_mining_functions(threshold: int):
    """Build the per-chunk mining and counting functions. They are closures so workers need not import this package."""
    columns = {
        "first": pa.string(),
        "later": pa.list_(pa.string()),
        "holders": pa.int64(),
        "chunk": pa.int32(),
    }

    def build_bitmaps(groups: pa.Table, min_support: int) -> dict[str, int]:
        suffixes = groups["later"].combine_chunks()
        by_member = pa.table(
            {"member": suffixes.flatten(), "number": suffixes.value_parent_indices()}
        ).group_by("member")
        postings = by_member.aggregate([("number", "list"), ("number", "count")])
        postings = postings.filter(postings["number_count"].to_numpy() >= min_support)
        bitmaps = {}
        for member, group_indices in zip(
            postings["member"].to_pylist(), postings["number_list"]
        ):
            bits = np.zeros(len(groups), bool)
            bits[group_indices.values.to_numpy()] = True
            bitmaps[member] = int.from_bytes(np.packbits(bits), "big")
        return bitmaps

    def extend_itemset(prefix: list[str], extensions: list[tuple[str, int]]):
        extensions = [
            (member, bitmap)
            for member, bitmap in extensions
            if bitmap.bit_count() >= threshold
        ]
        for i, (member, bitmap) in enumerate(extensions):
            yield {"later": [*prefix, member], "holders": bitmap.bit_count()}
            yield from extend_itemset(
                [*prefix, member],
                [
                    (other, bitmap & other_bitmap)
                    for other, other_bitmap in extensions[i + 1 :]
                ],
            )

    def mine_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_fields = {"first": key[0].as_py(), "chunk": key[1].as_py()}
        itemsets = extend_itemset(
            [], sorted(build_bitmaps(pa.Table.from_batches(batches), threshold).items())
        )
        while rows := [
            key_fields | itemset for itemset in islice(itemsets, _SETS_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    def count_candidates(groups: pa.Table, candidates: pa.Table) -> pa.Table:
        bitmaps = build_bitmaps(groups, 1) if len(groups) and len(candidates) else {}
        counts = []
        for head, *tail in candidates["later"].to_pylist():
            bitmap = bitmaps.get(head, 0)
            for member in tail:
                bitmap &= bitmaps.get(member, 0)
            counts.append(bitmap.bit_count())
        return candidates.select(["first", "later"]).append_column(
            "holders", pa.array(counts, pa.int64())
        )

    return mine_candidates, count_candidates
