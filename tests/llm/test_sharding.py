"""Tests that shards are balanced, ordered and complete."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples
from visitmart.llm import sharding
from visitmart.llm.corpus import read_corpus
from visitmart.llm.sharding_sql import RECORD_SIZES


def group_by_shard(df):
    """Group rows by shard in slot order, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(records(df), key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_sample_corpus_manifest_is_correct_and_balanced(spark, large_dir):
    docs = read_corpus(spark, large_dir)
    manifest = sharding.shard_manifest(spark, large_dir)
    assert_matches_corpus_sql(manifest, RECORD_SIZES, documents=docs)
    shards = group_by_shard(manifest)
    rows = [row for shard in shards.values() for row in shard]
    checksums = {
        doc_id: zlib.crc32(text.encode()) for doc_id, text, *_ in collect_tuples(docs)
    }
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == checksums and list(
        shards
    ) == list(range(24))
    mean_shard_size = sum(row["size"] for row in rows) / 24
    max_record_size = max(row["size"] for row in rows)
    assert all(
        abs(sum(row["size"] for row in shard) - mean_shard_size) <= max_record_size
        for shard in shards.values()
    )


def test_balances_skewed_duplicates_and_sorts_each_shard_across_multiple_tasks(
    spark, capsys
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', repeat(string(id), id % 4)) AS text"
    )
    sharded_df = sharding.assign_shards(docs, shards=7, task_bytes=20_000)
    shards = group_by_shard(sharded_df.withColumn("task", spark_partition_id()))
    sizes = [sum(len(row["text"]) + 8 for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.005)
    assert all(len({row["task"] for row in shard}) >= 3 for shard in shards.values())
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_custom_sort_key_orders_shards_regardless_of_distribution(spark):
    keys = [-(2**63), 2**63 - 1, *range(1, 400), *(2**power for power in range(10, 63))]
    docs = documents(spark, [(key, "text") for key in keys])
    shards = group_by_shard(
        sharding.assign_shards(docs, shards=5, key=col("doc_id"), tolerance=0)
    )
    assert [row["doc_id"] for shard in shards.values() for row in shard] == sorted(keys)
    assert {len(shard) for shard in shards.values()} == {90, 91}


def test_parquet_round_trip_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "long " * 300_000),
        (5, "x", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharding.write_shards(
        sharding.assign_shards(docs.withColumn("SHARD", lit("old"))),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert group_by_shard(stored_df) and collect_multiset(
        stored_df.drop("shard", "slot")
    ) == collect_multiset(docs)
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)
