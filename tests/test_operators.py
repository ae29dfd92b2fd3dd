"""Test the skew-resistant operators against brute-force results, using random data with a hot key."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.support import (
    collect_multiset,
    make_df,
    settings,
    count_shuffled_rows,
    collect_tuples,
)
from visitmart.operators import frequent, similarity, wide
from visitmart.operators.cooccurrence import cooccurrences
from visitmart.operators.frequent import find_frequent_itemsets
from visitmart.operators.joins import Lookup
from visitmart.operators.ranking import with_range_partitioned_prefix_sum
from visitmart.operators.sequences import (
    as_of_join,
    assign_overlapping_blocks,
    with_previous,
    with_prefix_sum,
)
from visitmart.operators.similarity import similar_sets

KEYS = ["hot"] * 5 + ["a", "b", "c", ""]
CELL_SCHEMA = "uid string, column_name string, n long"


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_previous_row_is_found_across_blocks(spark, rng, block_width):
    rows = sorted({(rng.choice(KEYS), rng.randrange(-200, 200)) for _ in range(200)})
    expected = [
        (*row, prev[1] if prev[0] == row[0] else None)
        for prev, row in zip([(None,), *rows], rows)
    ]
    block = floor(col("at") / block_width)
    lagged = with_previous(
        make_df(spark, "key string, at long", rows), ["key"], ["at"], block, ["at"]
    )
    assert (
        sorted(map(tuple, lagged.select("key", "at", "previous.at").collect()))
        == expected
    )


@pytest.mark.parametrize(("reach", "block_width"), [(3, 10), (10, 10), (25, 10)])
def test_overlapping_blocks_cover_lookback_window_of_each_row(
    spark, reach, block_width
):
    times = range(-30, 30)
    rows = collect_tuples(
        assign_overlapping_blocks(
            make_df(spark, "at long", zip(times)), "at", reach, block_width
        )
    )
    primary_blocks = {ts: block for ts, block, is_context in rows if not is_context}
    assert sorted(ts for ts, _, is_context in rows if not is_context) == list(times)
    required = {
        (earlier, primary_blocks[ts])
        for ts in times
        for earlier in times
        if 0 <= ts - earlier <= reach
    }
    assert {row[:2] for row in rows} >= required


def test_prefix_sums_span_blocks_and_keep_null_keys(spark, rng):
    rows = [(rng.choice([*KEYS, None]), i**3, rng.randrange(5)) for i in range(150)]
    expected = Counter(
        (
            key,
            ts,
            n,
            sum(r[2] for r in rows if r[0] == key and r[1] < ts),
            sum(r[2] for r in rows if r[0] == key),
        )
        for key, ts, n in rows
    )
    df = make_df(spark, "key string, at long, n long", rows)
    blocks = df.withColumn("block", floor(col("at") / 99_999))
    assert (
        collect_multiset(
            with_prefix_sum(blocks, ["key"], ["block"], ["at"], col("n")).drop("block")
        )
        == expected
    )
    assert (
        collect_multiset(
            with_range_partitioned_prefix_sum(df, ["key"], ["at"], col("n"))
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("block_ms", [2, 1000])
def test_as_of_join_finds_nearest_row_within_tolerance(spark, rng, forward, block_ms):
    left = [
        (row_id, rng.choice([*KEYS, "alone"]), rng.randrange(-60, 60))
        for row_id in range(300)
    ]
    right = [
        (rng.choice(KEYS), rng.randrange(-60, 60), rng.choice("xyz"))
        for _ in range(120)
    ]

    def find_nearest(key, left_ts):
        gaps = [
            ((ts - left_ts) * (1 if forward else -1), value, ts)
            for other, ts, value in right
            if other == key
        ]
        _, value, ts = min(
            (gap for gap in gaps if 0 <= gap[0] <= 7), default=(None, None, None)
        )
        return ts, value

    sides = make_df(spark, "id long, key string, at long", left), make_df(
        spark, "key string, ms long, v string", right
    )
    joined = as_of_join(*sides, ["key"], "at", "ms", 7, forward, block_ms)
    assert sorted(collect_tuples(joined)) == [
        (row_id, key, ts, *find_nearest(key, ts)) for row_id, key, ts in left
    ]


@pytest.mark.parametrize("block_members", [4, 1000])
def test_cooccurrences_with_single_and_multiple_tiles(spark, rng, block_members):
    rows = [
        (rng.choice([0, rng.randrange(120)]), f"m{rng.randrange(25)}")
        for _ in range(700)
    ]
    groups = defaultdict(set)
    for group, member in rows:
        groups[group].add(member)
    counts = Counter(
        pair
        for members in groups.values()
        for pair in itertools.product(members, repeat=2)
    )
    expected = {
        (a, b, count, counts[a, a], counts[b, b])
        for (a, b), count in counts.items()
        if a != b
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        pairs = cooccurrences(
            make_df(spark, "basket long, item string", rows),
            ["basket"],
            "item",
            block_members,
        )
        assert collect_multiset(
            pairs.select("member", "other", "shared", "member_groups", "other_groups")
        ) == Counter(expected)


@pytest.mark.parametrize("chunk_groups", [40, 1000])
def test_frequent_itemsets_with_single_and_multiple_chunks(
    spark, rng, monkeypatch, chunk_groups
):
    baskets = [
        sorted(
            rng.sample(["", "a", "b", "c", "D", "é", "я", "😀"], rng.randrange(1, 7))
        )
        for _ in range(200)
    ]
    support = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in itertools.combinations(basket, size)
    )
    rows = [
        (group, member) for group, basket in enumerate(baskets) for member in basket
    ]
    monkeypatch.setattr(frequent, "MAX_CHUNK_GROUPS", chunk_groups)
    itemsets = collect_tuples(
        find_frequent_itemsets(
            make_df(spark, "group long, member string", rows),
            len(baskets),
            threshold=11,
        )
    )
    assert sorted(itemsets) == sorted(
        (list(subset), count) for subset, count in support.items() if count >= 11
    )


def test_frequent_itemsets_handle_accounts_containing_every_item(spark):
    items = [f"item{n:04d}" for n in range(1500)]
    rows = [
        (account, item)
        for item in items
        for account in ("shared", "reseller", f"fan of {item}")
    ]
    itemsets = find_frequent_itemsets(
        make_df(spark, "group string, member string", rows), len(items) + 2, threshold=3
    )
    assert sorted(collect_tuples(itemsets)) == [([item], 3) for item in items]


def test_itemset_mining_task_receives_only_groups_containing_its_item(
    spark, monkeypatch
):
    task_sizes = []
    original_apply = GroupedData.applyInArrow

    def record_task_sizes(grouped, *args):
        task_sizes.extend(row["count"] for row in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_task_sizes)
    rows = [(group, f"{prefix}{group % 20}") for group in range(100) for prefix in "ab"]
    actual = collect_tuples(
        find_frequent_itemsets(
            make_df(spark, "group long, member string", rows), 100, threshold=5
        )
    )
    expected = [
        ([f"{prefix}{i}" for prefix in prefixes], 5)
        for i in range(20)
        for prefixes in ("a", "b", "ab")
    ]
    assert sorted(actual) == sorted(expected)
    assert max(task_sizes) == 5


def test_large_lookup_spreads_hot_key_across_partitions(spark):
    facts = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup = Lookup.measure(
        spark.range(40_000).selectExpr("id AS key", "-id AS label"), "key", max_bytes=0
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = Counter(
            pid
            for pid, _ in collect_tuples(
                lookup.join(facts).select(spark_partition_id(), "label")
            )
        )
    assert sum(sizes.values()) == 40_000 and max(sizes.values()) < 10_000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [10, 10_000])
def test_broadcast_and_salted_lookups_match_plain_join(spark, rng, how, max_bytes):
    facts = make_df(
        spark,
        "key string, id long",
        [(rng.choice([*KEYS, None]), row_id) for row_id in range(200)],
    )
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "x"), ("a", None), (None, "y")],
    )
    lookup = Lookup.measure(lookup_df, "key", max_bytes)
    assert lookup.is_small == (max_bytes == 10_000)
    assert collect_multiset(lookup.join(facts, how)) == collect_multiset(
        facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("fill", [None, 0])
def test_pivot_and_unpivot_round_trip_for_any_column_name(spark, fill):
    names = [
        "a.b",
        "back`tick",
        "it's",
        "null",
        "cells",
        "n",
        "я ${x}",
        "a\\b",
        "line\nbreak",
    ]
    cells = [(f"u{i % 3}", name, i + 1) for i, name in enumerate(names)]
    pivoted = wide.pivot_cells(make_df(spark, CELL_SCHEMA, cells), names, fill)
    assert pivoted.columns == ["uid", *names]
    assert collect_multiset(wide.unpivot_cells(pivoted)) == Counter(
        (*cell, 0 if fill is None else 6) for cell in cells
    )


def test_pivot_keeps_rows_without_values_in_requested_columns(spark):
    df = wide.pivot_cells(
        make_df(spark, CELL_SCHEMA, [("u1", "a", 2), ("u2", "unwanted", 1)]),
        ["a"],
        fill=0,
    )
    assert sorted(collect_tuples(df)) == [("u1", 2), ("u2", 0)]
    assert sorted(collect_tuples(wide.unpivot_cells(df, keep_empty=True))) == [
        ("u1", "a", 2, 0),
        ("u2", None, None, 1),
    ]


def test_exceeding_pivot_column_limit_raises_instead_of_truncating(spark):
    cells = make_df(spark, CELL_SCHEMA, [("u1", name, 1) for name in "abc"])
    with settings(spark, {wide.MAX_COLUMNS_SETTING: "2"}), pytest.raises(
        wide.TooManyColumns
    ):
        wide.column_names(cells)


def test_unrelated_keys_do_not_change_neighbors(spark, rng):
    def find_neighbors(sets):
        df = make_df(
            spark,
            "uid string, item long",
            [(uid, item) for uid, items in sets.items() for item in items],
        )
        return {
            row
            for row in collect_tuples(similar_sets(df, "uid", "item", 0.5, partners=2))
            if row[0] in base
        }

    base = {f"fan{n}": rng.sample(range(12), 8) for n in range(100)}
    assert (
        find_neighbors(base)
        == find_neighbors(base | {f"crowd{n}": range(100, 108) for n in range(1000)})
        != set()
    )


def test_duplicate_sets_are_matched_through_representatives(spark):
    sets = {f"copy{n:03}": range(8) for n in range(300)} | {
        "near": range(9),
        "one": (50, 51),
        "twin": (50, 51),
    }
    df = make_df(
        spark,
        "uid string, item long",
        [(uid, item) for uid, items in sets.items() for item in items],
    )
    pairs = collect_tuples(similar_sets(df, "uid", "item", 0.5, partners=3))
    assert Counter(uid for uid, *_ in set(pairs)) == dict.fromkeys(sets, 3) | {
        "one": 1,
        "twin": 1,
    }
    assert {other for _, other, *_ in pairs} == {
        "copy000",
        "copy001",
        "copy002",
        "copy003",
        "one",
        "twin",
    }


@pytest.mark.parametrize("band_hashes", [4, 7])
def test_similar_sets_matches_both_duplicates_and_isolated_pairs(
    spark, rng, band_hashes
):
    sets = {f"copy{n}": set(range(8)) for n in range(400)}
    for n in range(300):
        sets[f"left{n}"] = set(rng.sample(range(500), 6))
        sets[f"right{n}"] = set(sorted(sets[f"left{n}"])[:4]) | {1000 + n, 2000 + n}
    sets["too small"] = set(range(4))
    df = make_df(
        spark,
        "uid string, item long",
        [(uid, item) for uid, items in sets.items() for item in items] * 2,
    )
    pairs = collect_tuples(
        similar_sets(
            df, "uid", "item", 0.5, partners=5, min_size=5, band_hashes=band_hashes
        )
    )
    for uid, other, overlap, jaccard in pairs:
        assert uid != other and "too small" not in (uid, other)
        assert overlap == len(sets[uid] & sets[other])
        assert 0.5 <= jaccard == overlap / len(sets[uid] | sets[other])
    neighbor_counts = Counter(uid for uid, _ in {row[:2] for row in pairs})
    assert sum(neighbor_counts.values()) == len(pairs)
    assert all(neighbor_counts[f"copy{n}"] == 5 for n in range(400))
    assert sum(neighbor_counts[f"left{n}"] > 0 for n in range(300)) >= 0.9 * 300


def test_each_set_is_shuffled_once_per_band(spark, rng, tmp_path):
    n_keys, n_bands = 2000, 72
    df = make_df(
        spark,
        "uid long, item long",
        [(n, item) for n in range(n_keys) for item in rng.sample(range(60), 8)],
    )
    n_shuffled = count_shuffled_rows(
        spark,
        tmp_path / "log",
        lambda: similar_sets(df, "uid", "item", 0.5, partners=5),
    )
    assert n_keys * n_bands <= n_shuffled < 1.5 * n_keys * n_bands


def test_tiling_large_buckets_does_not_change_neighbors(spark, rng, monkeypatch):
    sets = {
        n: {0, 1, 2, *rng.sample(range(3, 40), rng.randint(1, 9))} for n in range(400)
    }
    df = make_df(
        spark,
        "uid long, item long",
        [(uid, item) for uid, items in sets.items() for item in items],
    )
    expected = collect_multiset(similar_sets(df, "uid", "item", 0.5, partners=3))
    assert expected and all(
        overlap == len(sets[uid] & sets[other]) for uid, other, overlap, _ in expected
    )
    original_in_tiles = similarity._in_tiles
    calls = []
    monkeypatch.setattr(similarity, "TILE_SETS", 40)
    monkeypatch.setattr(
        similarity,
        "_in_tiles",
        lambda *args: calls.append(args) or original_in_tiles(*args),
    )
    assert (
        collect_multiset(similar_sets(df, "uid", "item", 0.5, partners=3)) == expected
        and calls
    )
