"""Tests for benchmark decontamination against a brute-force search. The benchmark items are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col

from tests.llm.support import documents, edited, prose, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm import decontamination, hamming
from visitmart.llm.corpus import TABLE_SCHEMAS, read_corpus
from visitmart.llm.majority import with_majorities


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return set(zip(*(words[offset:] for offset in range(5))))


def reference_similarities(docs, items):
    """Return, for each (document, item) pair, the IDF-weighted share of the item's shingles in the whole document."""
    by_item = {item_id: shingles(text) for item_id, text in items}
    item_frequency = Counter(
        shingle for item_shingles in by_item.values() for shingle in item_shingles
    )

    def weight(shingle_set):
        return sum(
            math.log1p(len(by_item) / item_frequency[shingle])
            for shingle in shingle_set
        )

    by_doc = {doc_id: shingles(text) for doc_id, text, *_ in docs}
    return {
        (doc, item): weight(a & b) / weight(a)
        for doc, b in by_doc.items()
        for item, a in by_item.items()
    }


def collect_matches(spark, texts, items, **options):
    benchmark = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["benchmark"], items)
    )
    matches_df = decontamination.find_benchmark_matches(
        with_conflicting_columns(documents(spark, texts)), benchmark, **options
    )
    return sorted(collect_tuples(matches_df.drop("text_hash")), key=str)


def test_bitwise_majorities_match_naive_bit_counts(spark, rng):
    sizes = (1, 2, 5, 11, 16)
    rows = [[rng.getrandbits(64) - 2**63 for _ in range(16)] for _ in range(30)]
    votes = [col("votes")[i] for i in range(16)]
    majorities_df, majorities = with_majorities(
        make_df(spark, "votes array<long>", zip(rows)), votes, sizes
    )
    for votes, actual in collect_tuples(
        majorities_df.select("votes", array(majorities).alias("found"))
    ):
        for size, majority in zip(sizes, actual):
            bits = [
                bit
                for bit in range(64)
                if 2 * sum(vote >> bit & 1 for vote in votes[:size]) > size
            ]
            assert majority % 2**64 == sum(1 << bit for bit in bits)


@pytest.mark.parametrize("max_bits", [3, 5, 7, 8])
def test_probes_match_every_fingerprint_within_hamming_radius(spark, rng, max_bits):
    def to_signed(value):
        return value - 2**63

    hashes = [rng.getrandbits(64) for _ in range(2000)]
    rows = [
        (
            to_signed(h),
            to_signed(h ^ sum(1 << bit for bit in rng.sample(range(64), max_bits))),
        )
        for h in hashes
    ]
    probes = hamming.with_probes(
        make_df(spark, "fingerprint long, other long", rows),
        decontamination.BLOCKS,
        max_bits,
    )
    matched_df = probes.where(
        col("key").isin(*hamming.segment_keys(col("other"), decontamination.BLOCKS))
    )
    assert matched_df.select("fingerprint").distinct().count() == len(rows)


def test_sample_corpus_contamination_matches_brute_force_without_python_udfs(
    spark, small_dir, plans_run
):
    result = collect_tuples(decontamination.benchmark_contamination(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans_run()
    )
    docs, items = (
        collect_tuples(read_corpus(spark, small_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        pair
        for pair, similarity in reference_similarities(docs, items).items()
        if similarity >= 0.8
    }
    assert (
        expected
        and {
            (doc_id, item)
            for doc_id, _, matched_items, _ in result
            for item in matched_items
        }
        == expected
    )
    assert len(result) == len(docs) and all(
        flag == bool(matched_items) for _, flag, matched_items, _ in result
    )


def test_finds_exact_copies_at_all_lengths_and_offsets_with_partitioned_index(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 30_000)
    items = [
        (length, f"{prose(rng, length - 1)} of") for length in (*range(5, 56), 300)
    ]
    paddings = [
        (prefix_len, suffix_len) for prefix_len in range(5) for suffix_len in (0, 30)
    ]
    contaminated = [
        (item, prefix_len, f"{prose(rng, prefix_len)} {text} {prose(rng, suffix_len)}")
        for item, text in items
        for prefix_len, suffix_len in paddings
    ]
    expected = [
        (doc_id, item, prefix_len, 1.0)
        for doc_id, (item, prefix_len, _) in enumerate(contaminated)
    ]
    assert collect_matches(
        spark, [text for _, _, text in contaminated], items
    ) == sorted(expected, key=str)


def with_insertions(rng, text, *places):
    return " ".join(
        f"{prose(rng, 1)} {word}" if i in places else word
        for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("edit", [edited, with_insertions])
def test_edited_copy_matches_and_scores_equal_reference(spark, rng, edit):
    items = [(item_id, prose(rng, rng.randint(15, 90))) for item_id in range(150)]
    copies = [
        edit(rng, text, *rng.sample(range(len(text.split())), edits))
        for _, text in items
        for edits in (1, 2)
    ]
    texts = [
        f"{prose(rng, rng.randrange(9))} {copy} {prose(rng, 9)}" for copy in copies
    ]
    similarities = reference_similarities(enumerate(texts), items)
    expected = {
        pair: score for pair, score in similarities.items() if round(score, 9) >= 0.8
    }
    actual = {
        (doc_id, item): similarity
        for doc_id, item, _, similarity in collect_matches(spark, texts, items)
    }
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    assert len(actual) == len(expected) > 160


@pytest.mark.parametrize("max_bits", [3, decontamination.MAX_BITS])
def test_finds_edited_copies_at_all_lengths_and_offsets(spark, rng, max_bits):
    items = [(length, prose(rng, length)) for length in range(9, 61)]
    # Generate synthetic corrupted copies: substitute, insert or delete a word, or swap two segments.
    copies = []
    for length, text in items:
        words = text.split()
        for pos in (0, 2, length // 2, length - 1):
            copies += [edited(rng, text, pos), with_insertions(rng, text, pos)]
            copies += [
                " ".join(words[:pos] + words[pos + 1 :]),
                " ".join(words[pos:] + words[:pos]),
            ]
    texts = [
        f"{'before ' * offset}{copy} after after"
        for copy in copies
        for offset in range(4)
    ]
    similarities = reference_similarities(enumerate(texts), items)
    expected = {
        pair: score for pair, score in similarities.items() if round(score, 9) >= 0.8
    }
    actual = {
        (doc_id, item): score
        for doc_id, item, _, score in collect_matches(
            spark, texts, items, max_bits=max_bits
        )
    }
    assert len({(item, doc_id % 4) for doc_id, item in expected}) == 4 * len(items)
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)


def test_passage_score_counts_distinct_shingles_within_margins(spark, rng):
    words = prose(rng, 40).split()
    head = " ".join(words[:20])
    tail = " ".join(words[20:])
    texts = [f"{head} {'gap ' * gap}{tail}" for gap in (10, 11, 60)] + [
        f"{head} {head} {head}"
    ]
    expected = [(0, 1, 0, round(32 / 36, 9)), (1, 1, 0, round(31 / 36, 9))]
    assert collect_matches(spark, texts, [(1, f"{head} {tail}")]) == expected


def test_handles_edge_case_rows_and_ignores_shared_template(spark, rng):
    question = "Wie heißt die größte Stadt, die an der Donau liegt?"
    template = prose(rng, 45)
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    items += [(10 + i, f"{template} {prose(rng, 8)}") for i in range(30)]
    noisy = question.upper().replace(" ", "!!\n")
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, template),
        (None, noisy),
        (5, question),
        (5, question),
        (5, "x"),
    ]
    actual = collect_matches(
        spark, [*rows, (6, f"{prose(rng, 150_000)} {question}")], items
    )
    offsets = [(None, 0), (5, 0), (6, 150_000)]
    assert actual == sorted(
        ((doc_id, item, start, 1.0) for doc_id, start in offsets for item in (1, None)),
        key=str,
    )


def test_empty_benchmark_returns_no_matches(spark, rng):
    assert collect_matches(spark, [prose(rng, 50)], []) == []
