"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import re
import string

import pytest
import xxhash

from tests.llm.support import documents, edited, prose, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm import hamming, simhash
from visitmart.llm.components import connected_components
from visitmart.llm.corpus import read_corpus


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(edges):
    components = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return {frozenset(component) for component in components.values()}


def find_near_pairs(fingerprints, max_bits):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "one", "One TWO", "a b c", "É é\x0bA\xa0b\x1cc d", "a a a a b b b b"],
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_fingerprint_counts_every_shingle_of_very_long_text():
    assert simhash.fingerprint("a " * 70_000 + "b " * 70_009) == simhash.fingerprint(
        "b b b"
    )


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    hashes = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, *_ in collect_tuples(read_corpus(spark, small_dir))
    }
    edges = [
        (a, b)
        for a, b in itertools.product(hashes, repeat=2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    expected = [
        (doc, f"{hashes[doc]:016x}", min(group), len(group))
        for group in partition(edges)
        for doc in group
    ]
    assert sorted(collect_tuples(simhash.simhash_groups(spark, small_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_edges_give_same_components_as_brute_force_in_sparse_and_dense_buckets(
    spark, rng, max_bits
):
    def flip_bits(centre, bits, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    dense_centre, *centres = (rng.getrandbits(64) for _ in range(60))
    hashes = {flip_bits(centre, range(64), 3) for centre in centres for _ in range(5)}
    hashes |= {
        flip_bits(dense_centre, bits, 4)
        for bits in (range(32), range(32, 64), range(64))
        for _ in range(90)
    }
    hashes = [value - 2**63 for value in hashes]
    edges = collect_tuples(
        hamming.find_near_duplicate_edges(
            make_df(spark, "fingerprint long", zip(hashes)), max_bits
        )
    )
    assert partition(edges) == partition(find_near_pairs(hashes, max_bits))


def test_connected_components_handles_long_chain_and_large_star(spark, either_join):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, 1000 + n) for n in range(300)]
        + [(-1, -2), (-2, -1)]
    )
    actual = collect_tuples(
        connected_components(make_df(spark, "a long, b long", [*edges, (7000, 7000)]))
    )
    assert (
        partition(actual) == partition(edges)
        and len({component for _, component in actual}) == 3
    )


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark, rng):
    long_text = prose(rng, 30_000)
    text = prose(rng, 40)
    null_id_text = prose(rng, 40)
    rows = [
        (5, long_text),
        (3, edited(rng, long_text, 9)),
        (None, long_text),
        (7, None),
        (6, ""),
        (9, text),
        (9, text),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (9, text.upper() + " "), (None, null_id_text), (5, "alone")]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted(
        (
            (doc_id, len(body.split()))
            for doc_id, body, *_ in collect_tuples(deduplicated_df)
        ),
        key=str,
    )
    assert actual == [(3, 30_000), (5, 1), (6, 0), (9, 40), (None, 40)]


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(simhash.near_duplicate_groups(documents(spark, []))) == []
