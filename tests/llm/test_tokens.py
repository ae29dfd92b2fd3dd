"""Tests for token attribution against offsets from a reference tokenizer library."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm import tokens
from visitmart.llm.corpus import read_corpus
from visitmart.llm.vocabularies import VOCABULARY_FOLDER_VARIABLE, Tokenizer

pytestmark = pytest.mark.skipif(
    VOCABULARY_FOLDER_VARIABLE not in os.environ,
    reason="needs the folder of vocabularies",
)

TEXT = "It's naïve   to split 😀😀 words\n\nlike internationalisation, 日本語 or <|endoftext|> 12345  "


@pytest.fixture(scope="module")
def offsets_of():
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ[VOCABULARY_FOLDER_VARIABLE]}/byte_bpe_50k.json"
    )
    reference.encode_special_tokens = True
    reference.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
    return lambda text: reference.encode(text, add_special_tokens=False).offsets


def test_spans_match_reference_tokenizer(offsets_of):
    assert list(zip(*Tokenizer.load().spans(TEXT))) == offsets_of(TEXT)


@pytest.mark.parametrize("rule", tokens.ATTRIBUTION_RULES)
def test_attribution_matches_per_character_reference(rng, offsets_of, rule):
    spans = offsets_of(TEXT)
    for _ in range(300):
        starts = [rng.randrange(-3, len(TEXT)) for _ in range(rng.randrange(14))]
        sections = [(start, start + rng.randrange(12)) for start in starts]
        section_by_offset = {}
        for index in sorted(range(len(sections)), key=lambda index: sections[index][0]):
            section_by_offset = (
                dict.fromkeys(range(*sections[index]), index) | section_by_offset
            )
        expected_counts = [0] * len(sections)
        expected_crossings = 0
        for span in spans:
            if overlap := [
                section_by_offset[offset]
                for offset in range(*span)
                if offset in section_by_offset
            ]:
                by_rule = {
                    "first": overlap[0],
                    "last": overlap[-1],
                    "largest": Counter(overlap).most_common(1)[0][0],
                }
                expected_counts[by_rule[rule]] += 1
                expected_crossings += (
                    len({section_by_offset.get(offset) for offset in range(*span)}) > 1
                )
        counts, crossings = tokens.count_section_tokens(
            *np.array(spans).T, np.array(sections, int).reshape(-1, 2), rule
        )
        assert (counts.tolist(), crossings) == (expected_counts, expected_crossings)


def test_sample_corpus_paragraph_counts_sum_to_reference_total(
    spark, small_dir, offsets_of
):
    texts = dict(collect_tuples(read_corpus(spark, small_dir).select("doc_id", "text")))
    actual = collect_tuples(tokens.paragraph_token_counts(spark, small_dir))
    assert len(actual) == len(texts)
    for doc_id, total, section_counts, _, unattributed in actual:
        assert (
            total == sum(section_counts) == len(offsets_of(texts[doc_id]))
            and unattributed == 0
        )
        assert len(section_counts) == len(texts[doc_id].split("\n"))


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", [2, 0, 1]), ("last", [1, 0, 2]), ("largest", [2, 0, 1])],
)
def test_token_spanning_two_fields_is_attributed_to_one(spark, rule, counts):
    fields = make_df(
        spark,
        "doc_id long, title string, lead string, body string",
        [(1, "Hello wo", None, "rld again")],
    )
    docs = tokens.concat_text_fields(fields, ["title", "lead", "body"], separator="")
    assert collect_tuples(
        tokens.count_tokens(docs, Tokenizer.load(), "sections", rule)
    ) == [(1, 3, counts, 1, 0)]


def test_null_and_reversed_sections_get_no_tokens(spark):
    sections = [
        None,
        {"start": None, "end": 3},
        {"start": 5, "end": 2},
        {"start": 3, "end": 99},
    ]
    schema = "doc_id long, text string, parts array<struct<start: int, end: int>>"
    docs = make_df(spark, schema, [(1, "one two", sections), (2, "one two", None)])
    actual = collect_tuples(tokens.count_tokens(docs, Tokenizer.load(), "parts"))
    assert sorted(actual) == [(1, 2, [0, 0, 0, 1], 0, 1), (2, 2, [], 0, 2)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb"),
        (3, "a"),
        (3, "a"),
        (4, " " * 1_100_000 + "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    tokenizer = Tokenizer.load()
    actual = [
        row[:3]
        for row in sorted(collect_tuples(tokens.count_tokens(docs, tokenizer)), key=str)
    ]
    assert actual == [
        (1, 0, []),
        (2, 0, []),
        (3, 1, [1]),
        (3, 1, [1]),
        (4, 1_100_000, [1_100_000]),
        (None, 3, [2, 1]),
    ]
    assert collect_tuples(tokens.count_tokens(docs.limit(0), tokenizer)) == []


def reference_token_count(path, text):
    if path.endswith(".model"):
        return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    encoder = tokenizers.Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    return len(encoder.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_attributes_all_tokens_to_paragraphs_with_custom_vocabularies(spark, name):
    path = f"{os.environ[VOCABULARY_FOLDER_VARIABLE]}/{name}"
    texts = [
        "one two\nthree",
        TEXT,
        "1 \U00010000\n\nx",
        None,
        "",
        " \n",
        "many words " * 20_000,
    ]
    tokenizer = Tokenizer.load(path)
    assert len(tokenizer.spans(TEXT)[0]) == reference_token_count(path, TEXT)
    actual = sorted(
        collect_tuples(tokens.count_tokens(documents(spark, texts), tokenizer))
    )
    assert [total for _, total, *_ in actual] == [
        reference_token_count(path, text or "") for text in texts
    ]
    assert (
        all(total == sum(section_counts) for _, total, section_counts, *_ in actual)
        and actual[0][2][1] == 1
    )


def test_ignores_truncation_and_offset_trimming_in_tokenizer_file(tmp_path, offsets_of):
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ[VOCABULARY_FOLDER_VARIABLE]}/byte_bpe_50k.json"
    )
    tokenizer.enable_truncation(4)
    tokenizer.post_processor = tokenizers.processors.ByteLevel(trim_offsets=True)
    tokenizer.save(f"{tmp_path}/limited.json")
    assert list(
        zip(*Tokenizer.load(f"{tmp_path}/limited.json").spans(TEXT))
    ) == offsets_of(TEXT)
