"""Tests for language identification against reference naive Bayes and held-out data. The sentences are synthetic."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import collect_tuples
from visitmart.llm import language
from visitmart.llm.corpus import read_corpus

TRAINING_EXAMPLES = [
    ("The weather is nice, and the children are playing.", "en"),
    ("What would you like with that?", "en"),
    ("Das Wetter ist schön, und die Kinder spielen.", "de"),
    ("Погода хорошая, и дети играют.", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_EXAMPLES,
        ("unlabelled words", None),
        (None, "xx"),
        ("1 2 3", "xx"),
    ]
    docs = documents(spark, [(None, text, lang, None) for text, lang in rows])
    return language.train_language_model(
        with_conflicting_columns(docs), language.NgramHasher(bucket_bits=22)
    )


def ngrams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        padded[end - order : end]
        for end in range(4, len(padded) + 1)
        for order in range(1, 5)
    ]


def test_scores_match_reference_naive_bayes(spark, model):
    counts = {
        lang: Counter(
            g
            for text, label in TRAINING_EXAMPLES
            if label == lang
            for g in ngrams(text)
        )
        for _, lang in TRAINING_EXAMPLES
    }
    texts = ["is", "I", "ist", "Дети!", "w 3 a", "中文"]
    for doc_id, predicted, score in collect_tuples(
        language.identify_languages(documents(spark, texts), model)
    ):
        joint_scores = {
            lang: sum(label == lang for _, label in TRAINING_EXAMPLES)
            * math.prod(
                0.99 * lang_counts[gram] / lang_counts.total() + 0.01 / 2**22
                for gram in ngrams(texts[doc_id])
            )
            for lang, lang_counts in counts.items()
        }
        assert predicted == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[predicted] / sum(joint_scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark, model):
    long_text = "the weather " * 20_000 + "die Kinder spielen " * 40_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²½ -_ \u0301"),
        (4, long_text),
        (None, "children"),
        (5, "дети"),
        (5, "дети"),
    ]
    actual = collect_tuples(
        language.identify_languages(
            with_conflicting_columns(documents(spark, rows)), model
        )
    )
    assert [lang for _, lang, _ in sorted(actual, key=str)] == [
        "und",
        "und",
        "und",
        "de",
        "ru",
        "ru",
        "en",
    ]
    assert model.languages == ["de", "en", "ru"] and all(
        (score == 0) == (lang == "und") for _, lang, score in actual
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = documents(
        spark, [(1, "same words", "b", None), (2, "same words", "a", None)]
    )
    for training_df, expected in (
        (tied_docs, ("a", 0.5)),
        (tied_docs.limit(0), ("und", 0.0)),
    ):
        model = language.train_language_model(training_df)
        assert {
            row[1:]
            for row in collect_tuples(language.identify_languages(tied_docs, model))
        } == {expected}
        assert (
            collect_tuples(language.identify_languages(tied_docs.limit(0), model)) == []
        )


def test_preserves_ngrams_across_chunk_boundaries(rng, monkeypatch):
    texts = [prose(rng, num_words) for num_words in (3, 0, 200, 1)]

    def count_buckets_per_text():
        bucket_counts = [Counter() for _ in texts]
        for rows, offsets, buckets in language.NgramHasher().stretches(
            texts, language._build_case_folding_table()
        ):
            for row, row_buckets in zip(rows, np.split(buckets, offsets[1:], axis=1)):
                bucket_counts[row].update(row_buckets.ravel().tolist())
        return bucket_counts

    expected = count_buckets_per_text()
    monkeypatch.setattr(language, "STRETCH_CHARS", 17)
    assert count_buckets_per_text() == expected and [c.total() for c in expected] == [
        len(ngrams(text)) for text in texts
    ]


def test_held_out_accuracy(spark, small_dir):
    labels = dict(
        collect_tuples(read_corpus(spark, small_dir).select("doc_id", "lang"))
    )
    predictions = collect_tuples(language.document_languages(spark, small_dir))
    assert sorted(row[:2] for row in predictions) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
