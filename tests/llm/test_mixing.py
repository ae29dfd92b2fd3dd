"""Tests that raking (iterative proportional fitting) meets its targets and sampling uses the fitted probabilities."""

import re

import numpy as np
import pytest

from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm import mixing
from visitmart.llm.mixing import Target


def run_rake(spark, token_counts, targets, token_share):
    rows = [
        ({"source": source, "lang": lang}, count)
        for (source, lang), count in token_counts.items()
    ]
    cells = make_df(
        spark, "cell struct<source: string, lang: string>, tokens long", rows
    )
    return {
        tuple(cell.values()): p
        for cell, p in collect_tuples(
            mixing.rake(cells, targets, token_share, tolerance=1e-5)
        )
    }


def test_raking_matches_dense_numpy_reference(spark):
    token_counts = np.array([[900.0, 100.0], [300.0, 200.0], [250.0, 250.0]])
    source_shares = np.array([0.5, 0.3, 0.2])
    lang_shares = np.array([0.6, 0.4])
    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= (400 * source_shares / fitted.sum(axis=1))[:, None]
        fitted *= 400 * lang_shares / fitted.sum(axis=0)
    cells = [(source, lang) for source in "abc" for lang in "xy"]
    targets = {
        "source": Target({"a": 5, "b": 3, "c": 2}),
        "lang": Target({"x": 0.6, "y": 0.4, "absent": 9}),
    }
    actual = run_rake(
        spark, dict(zip(cells, map(int, token_counts.flat))), targets, token_share=0.2
    )
    assert actual == pytest.approx(
        dict(zip(cells, (fitted / token_counts).flat)), abs=1e-4
    )


def test_fully_samples_scarce_source_and_excludes_zero_weight_source(spark):
    token_counts = {
        ("scarce", "x"): 10,
        ("a", "x"): 1000,
        (None, "x"): 490,
        ("unwanted", "x"): 500,
    }
    actual = run_rake(
        spark,
        token_counts,
        {"source": Target({"unwanted": 0}), "lang": Target()},
        token_share=0.25,
    )
    assert [
        actual[cell] * count for cell, count in token_counts.items()
    ] == pytest.approx([10, 245, 245, 0], rel=0.02)


def test_raking_above_cell_limit_gives_same_result_without_window(
    spark, monkeypatch, plans_run
):
    token_counts = {
        ("a", "x"): 400,
        ("a", None): 300,
        (None, "x"): 200,
        (None, None): 200,
    }
    targets = {"source": Target(), "lang": Target({"x": 2})}
    with monkeypatch.context() as patch:
        patch.setattr(mixing, "MAX_WINDOW_CELLS", 3)
        without_window = run_rake(spark, token_counts, targets, token_share=0.2)
    assert "Window" not in plans_run()
    assert without_window == pytest.approx(
        run_rake(spark, token_counts, targets, token_share=0.2)
    )


def test_sampling_meets_targets_and_depends_only_on_seed(spark):
    profiles = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "id AS text_hash",
        "if(id % 10 < 8, 'hot', 'cold') AS source",
        "1 + id % 7 AS n_tokens",
    )

    def collect_sample(df, seed):
        sample = mixing.sample_profiles(df, {"source": Target()}, 0.2, seed).where(
            "sampled"
        )
        return set(collect_tuples(sample.select("doc_id", "source", "n_tokens")))

    sample = collect_sample(profiles, 1)
    for source in ("hot", "cold"):
        assert sum(
            count for _, doc_source, count in sample if doc_source == source
        ) == pytest.approx(24_000, rel=0.04)
    assert (
        collect_sample(profiles.repartition(3), 1)
        == sample
        != collect_sample(profiles, 2)
    )


def test_sample_corpus_meets_all_three_targets_without_python_udfs(
    spark, large_dir, plans_run
):
    mixture_pdf = mixing.training_mixture(spark, large_dir).toArrow().to_pandas()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans_run()
    )
    token_budget = mixing.TRAINING_SHARE * mixture_pdf.n_tokens.sum()
    for column, target in mixing.TRAINING_MIX.items():
        totals = mixture_pdf.n_tokens.groupby(mixture_pdf[column]).sum()
        weights = totals**target.exponent * [
            target.weights.get(value, target.default) for value in totals.index
        ]
        expected_tokens = (
            (mixture_pdf.n_tokens * mixture_pdf.probability)
            .groupby(mixture_pdf[column])
            .sum()
        )
        assert np.allclose(
            expected_tokens, token_budget * weights / weights.sum(), rtol=0.01
        )


def test_profiles_include_word_count_and_topic(spark):
    texts = [
        None,
        " \n",
        "The COURT ruled on\tcopyright and price",
        "server price",
        "word " * 200_000,
    ]
    profiles = mixing.build_document_profiles(
        with_conflicting_columns(documents(spark, texts))
    ).orderBy("doc_id")
    expected = [
        ("general", 0),
        ("general", 0),
        ("legal", 7),
        ("commerce", 2),
        ("general", 200_000),
    ]
    assert collect_tuples(profiles.select("topic", "n_tokens")) == expected


def test_full_sample_keeps_all_rows_with_words(spark):
    rows = [(1, "a b", "en", "web"), (1, "a b", "en", "web"), (None, "c", None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None, "en", "web"), (2, "", "de", "other")])
    )
    sample_df = mixing.sample_mixture(
        docs, {"source": Target(exponent=1), "lang": Target(exponent=1)}, token_share=1
    )
    assert (
        sample_df.columns == docs.columns
        and sorted((row[:4] for row in collect_tuples(sample_df)), key=str) == rows
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="negative"):
        Target({"web": -1})
    with pytest.raises(ValueError, match="token_share"):
        mixing.rake(None, {}, token_share=1.5)
