"""Tests for quality rules: statistics against SQL, estimates against known distributions, verdicts against labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples
from visitmart.llm import quality
from visitmart.llm.corpus import read_corpus
from visitmart.llm.quality_sql import BASE_STATISTICS
from visitmart.llm.robust import fit_robust_estimates


def test_sample_corpus_statistics_match_sql_and_verdicts_match_labels(spark, small_dir):
    verdicts_df = quality.document_quality(spark, small_dir)
    assert_matches_corpus_sql(
        verdicts_df, BASE_STATISTICS, documents=read_corpus(spark, small_dir)
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        collect_tuples(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.02


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", (0, 0, 0, 0, 0)),
        ("é\xa0😀 <b>\x0b#", (3, 7, 3, 0, 0)),
        ("a\n\n \n \na\na \na", (4, 4, 0, 2, 0)),
        ("a " * 8, (8, 8, 0, 0, 0)),
        ("a " * 9 + "b", (10, 10, 0, 0, 9)),
        ("1 2 3 4 5 6 7 8 x 1 2 3 4\n5 6 7 8 y", (18, 18, 0, 0, 16)),
    ],
)
def test_base_statistics_match_hand_computed_values(text, expected):
    assert quality.text_statistics(text)[:5] == expected


def test_robust_estimates_recover_centre_and_covariance_with_one_third_outliers(spark):
    np_rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    centres = {"near": [0, 0], "far": [500, -200]}
    rows = []
    for cohort, centre in centres.items():
        inliers = np_rng.multivariate_normal(centre, covariance, 2000)
        # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
        outliers = np_rng.normal(np.add(centre, [45, -45]), 12, (1000, 2))
        rows += [(cohort, point) for point in np.vstack([inliers, outliers]).tolist()]
    estimates = collect_tuples(
        fit_robust_estimates(
            make_df(spark, "cohort string, point array<double>", rows), 2, support=0.6
        )
    )
    assert len(estimates) == 2
    for cohort, centre, (a, b, c) in estimates:
        whitening = np.array([[a, 0], [b, c]])
        assert np.allclose(centre, centres[cohort], atol=2)
        assert np.allclose(
            np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.12
        )


def test_outlier_detection_is_per_cohort_and_unaffected_by_duplicates(spark, rng):
    def make_table_text():
        return " | ".join(prose(rng, 150).split())

    cases = {
        "prose": [(prose(rng, rng.randint(20, 400)), "en", "web") for _ in range(120)],
        "tables among tables": [(make_table_text(), "en", "tables") for _ in range(60)],
        "copied table among prose": [(make_table_text(), "en", "web")] * 300,
        "shouting": [(prose(rng, 200).upper(), "en", "web")],
        "prose in a small source": [
            (prose(rng, 200), "en", "rare"),
            (prose(rng, 200), None, None),
        ],
        "tables in a small source": [
            (make_table_text(), "en", "rare") for _ in range(3)
        ],
        "very long": [(prose(rng, 200_000), "en", "web")],
        "no words": [(None, "en", "web"), ("", None, None)],
    }
    labels, rows = zip(
        *((label, row) for label, case_rows in cases.items() for row in case_rows)
    )
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    verdicts_df = quality.evaluate_quality(with_conflicting_columns(docs))
    assert_matches_corpus_sql(verdicts_df, BASE_STATISTICS, documents=docs)
    passing = {"prose", "tables among tables", "prose in a small source", "very long"}
    assert {(labels[row["doc_id"]], row["kept"]) for row in records(verdicts_df)} == {
        (c, c in passing) for c in cases
    }


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark, rng):
    text = prose(rng, 100)
    docs = documents(
        spark, [(1, text), (1, "too short"), (None, text), (None, None), (1, text)]
    )
    assert sorted(
        collect_tuples(quality.drop_low_quality(docs).select("doc_id", "text")), key=str
    ) == [
        (1, text),
        (1, text),
        (None, text),
    ]
