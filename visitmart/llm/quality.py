"""Quality filtering: two fixed base rules, then robust multivariate outlier detection per language and source.

Outlier detection uses no per-feature thresholds. The expected distribution is fitted on the corpus with an estimator
that is robust to low-quality documents, so sources such as code or tables are scored against similar content.
"""

from collections import Counter
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    min_by,
    posexplode,
    sqrt,
    to_json,
)

from visitmart.llm import corpus
from visitmart.llm.batches import flat_map_rows
from visitmart.llm.robust import fit_robust_estimates, squared_distance
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Set well above the usual Gaussian cutoffs because the statistics of valid short texts have heavier tails.
MAX_DISTANCE = 8.0

# Maps each feature expression to its scale, the smallest meaningful difference. Square roots stabilize the variance
# of the ratios, and the smoothing constants in the denominators keep one unusual word from flagging a short text.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.02,
    "sqrt(n_short_words / n_words)": 0.04,
    "sqrt(n_capital_words / (n_words + 20))": 0.04,
    "sqrt(n_echo_words / (n_words + 20))": 0.04,
    "sqrt(n_repeat_words / (n_words + 20))": 0.1,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.1,
}


class TextStatistics(NamedTuple):
    """Document-level counts, with words split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by any window that occurs more than once
    n_lines: int
    n_short_words: int  # language-independent proxy for function words
    n_capital_words: int
    n_echo_words: int  # words identical to the previous word


def text_statistics(text: str) -> TextStatistics:
    data = text.encode()
    words = data.split()
    length_counts = Counter(map(len, words))
    n_whitespace = len(data) - sum(
        length * count for length, count in length_counts.items()
    )
    lines = [line for line in data.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - n_whitespace,
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_window_words(words),
        n_lines=len(lines),
        n_short_words=sum(
            count
            for length, count in length_counts.items()
            if length <= SHORT_WORD_BYTES
        ),
        n_capital_words=sum(map(str.isupper, map(bytes.decode, words))),
        n_echo_words=sum(map(eq, words, words[1:])),
    )


def _count_repeated_window_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    occurrences = Counter(windows)
    if len(occurrences) == len(windows):
        return 0
    n_covered = end = 0
    for start, window in enumerate(windows):
        if occurrences[window] > 1:
            n_covered += start + REPEAT_WINDOW_WORDS - max(start, end)
            end = start + REPEAT_WINDOW_WORDS
    return n_covered


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    support: float = 0.6,
    min_cohort: int = 50,
) -> DataFrame:
    """Evaluate the quality of each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, ``text_hash``, the :class:`TextStatistics`, ``base_failed`` (too short or too repetitive), the
    reference ``cohort``, the Mahalanobis ``distance`` from that cohort, and ``kept``. The cohort is the document's
    language and source. With fewer than ``min_cohort`` distinct documents, it falls back to the language and then to
    the whole corpus. The fit tolerates an outlier fraction of up to ``1 - support`` per cohort.

    A null text has no words and fails the base rules. Failing rows have no cohort or distance and are excluded from
    the fit. A null language or source is treated as a regular value. Duplicates get the same result but count once in
    the fit, so they cannot dominate it. Empty input returns no rows.
    """
    stats = materialize(_with_statistics(docs))
    features = array(
        [expr(feature) / scale for feature, scale in FEATURES.items()]
    ).alias("point")
    valid_docs = stats.filter("NOT base_failed").select(
        "*", features, _cohort_key("lang", "source").alias("origin")
    )
    examples = materialize(valid_docs.select("lang", "source", "point").distinct())
    cohorts = array(_cohort_key("lang", "source"), _cohort_key("lang"), _cohort_key())

    cohort_mapping = materialize(
        _select_narrowest_cohorts(examples, cohorts, min_cohort)
    )
    selected_cohorts = Lookup.measure(
        cohort_mapping.select("cohort").distinct(), "cohort"
    )
    points = selected_cohorts.join(
        examples.select(explode(cohorts).alias("cohort"), "point")
    )
    estimates = Lookup.measure(
        fit_robust_estimates(points, len(FEATURES), support), "cohort"
    )

    with_estimates = estimates.join(
        Lookup.measure(cohort_mapping, "origin").join(valid_docs)
    )
    scored = with_estimates.select(
        *stats.columns,
        "cohort",
        sqrt(squared_distance(len(FEATURES))).alias("distance"),
    )
    results = scored.unionByName(
        stats.filter("base_failed"), allowMissingColumns=True
    ).drop("lang", "source")
    return results.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def _with_statistics(docs: DataFrame) -> DataFrame:
    def compute_stats(text: str, *metadata):
        yield *metadata, *text_statistics(text)

    stats_schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    texts = docs.select(
        corpus.sanitize_text("text"), *corpus.document_key_columns(), "lang", "source"
    )
    stats = flat_map_rows(
        texts,
        compute_stats,
        f"{corpus.DOCUMENT_KEY_SCHEMA}, lang string, source string, {stats_schema}",
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _cohort_key(*columns: str) -> Column:
    return to_json(array(*columns).cast("array<string>"))


def _select_narrowest_cohorts(
    examples: DataFrame, cohorts: Column, min_cohort: int
) -> DataFrame:
    """Map each ``origin`` to the first of its ``cohorts`` with enough examples, falling back to the last."""
    origins = examples.groupBy("lang", "source").count()
    candidates = origins.select(
        cohorts[0].alias("origin"),
        "count",
        posexplode(cohorts).alias("width", "cohort"),
    )
    sizes = candidates.groupBy("cohort").agg(F.sum("count").alias("size"))
    eligible = candidates.join(
        sizes.filter((col("size") >= min_cohort) | (col("cohort") == _cohort_key())),
        "cohort",
    )
    return eligible.groupBy("origin").agg(min_by("cohort", "width").alias("cohort"))


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the unmodified rows that pass :func:`evaluate_quality` with the given ``settings``."""
    return corpus.exclude_documents(
        docs, evaluate_quality(docs, **settings).filter("NOT kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, its cohort distance, and whether it passes the quality filters."""
    results = evaluate_quality(corpus.read_corpus(spark, data_dir))
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *base_columns, "base_failed", "kept", "distance")
