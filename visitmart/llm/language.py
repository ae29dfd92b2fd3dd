"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per partition, then merges the counts in one aggregation. The model is
a language-by-bucket matrix whose size is independent of the corpus, and is broadcast to score texts without a shuffle.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from visitmart.llm import corpus
from visitmart.llm.batches import iter_column_lists, map_batches

UNDETERMINED = "und"
MAX_MODEL_CELLS = 64 * 1024 * 1024
# Texts are hashed in chunks of this many characters to bound memory usage and fit in the CPU cache.
STRETCH_CHARS = 1 << 17
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``max_order`` into buckets."""

    max_order: int = 4
    bucket_bits: int = 18

    def stretches(
        self, texts: Sequence[str], folding_table: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a sparse text-by-bucket matrix in chunks of ``(rows, offsets, buckets)``.

        ``buckets`` has one row per n-gram order and one column per character; each text starts at its offset. Long
        texts span multiple chunks without losing n-grams at the boundaries. Texts with no letters are skipped.
        """
        overlap = self.max_order - 1
        rows, segments, length = [], [], 0
        for row, text in enumerate(texts):
            code_points = _normalize_text(text, folding_table, overlap)
            for start in range(0, len(code_points) - overlap, STRETCH_CHARS):
                rows.append(row)
                segments.append(code_points[start : start + overlap + STRETCH_CHARS])
                length += len(segments[-1])
                if length >= STRETCH_CHARS:
                    yield np.array(rows), *self._hashed(segments)
                    rows, segments, length = [], [], 0
        if rows:
            yield np.array(rows), *self._hashed(segments)

    def _hashed(self, segments: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        overlap = self.max_order - 1
        lengths = np.array([len(segment) - overlap for segment in segments])
        buckets = np.empty((self.max_order, lengths.sum()), np.intp)
        hashes = np.zeros(lengths.sum(), np.uint32)
        for lag in range(self.max_order):
            hashes ^= np.concatenate(
                [segment[overlap - lag : len(segment) - lag] for segment in segments]
            )
            hashes *= _MULTIPLIER
            buckets[lag] = hashes >> (32 - self.bucket_bits)
            hashes ^= hashes >> 15
        return lengths.cumsum() - lengths, buckets


def _normalize_text(text: str, folding_table: np.ndarray, padding: int) -> np.ndarray:
    """Return the code points of ``padding`` leading spaces and the lowercased words, each followed by one space."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    folded = folding_table.take(
        np.frombuffer(f"{' ' * padding} {text} ".encode("utf-32-le"), np.uint32)
    )
    in_word = folded != _SPACE
    keep_mask = in_word[1:] | in_word[:-1]
    keep_mask[:padding] = True
    return folded[1:][keep_mask]


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the sorted ``languages`` with their log priors and per-bucket log probabilities."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.01
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Each language's distribution is interpolated with a uniform one, weighted by ``smoothing``. Unlike additive
    smoothing, this gives unseen n-grams the same probability in every language, so unknown words do not favour
    low-resource languages. Languages whose texts contain no letters are excluded.
    """
    n_buckets = 1 << hasher.bucket_bits
    labelled_docs = docs.filter("lang IS NOT NULL")
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model of {n_buckets} buckets holds at most {max_languages} languages; use fewer bucket bits"
        )

    ngram_counts = (
        _count_ngrams(labelled_docs, hasher)
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    labels = sorted(doc_counts)
    totals = ngram_counts.toArrow()
    matrix = np.zeros((len(labels), n_buckets))
    rows = pc.index_in(totals["lang"], pa.array(labels, pa.string())).to_numpy()
    matrix[rows, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    has_ngrams = matrix.any(axis=1)
    languages = [label for label, keep in zip(labels, has_ngrams) if keep]
    matrix = matrix[has_ngrams]
    probabilities = (1 - smoothing) * matrix / matrix.sum(
        axis=1, keepdims=True
    ) + smoothing / n_buckets
    priors = np.array([doc_counts[label] for label in languages], float)
    return LanguageModel(
        hasher,
        languages,
        np.log(priors / priors.sum()),
        np.log(probabilities).astype(np.float32),
    )


def _count_ngrams(labelled_docs: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Return per-partition n-gram counts by ``lang`` and ``bucket``."""
    folding_table_bc = labelled_docs.sparkSession.sparkContext.broadcast(
        _build_case_folding_table()
    )
    n_buckets = 1 << hasher.bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for languages, texts in iter_column_lists(batches):
            for language in set(languages):
                language_texts = [
                    text for text, label in zip(texts, languages) if label == language
                ]
                for _, _, buckets in hasher.stretches(
                    language_texts, folding_table_bc.value
                ):
                    totals[language] += np.bincount(
                        buckets.ravel(), minlength=n_buckets
                    )
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    return labelled_docs.select("lang", corpus.sanitize_text("text")).mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's posterior probability; ties go to the first language in sort order. Texts that
    are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    """
    sc = docs.sparkSession.sparkContext
    folding_table_bc = sc.broadcast(_build_case_folding_table())
    log_probabilities_bc = sc.broadcast(model.log_probabilities)
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors

    def predict_batch(ids: list[int | None], texts: list[str]):
        scores = np.tile(log_priors, (len(texts), 1))
        has_letters = np.zeros(len(texts), bool)
        for rows, offsets, buckets in hasher.stretches(texts, folding_table_bc.value):
            has_letters[rows] = True
            for column, weights in enumerate(log_probabilities_bc.value):
                scores[rows, column] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), offsets, dtype=float
                )
        for doc_id, log_scores, is_scorable in zip(ids, scores, has_letters):
            if is_scorable and languages:
                yield doc_id, languages[log_scores.argmax()], 1 / np.exp(
                    log_scores - log_scores.max()
                ).sum()
            else:
                yield doc_id, UNDETERMINED, 0.0

    input_df = docs.select(col("doc_id").cast("long"), corpus.sanitize_text("text"))
    return map_batches(
        input_df, predict_batch, "doc_id long, lang_pred string, score double"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the held-out split."""
    docs = corpus.read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
