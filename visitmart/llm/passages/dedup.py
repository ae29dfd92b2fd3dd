"""Substring deduplication: remove text that already appears in an earlier document.

Paragraphs are matched by MinHash banding, verified by their exact Jaccard similarity, and clustered into components.
Paragraph similarity misses passages embedded in otherwise different paragraphs or split across short lines.
Those are detected in the same passes by exact matching on anchors (minimizers).

The text is scanned three times: to compute signatures, to extract details for candidate matches, and to remove spans.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    make_valid_utf8,
    posexplode,
    struct,
    when,
)

from visitmart.llm import corpus
from visitmart.llm.batches import flat_map_rows
from visitmart.llm.passages.clusters import find_band_collisions, cluster_paragraphs
from visitmart.llm.passages.hashing import PassageHasher, hash_words
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

_WORD = re.compile(r"(\S+)", re.ASCII)
_SIGNATURE_SCHEMA = (
    f"{corpus.DOCUMENT_KEY_SCHEMA}, anchors array<long>,"
    " paragraphs array<struct<start: int, end: int, digest: string, bands: array<long>>>"
)
_CANDIDATE_DETAIL_SCHEMA = (
    f"{corpus.DOCUMENT_KEY_SCHEMA}, paragraphs array<struct<digest: string, shingles: array<long>>>,"
    " places array<struct<anchor: long, start: int, windows: array<int>>>"
)


def find_duplicate_spans(
    docs: DataFrame, hasher: PassageHasher = PassageHasher()
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``text_hash``, and ``start`` and ``end`` word offsets. Spans may overlap.

    A span is either a paragraph whose cluster appears in an earlier document, or a sequence of at least
    ``hasher.min_words`` words that appears in an earlier document. Case and whitespace are ignored.
    """
    docs = docs.select("doc_id", "text")
    signatures = materialize(_compute_signatures(docs, hasher))
    paragraphs = signatures.select(*corpus.DOCUMENT_KEY, inline("paragraphs"))
    members = materialize(find_band_collisions(paragraphs))
    details = materialize(
        _extract_candidate_details(
            docs, _find_candidate_positions(signatures, paragraphs, members), hasher
        )
    )

    shingles = details.select(inline("paragraphs"))
    clusters = cluster_paragraphs(members, shingles, hasher.min_similarity)
    passages = _find_duplicate_passages(
        details.select(*corpus.DOCUMENT_KEY, inline("places")), hasher.min_words
    )
    return _find_duplicate_paragraphs(
        paragraphs.drop("bands"), materialize(clusters)
    ).unionByName(passages)


def _compute_signatures(docs: DataFrame, hasher: PassageHasher) -> DataFrame:
    """Compute each document's sorted distinct anchors and its paragraph hashes."""

    def compute_signature(
        doc_id: int | None, text_hash: int, text: str
    ) -> Iterator[tuple]:
        words, line_ends = hash_words(text)
        yield doc_id, text_hash, np.unique(hasher.anchors(words)[0]), list(
            hasher.paragraphs(words, line_ends)
        )

    return flat_map_rows(
        docs.select(*corpus.document_key_columns(), corpus.sanitize_text("text")),
        compute_signature,
        _SIGNATURE_SCHEMA,
    )


def _find_candidate_positions(
    signatures: DataFrame, paragraphs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return, per document, the colliding ``paragraphs`` first seen in it and the ``ranks`` of its shared anchors."""
    anchors = signatures.select(
        *corpus.DOCUMENT_KEY, posexplode("anchors").alias("rank", "anchor")
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    ranks = Lookup.measure(shared_anchors, "anchor").join(anchors).drop("anchor")

    colliding = Lookup.measure(
        materialize(members.select("digest").distinct()), "digest"
    )
    occurrence = struct(
        *corpus.DOCUMENT_KEY, struct("start", "end", "digest").alias("paragraph")
    )
    first_seen = (
        colliding.join(paragraphs.drop("bands"))
        .groupBy("digest")
        .agg(F.min(occurrence).alias("place"))
    )
    by_doc = ranks.unionByName(
        first_seen.select("place.*"), allowMissingColumns=True
    ).groupBy(*corpus.DOCUMENT_KEY)
    return by_doc.agg(
        collect_list("paragraph").alias("paragraphs"),
        collect_set("rank").alias("ranks"),
    )


def _extract_candidate_details(
    docs: DataFrame, candidates: DataFrame, hasher: PassageHasher
) -> DataFrame:
    """Extract shingles for candidate paragraphs and window hashes for each occurrence of a candidate anchor."""

    def extract_details(
        doc_id: int | None,
        text_hash: int,
        text: str,
        paragraphs: list[dict],
        ranks: list[int],
    ):
        words, _ = hash_words(text)
        shingles = [
            (para["digest"], hasher.shingles(words[para["start"] : para["end"]]))
            for para in paragraphs
        ]
        anchors, offsets = hasher.anchors(words)
        # Windows are only compared within the same 64-bit anchor, so a 32-bit window hash is sufficient.
        windows = (hasher.runs(words, hasher.min_words) >> 32).tolist()
        is_shared = np.isin(anchors, np.unique(anchors)[ranks])
        matches = zip(
            anchors[is_shared].tolist(),
            offsets[:-1][is_shared].tolist(),
            offsets[1:][is_shared].tolist(),
        )
        yield doc_id, text_hash, shingles, [
            (anchor, start, windows[start:end]) for anchor, start, end in matches
        ]

    candidate_docs = corpus.join_annotations(docs, candidates, "inner")
    texts = candidate_docs.select(
        *corpus.document_key_columns(),
        corpus.sanitize_text("text"),
        "paragraphs",
        "ranks",
    )
    return flat_map_rows(texts, extract_details, _CANDIDATE_DETAIL_SCHEMA)


def _find_duplicate_paragraphs(paragraphs: DataFrame, clusters: DataFrame) -> DataFrame:
    clustered = Lookup.measure(clusters, "digest").join(paragraphs, "left")
    return _exclude_first_document(
        clustered.withColumn("content", coalesce("cluster", "digest"))
    )


def _exclude_first_document(spans: DataFrame) -> DataFrame:
    """Return the spans whose ``content`` also appears in an earlier document."""
    doc_key = corpus.document_sort_key()
    content_stats = spans.groupBy("content").agg(
        F.min(doc_key).alias("first"), count("*").alias("count")
    )
    first_seen = Lookup.measure(
        materialize(content_stats.filter("count > 1").drop("count")), "content"
    )
    return (
        first_seen.join(spans)
        .filter(col("first") != doc_key)
        .select(*corpus.DOCUMENT_KEY, "start", "end")
    )


def _find_duplicate_passages(occurrences: DataFrame, window_words: int) -> DataFrame:
    """Return spans covering the windows that also appear in an earlier document.

    Most windows are resolved about a dozen at a time by matching them against the anchor's first occurrence. Only the
    unmatched windows, at the edges of shared passages, are exploded and grouped individually.
    """
    doc_key = corpus.document_sort_key()
    first_seen = occurrences.groupBy("anchor").agg(
        F.min(struct(doc_key.alias("document"), "windows")).alias("first")
    )
    indexed_windows = expr(
        "transform(windows, (window, at) -> named_struct('start', start + at, 'window', window))"
    )
    matched_windows = F.filter(
        indexed_windows, lambda x: array_contains("first.windows", x.window)
    )
    # First occurrences grow linearly with the corpus, so skip the size check for a broadcast join.
    compared = (
        Lookup(materialize(first_seen), "anchor", is_small=False)
        .join(occurrences)
        .select(
            *corpus.DOCUMENT_KEY,
            "anchor",
            when(col("first.document") != doc_key, matched_windows["start"]).alias(
                "copied"
            ),
            F.filter(
                indexed_windows, lambda x: ~array_contains("first.windows", x.window)
            ).alias("others"),
        )
    )
    span_bounds = {
        "start": array_min("copied"),
        "end": array_max("copied") + window_words,
    }
    compared = materialize(compared.withColumns(span_bounds).drop("copied"))
    unmatched_spans = compared.select(
        *corpus.DOCUMENT_KEY, "anchor", inline("others")
    ).withColumns(
        {"content": struct("anchor", "window"), "end": col("start") + window_words}
    )
    matched_spans = compared.filter("start IS NOT NULL").select(
        *corpus.DOCUMENT_KEY, "start", "end"
    )
    return matched_spans.unionByName(_exclude_first_document(unmatched_spans))


def remove_word_spans(
    text: str, starts: list[int], ends: list[int]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove word spans and return the remaining text, the removed word count, and the removed character spans.

    Whitespace on one side of each span is also removed, keeping the side that contains a line break.
    """
    tokens = _WORD.split(text)
    n_words = len(tokens) // 2
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=n_words + 1)
            - np.bincount(ends, minlength=n_words + 1)
        )
        > 0
    )
    offsets = np.cumsum([0, *map(len, tokens)]).tolist()
    spans = []
    for start, end in np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2):
        strip_leading_space = start > 0 and (
            end == n_words or "\n" not in tokens[2 * start]
        )
        shift = 0 if strip_leading_space else 1
        spans.append((offsets[2 * start + shift], offsets[2 * end + shift]))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        int(is_removed.sum()),
        spans,
    )


def remove_duplicate_spans(
    docs: DataFrame, hasher: PassageHasher = PassageHasher()
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each row of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``text_hash`` (of the original text), the remaining ``text``, ``n_removed_words`` and
    ``removed_spans`` (in code points) per row. The document with the smallest id keeps a passage; null ids sort last.
    Text repeated only within one document is kept. Rows with the same id and text count as one document and get the
    same result. Null and short texts are unchanged, a full duplicate becomes empty, and empty input returns no rows.
    """

    def remove_spans(
        doc_id: int | None,
        text_hash: int,
        text: str | None,
        starts: list[int] | None,
        ends: list[int] | None,
    ):
        yield doc_id, text_hash, *(
            remove_word_spans(text, starts, ends) if starts else (text, 0, [])
        )

    spans_by_doc = (
        find_duplicate_spans(docs, hasher).distinct().groupBy(*corpus.DOCUMENT_KEY)
    )
    span_offsets = spans_by_doc.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    annotated = corpus.join_annotations(
        docs.select("doc_id", "text"), span_offsets, "left"
    )
    texts = annotated.select(
        *corpus.document_key_columns(),
        make_valid_utf8("text").alias("text"),
        "starts",
        "ends",
    )
    result_schema = "text string, n_removed_words long, removed_spans array<struct<start: int, end: int>>"
    return flat_map_rows(
        texts, remove_spans, f"{corpus.DOCUMENT_KEY_SCHEMA}, {result_schema}"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the paragraphs and passages that appear in an earlier document."""
    return remove_duplicate_spans(corpus.read_corpus(spark, data_dir)).drop("text_hash")
