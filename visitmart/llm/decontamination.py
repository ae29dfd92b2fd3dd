"""Benchmark decontamination: find document passages that are exact or near copies of a benchmark item.

1. Slide a shingle-sized window over each text, one word at a time, and compute a SimHash for each window.
2. Probe a multi-index table of the items' highest-weight shingles for all fingerprints within a Hamming radius. This
   is prefix filtering: a passage cannot reach the similarity threshold without containing one of them verbatim.
3. Verify every passage around each hit by computing its exact weighted shingle overlap with the item.

Only built-in Spark functions are used. The corpus is scanned without a shuffle; only candidate passages are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    log1p,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    upper,
    xxhash64,
    zeroifnull,
)

from visitmart.llm import corpus, hamming
from visitmart.llm.majority import with_majorities
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

BLOCKS = 4
MAX_BITS = 7
# Each index row holds five numbers. A larger index is broadcast in chunks of this size, one per corpus scan.
MAX_INDEX_ROWS = 2_000_000
# Fraction of the item's length added to each end of a passage to allow for inserted words.
MARGIN = 0.125
_SIMILARITY_DIGITS = 9


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Find the best passage for each matching pair of document and benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``item_id``, the passage's ``start_word`` (the earliest on ties) and its
    ``similarity``: the fraction of the item's shingle weight that it contains. Shingles are IDF-weighted across items,
    so a shared question template alone does not count as contamination. Case, punctuation and whitespace are ignored.
    A passage is any span of words as long as the item plus both margins. Every passage that reaches ``min_similarity``
    is found, regardless of position or edits; ``max_bits`` only affects how many extra candidates are verified.

    Null texts and texts shorter than a shingle never match, in either input. Duplicate rows count once, null ids are
    preserved, and an empty input produces no rows.
    """
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") >= shingle_words
    )
    items = materialize(items.withColumn("item", xxhash64("words")).distinct())
    weights = materialize(
        _compute_shingle_weights(
            items.select("item", "words").distinct(), shingle_words
        )
    )
    contexts = _find_candidate_contexts(
        docs, _select_prefix_shingles(weights, min_similarity), shingle_words, max_bits
    )

    shingles = contexts.select(
        *corpus.DOCUMENT_KEY, "item", "first", _explode_item_shingles(shingle_words)
    )
    shared = Lookup.measure(
        weights.select("shingle", "offset", "length", "weight"), "shingle"
    ).join(shingles)
    scored = _score_passages(
        shared.withColumn("at", col("first") + col("place")), shingle_words
    )
    verified = scored.filter(col("similarity") >= min_similarity).groupBy(
        *corpus.DOCUMENT_KEY, "item"
    )
    best_passages = verified.agg(
        min_by("start_word", struct(-col("similarity"), "start_word")).alias(
            "start_word"
        ),
        F.max("similarity").alias("similarity"),
    )
    matches = Lookup.measure(items.select("item", "item_id"), "item").join(
        materialize(best_passages)
    )
    return matches.select(*corpus.DOCUMENT_KEY, "item_id", "start_word", "similarity")


def _passage_length() -> Column:
    """Return the passage length in words: the item's ``length`` plus a margin at each end."""
    return col("length") + 2 * ceil(MARGIN * col("length")).cast("int")


def _words() -> Column:
    """Tokenize ``text`` into alphanumeric words. Uppercasing is used because it also makes ß and SS equal."""
    return array_remove(split(upper("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _explode_item_shingles(shingle_words: int) -> Column:
    """Explode ``words`` into one row per ``shingle``, tagged with the row's ``item``. ``place`` is its position."""

    def build_shingle(start: Column) -> Column:
        return struct(
            "item",
            array_join(F.slice("words", start, shingle_words), " ").alias("text"),
        )

    starts = sequence(lit(1), greatest(F.size("words") - shingle_words + 1, lit(1)))
    return posexplode(transform(starts, build_shingle)).alias("place", "shingle")


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute IDF weights for each item's distinct shingles, normalized to sum to 1 per item.

    ``offset`` is the shingle's first position in the item, and ``length`` is the item's word count.
    """
    occurrences = items.select(
        F.size("words").alias("length"), _explode_item_shingles(shingle_words)
    ).select("*", "shingle.*")
    shingles = occurrences.groupBy("shingle", "item", "text", "length").agg(
        F.min("place").alias("offset")
    )
    idf = shingles.groupBy("text").agg(
        log1p(items.count() / count("*")).alias("rarity")
    )
    weight = col("rarity") / F.sum("rarity").over(Window.partitionBy("item"))
    return shingles.join(idf, "text").withColumn("weight", weight).drop("rarity")


def _select_prefix_shingles(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``words`` of each item's top-weighted shingles, such that the rest total below ``min_similarity``."""
    # Break ties in favour of longer shingles, since short words tend to be common.
    weight_window = Window.partitionBy("item").orderBy(
        "weight", length("text"), "offset"
    )
    cumulative_weights = weights.withColumn(
        "so_far", F.sum("weight").over(weight_window)
    )
    prefix_shingles = cumulative_weights.filter(
        col("so_far") >= min_similarity - 10**-_SIMILARITY_DIGITS
    )
    return prefix_shingles.select(
        "item", "offset", "length", split("text", " ").alias("words")
    )


def _fingerprint_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return one row per sliding window of length ``size`` over ``words``, with its ``start`` and ``fingerprint``."""
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    windows = hashed.withColumn(
        "start", explode(sequence(lit(0), greatest(F.size("hashes") - size, lit(0))))
    )
    # Hash each word with its position; otherwise windows dominated by words like "the" get similar fingerprints.
    positional_hashes = [
        expr(f"xxhash64(get(hashes, start + {i}), {i})") for i in range(size)
    ]
    counted, [fingerprint] = with_majorities(windows, positional_hashes, [size])
    return counted.select(*texts.columns, "start", fingerprint.alias("fingerprint"))


def _find_candidate_contexts(
    docs: DataFrame, prefix_shingles: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return the context ``words`` around each document window within ``max_bits`` of a prefix shingle."""
    item_fingerprints = materialize(
        _fingerprint_windows(prefix_shingles, shingle_words).drop("words")
    )
    index = hamming.with_probes(item_fingerprints, BLOCKS, max_bits).select(
        "key", col("fingerprint").alias("wanted"), "item", "offset", "length"
    )

    windows = _fingerprint_windows(
        docs.select(*corpus.document_key_columns(), _words().alias("words")),
        shingle_words,
    )
    probes = windows.withColumn(
        "key", explode(array(hamming.segment_keys(col("fingerprint"), BLOCKS)))
    )
    num_chunks = max(1, math.ceil(index.count() / MAX_INDEX_ROWS))
    chunk_id = pmod(xxhash64("item", "offset"), lit(num_chunks))
    contexts = [
        materialize(
            _extract_hit_contexts(probes, index.filter(chunk_id == i), max_bits)
        )
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.union, contexts).distinct()


def _extract_hit_contexts(
    probes: DataFrame, index: DataFrame, max_bits: int
) -> DataFrame:
    """Slice ``words`` from ``first`` to cover all passages containing a hit. Hits in an exact copy share one slice."""
    hits = probes.join(broadcast(index), "key").filter(
        hamming.distance("fingerprint", "wanted") <= max_bits
    )
    item_start = col("start") - col("offset")
    start = greatest(item_start - _passage_length(), lit(0))
    end = item_start + col("length") + _passage_length()
    words = F.slice("words", start + 1, end - start).alias("words")
    return hits.select(*corpus.DOCUMENT_KEY, "item", start.alias("first"), words)


def _score_passages(shared: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``similarity`` of the passage at each ``start_word`` where a document shares a shingle with an item.

    Uses a running sum: a shingle's weight is added when it enters the sliding passage and subtracted when it leaves.
    A repeated shingle enters only after its previous occurrence has left, so it is counted once.
    """
    pair_key = [*corpus.DOCUMENT_KEY, "item"]
    position = col("at")
    weight = col("weight")
    occurrences = shared.select(
        *pair_key, "offset", "length", "weight", "at"
    ).distinct()
    prev_position = lag("at").over(
        Window.partitionBy(*pair_key, "offset").orderBy("at")
    )
    intervals = occurrences.withColumn(
        "entry",
        greatest(prev_position + 1, position + shingle_words - _passage_length()),
    )

    def make_event(start_word: Column, delta: Column, is_start: bool = False) -> Column:
        return struct(
            start_word.alias("start_word"),
            delta.alias("change"),
            lit(is_start).alias("is_start"),
        )

    events = array(
        make_event(col("entry"), weight),
        make_event(position, lit(0.0), is_start=True),
        make_event(position + 1, -weight),
    )
    running_weight = F.sum("change").over(
        Window.partitionBy(*pair_key).orderBy("start_word")
    )
    scored = intervals.select(*pair_key, inline(events)).withColumn(
        "similarity", F.round(running_weight, _SIMILARITY_DIGITS)
    )
    return scored.filter("is_start").select(*pair_key, "start_word", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_matches` with ``match_options``, leaving the rest unchanged."""
    return corpus.exclude_documents(
        docs, find_benchmark_matches(docs, benchmark, **match_options)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum similarity."""
    docs = corpus.read_corpus(spark, data_dir)
    matches = find_benchmark_matches(
        docs, corpus.read_corpus(spark, data_dir, "benchmark")
    )
    join_key = corpus.document_sort_key().alias("document")
    matches_by_doc = matches.groupBy(join_key).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    doc_keys = docs.select(corpus.document_key_columns()).select("doc_id", join_key)
    return (
        Lookup.measure(materialize(matches_by_doc), "document")
        .join(doc_keys, "left")
        .select(
            "doc_id",
            isnotnull("item_ids").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("similarity").alias("similarity"),
        )
    )
