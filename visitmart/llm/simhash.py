"""Near-duplicate document detection with SimHash (Charikar 2002) and multi-index hashing."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
)

from visitmart.llm import corpus
from visitmart.llm.batches import flat_map_rows
from visitmart.llm.components import connected_components
from visitmart.llm.hamming import BITS, find_near_duplicate_edges
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_bits``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest
    id), ``group_size`` and ``is_first``. Null texts and texts with no words share fingerprint 0, so they form a group.
    A row with a null id is linked like any other, but is first only if all ids in its group are null. Empty input
    returns no rows. Fingerprints are deduplicated before the search, so exact duplicates cost only one row each.
    """

    def fingerprint_row(doc_id: int | None, text_hash: int, text: str):
        yield doc_id, text_hash, fingerprint(text, shingle_words)

    texts = docs.select(*corpus.document_key_columns(), corpus.sanitize_text("text"))
    fingerprints = materialize(
        flat_map_rows(
            texts, fingerprint_row, f"{corpus.DOCUMENT_KEY_SCHEMA}, fingerprint long"
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            materialize(fingerprints.select("fingerprint").distinct()), max_bits
        )
    )
    with_components = Lookup.measure(
        components.toDF("fingerprint", "component"), "fingerprint"
    ).join(fingerprints, "left")
    members = with_components.withColumn(
        "component", coalesce("component", "fingerprint")
    )

    sort_key = corpus.document_sort_key()
    groups = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    with_groups = Lookup.measure(
        materialize(groups.filter("group_size > 1")), "component"
    ).join(members, "left")
    first_key = coalesce("first", sort_key)
    return with_groups.select(
        *corpus.DOCUMENT_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one copy of the first row of each group from :func:`near_duplicate_groups`."""
    groups = materialize(
        near_duplicate_groups(docs, shingle_words, max_bits).filter("group_size > 1")
    )
    duplicate_keys = groups.filter("NOT is_first").select(*corpus.DOCUMENT_KEY)
    repeated_first_keys = (
        groups.filter("is_first")
        .groupBy(*corpus.DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if repeated_first_keys.isEmpty():
        return corpus.exclude_documents(docs, duplicate_keys)
    row = struct("*")
    deduplicated = (
        corpus.only(docs, repeated_first_keys)
        .groupBy("doc_id", "text")
        .agg(min_by(row, to_json(row)).alias("row"))
    )
    return corpus.exclude_documents(
        docs, duplicate_keys.union(repeated_first_keys)
    ).union(deduplicated.select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, with the smallest id and the size of its near-duplicate group."""
    groups = near_duplicate_groups(corpus.read_corpus(spark, data_dir))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return groups.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "group_size"
    )
