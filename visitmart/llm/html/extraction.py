"""Main text extraction with a recurrent block labeller (based on Leonhardt, Anand and Khosla 2020).

Each block is encoded as a vector of tag path, hashed word and layout features. A bidirectional LSTM labels blocks in
the context of the whole page, so a short line within an article is kept and a long reader comment is dropped.
The model is trained on a bounded sample and shipped to the executors, so the pages are never shuffled.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, make_valid_utf8, xxhash64

from visitmart.llm import corpus
from visitmart.llm.batches import map_batches, iter_chunks
from visitmart.llm.html.blocks import Block, LayoutFeatures, parse_blocks
from visitmart.llm.html.examples import (
    SyntheticPageGenerator,
    label_by_landmarks,
    label_by_main_text,
)
from visitmart.llm.html.network import SequenceNetwork, train_network

WORD_BUCKETS = 128
MAX_PATH_FEATURES = 512
# Down-weight word features, since path and layout features generalize better to other languages.
WORD_WEIGHT = 0.3
# Always included in the synthetic page vocabulary, in case the sample has no text.
FALLBACK_WORDS = "the of and a to in is was for with on by at from time year people way day world house".split()
PLAIN_PAGE_SHARE = 0.08
_BLOCKS_PER_MATMUL = 2048

Example = tuple[list[Block], list[float]]


@dataclass
class BlockLabeller:
    """A trained network and its mapping from tag path features to input column indices."""

    path_columns: dict[str, int]
    network: SequenceNetwork

    @classmethod
    def fit(
        cls, examples: Sequence[Example], epochs: int = 8, seed: int = 0
    ) -> "BlockLabeller":
        """Train on per-page blocks and labels: 1 for main text, 0 for boilerplate, NaN for unlabelled."""
        doc_freq = Counter(
            feature
            for blocks, _ in examples
            for feature in set().union(*(block.path for block in blocks))
        )
        top_features = sorted(
            doc_freq, key=lambda feature: (-doc_freq[feature], feature)
        )[:MAX_PATH_FEATURES]
        columns = {feature: column for column, feature in enumerate(top_features)}
        sequences = [
            (_vectorize_blocks(blocks, columns).astype(np.float16), np.float32(labels))
            for blocks, labels in examples
            if blocks
        ]
        return cls(columns, train_network(sequences, epochs, seed))

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return the predicted main text of each page, one block per line."""
        sequences = [parse_blocks(html) for html in pages]
        blocks = [block for sequence in sequences for block in sequence]
        if not blocks:
            return [""] * len(pages)
        vectors = (
            _vectorize_blocks(chunk, self.path_columns)
            for chunk in iter_chunks(blocks, _BLOCKS_PER_MATMUL)
        )
        embeddings = np.vstack([self.network.embed(chunk) for chunk in vectors])
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        masks = np.split(
            self.network.predict(embeddings, lengths) >= 0.5, lengths.cumsum()
        )
        return [
            "\n".join(block.text for block in compress(*page))
            for page in zip(sequences, masks)
        ]


def _vectorize_blocks(
    blocks: Sequence[Block], path_columns: dict[str, int]
) -> np.ndarray:
    path_rows = {path: row for row, path in enumerate({block.path for block in blocks})}
    path_features = np.zeros((len(path_rows), len(path_columns)), np.float32)
    for path, row in path_rows.items():
        path_features[
            row, [path_columns[feature] for feature in path if feature in path_columns]
        ] = 1

    block_words = [block.text.lower().encode().split() for block in blocks]
    buckets = (
        np.fromiter((crc32(word) for words in block_words for word in words), np.int64)
        % WORD_BUCKETS
    )
    flat_indices = (
        np.repeat(
            np.arange(len(blocks)) * WORD_BUCKETS, [len(words) for words in block_words]
        )
        + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    word_features = WORD_WEIGHT * counts / counts.sum(axis=1, keepdims=True)

    layout_features = np.array([block.shape for block in blocks]).reshape(
        -1, len(LayoutFeatures._fields)
    )
    return np.hstack(
        [
            path_features[[path_rows[block.path] for block in blocks]],
            word_features,
            layout_features,
        ],
        dtype=np.float32,
    )


def train_labeller(
    pages: DataFrame,
    main_text_col: str | None = None,
    max_sample_pages: int = 300,
    max_sample_chars: int = 200_000,
    max_sample_blocks: int = 1000,
    n_synthetic_pages: int = 1500,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on up to ``max_sample_pages`` ``html`` pages, hash-sampled from those within both size limits.

    ``main_text_col`` names an optional ground-truth column; pages without ground truth are labelled by their landmarks.
    ``n_synthetic_pages`` pages in common layouts are added, so even empty input produces a usable labeller.
    """
    ground_truth = make_valid_utf8(main_text_col) if main_text_col else lit(None)
    eligible = pages.filter(length("html").between(1, max_sample_chars)).select(
        corpus.sanitize_text("html"), ground_truth
    )
    examples: list[Example] = []
    for html, text in eligible.orderBy(xxhash64("html", lit(seed))).take(
        max_sample_pages
    ):
        if len(blocks := parse_blocks(html)) <= max_sample_blocks:
            examples.append(
                (
                    blocks,
                    (
                        label_by_landmarks(blocks)
                        if text is None
                        else label_by_main_text(blocks, text)
                    ),
                )
            )

    words = FALLBACK_WORDS + [
        word
        for blocks, _ in examples
        for block in blocks
        for word in block.text.split()
    ]
    rng = Random(seed)
    for _ in range(n_synthetic_pages):
        generator = SyntheticPageGenerator(words, rng)
        html, text = (
            generator.make_plain()
            if rng.random() < PLAIN_PAGE_SHARE
            else generator.make()
        )
        blocks = parse_blocks(html)
        examples.append((blocks, label_by_main_text(blocks, text)))
    return BlockLabeller.fit(examples, seed=seed)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Every block of the page is classified, and main text blocks are joined with newlines. Null HTML and pages without
    main text produce an empty string. Malformed markup is parsed on a best-effort basis. Null ids and URLs pass
    through, duplicate rows are preserved, and empty input returns no rows.
    """

    def extract_batch(
        ids: list[int | None], urls: list[str | None], html_pages: list[str]
    ):
        for page_id, url, text in zip(ids, urls, labeller.main_texts(html_pages)):
            yield page_id, url, text, len(text)

    input_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        corpus.sanitize_text("html"),
    )
    return map_batches(
        input_df, extract_batch, "page_id long, url string, text string, n_chars long"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text, stripped of menus, notices, adverts, comments and markup."""
    pages = corpus.read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages))
