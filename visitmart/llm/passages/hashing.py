"""Per-document hashing: MinHash bands for paragraphs and anchors (minimizers) for exact passage matching."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from visitmart.llm.batches import iter_chunks

# Process long texts in chunks of this many words to bound the size of intermediate matrices.
_SLICE_WORDS = 4096


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and hashes per band needed for pairs at ``similarity`` to reach the target ``recall``.

    Picks the layout with the longest bands within ``max_hashes``, which minimizes false positives.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        miss_probability = 1 - similarity**rows_per_band
        for n_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - miss_probability**n_bands >= recall:
                return n_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def hash_words(text: str) -> tuple[np.ndarray, list[int]]:
    """Return hashes of the lowercased words, split on ASCII whitespace, and the word offset of each line end."""
    words, line_ends = [], []
    for line in text.lower().encode().split(b"\n"):
        words += line.split()
        line_ends.append(len(words))
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(
            np.int64
        ),
        line_ends,
    )


def _random_odd_integers(count: int, seed: int) -> np.ndarray:
    values = [xxhash.xxh64_intdigest(str(i).encode(), seed) | 1 for i in range(count)]
    return np.array(values, np.uint64).view(np.int64)


@dataclass(frozen=True)
class PassageHasher:
    """Thresholds and hash functions for duplicate passage detection.

    Sequences of at least ``min_words`` words are duplicates if they match exactly. Paragraphs that reach either
    ``min_words`` or ``min_paragraph_words`` are near-duplicates at a Jaccard similarity of ``min_similarity`` or more.
    A pair at the threshold is detected with probability ``recall``, and more similar pairs almost always.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    min_paragraph_words: int = 20

    def __post_init__(self) -> None:
        if self.min_words < max(self.shingle_words, 3):
            raise ValueError(
                "min_words must be at least 3, and at least the length of a shingle"
            )
        if self.min_paragraph_words < self.shingle_words:
            raise ValueError(
                "min_paragraph_words must be at least the length of a shingle"
            )

    @cached_property
    def _word_factors(self) -> np.ndarray:
        return _random_odd_integers(self.min_words, seed=1)

    @cached_property
    def _permutations(self) -> np.ndarray:
        layout = tune_bands(self.min_similarity, self.recall, self.max_hashes)
        return _random_odd_integers(math.prod(layout), seed=2).reshape(layout)

    def runs(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words."""
        return (
            np.correlate(words, self._word_factors[:length])
            if len(words) >= length
            else words[:0]
        )

    def paragraphs(
        self, words: np.ndarray, line_ends: list[int]
    ) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Yield the start and end word offsets, 128-bit digest, and band keys of each line that is long enough."""
        for start, end in zip([0, *line_ends], line_ends):
            if end - start >= min(self.min_words, self.min_paragraph_words):
                line = words[start:end]
                yield start, end, xxhash.xxh3_128_hexdigest(line), self._bands(
                    self.runs(line, self.shingle_words)
                )

    def _bands(self, shingles: np.ndarray) -> np.ndarray:
        permuted = (
            np.multiply.outer(self._permutations, chunk)
            for chunk in iter_chunks(shingles, _SLICE_WORDS)
        )
        return np.minimum.reduce([values.min(axis=2) for values in permuted]).sum(
            axis=1
        )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        return np.unique(self.runs(words, self.shingle_words))

    def anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hashes and window offsets: each anchor's first window, then the total window count.

        A window is an n-gram of ``min_words`` words. Its anchor is a shorter n-gram within it, selected from the
        window's content alone, so identical windows have identical anchors. Adjacent windows usually share an anchor,
        giving about one anchor per twelve words (the mod-minimizer of Groot Koerkamp and Pibiri 2024).
        """
        n_candidates = self.min_words // 3
        seeds = self.runs(words, self.min_words - 3 * n_candidates + 1)
        if len(seeds) < 3 * n_candidates:
            return words[:0], np.zeros(1, np.int64)
        windows = sliding_window_view(seeds, 3 * n_candidates)
        min_indices = [
            chunk.argmin(axis=1) for chunk in iter_chunks(windows, _SLICE_WORDS)
        ]
        positions = np.arange(len(windows)) + np.concatenate(min_indices) % n_candidates
        offsets = np.flatnonzero(np.diff(positions, prepend=-1))
        return self.runs(words, self.min_words - n_candidates + 1)[
            positions[offsets]
        ], np.append(offsets, len(windows))
