"""Jaccard similarity search within shuffled buckets of sets, without materializing candidate pairs as rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PAIR_SCHEMA = "number long, other long, turn int, shared int, jaccard double"

_BITMAP_BITS = 512
_PAIRS_PER_BATCH = 2**16


def best_pairs(
    batches: Iterable[pa.RecordBatch], min_jaccard: float, partners: int
) -> Iterator[pa.RecordBatch]:
    """For each entry and round (``turn``), yield its top ``partners`` matches among that round's entries in its bucket.

    An entry searches through round ``last_turn``, where the threshold is its ``floor`` instead of ``min_jaccard``. It
    stops early once it has enough matches in the bucket, so output size is linear in the number of entries, however
    many of them are similar.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    entries = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("bucket", "turn", "number")]
    )
    columns = "bucket", "turn", "number", "last_turn", "floor"
    buckets, rounds, set_ids, last_rounds, last_round_thresholds = (
        entries[name].to_numpy() for name in columns
    )
    sets = _EncodedSets(entries["codes"].combine_chunks())
    match_counts = np.zeros(len(entries), np.int64)
    for round_id in np.unique(rounds):
        candidates, probes = np.flatnonzero(rounds == round_id), np.flatnonzero(
            (last_rounds >= round_id) & (match_counts < partners)
        )
        starts, ends = (
            np.searchsorted(buckets[candidates], buckets[probes], side)
            for side in ("left", "right")
        )
        thresholds = np.where(
            last_rounds == round_id, last_round_thresholds, min_jaccard
        )
        for batch_slice, candidate_counts, indices in _expand_ranges_in_batches(
            starts, ends - starts
        ):
            left, right, overlap, jaccard = sets.similar(
                probes[batch_slice], candidate_counts, candidates[indices], thresholds
            )
            order = np.lexsort((-jaccard, left))
            order = order[set_ids[left[order]] != set_ids[right[order]]]
            top_k = order[
                np.arange(len(order)) - np.searchsorted(left[order], left[order])
                < partners
            ]
            np.add.at(match_counts, left[top_k], 1)
            pairs = {
                "number": set_ids[left[top_k]],
                "other": set_ids[right[top_k]],
                "turn": rounds[right[top_k]],
            }
            yield pa.record_batch(
                pairs | {"shared": overlap[top_k], "jaccard": jaccard[top_k]}
            )


def _expand_ranges_in_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield ranges in bounded batches: the slice of ranges in the batch, their lengths and their expanded indices."""
    ends, batch_start = np.cumsum(lengths), 0
    while batch_start < len(lengths):
        offset = ends[batch_start] - lengths[batch_start]
        batch_slice = slice(
            batch_start,
            max(
                batch_start + 1,
                np.searchsorted(ends, offset + _PAIRS_PER_BATCH, "right"),
            ),
        )
        shifts = np.repeat(
            starts[batch_slice] + lengths[batch_slice] - ends[batch_slice],
            lengths[batch_slice],
        )
        yield batch_slice, lengths[batch_slice], shifts + np.arange(
            offset, offset + len(shifts)
        )
        batch_start = batch_slice.stop


class _EncodedSets:
    """Sets stored as sorted lists of member codes and as bitmaps, where codes beyond the bitmap width can collide."""

    def __init__(self, code_lists: pa.ListArray):
        self.sizes = code_lists.value_lengths().to_numpy()
        self.starts = code_lists.offsets.to_numpy()
        self.codes = code_lists.values.to_numpy()
        self.span = int(self.codes.max()) + 1
        rows = np.repeat(np.arange(len(code_lists)), self.sizes)
        bits = self.codes % _BITMAP_BITS
        self.words = np.zeros((bits.max() // 64 + 1, len(code_lists)), np.uint64)
        np.bitwise_or.at(
            self.words, (bits // 64, rows), np.uint64(1) << (bits % 64).astype(np.uint8)
        )
        self.holdings = (
            rows * self.span + self.codes if self.span > _BITMAP_BITS else None
        )

    def similar(
        self,
        probes: np.ndarray,
        candidate_counts: np.ndarray,
        right: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple:
        """Return the pairs that meet the probe row's Jaccard threshold, with their overlap and similarity.

        Each probe row is compared with the next ``candidate_counts`` rows of ``right``.
        """
        hamming = np.zeros(len(right), np.uint16)
        for word in self.words:
            hamming += np.bitwise_count(
                np.repeat(word[probes], candidate_counts) ^ word[right]
            )
        size_sums = np.repeat(self.sizes[probes], candidate_counts) + self.sizes[right]
        prefiltered = np.flatnonzero(
            (size_sums - hamming) / (size_sums + hamming)
            >= np.repeat(thresholds[probes], candidate_counts)
        )
        left = np.repeat(probes, candidate_counts)[prefiltered]
        right = right[prefiltered]
        size_sums = size_sums[prefiltered]
        overlap = (
            (size_sums - hamming[prefiltered]) // 2
            if self.holdings is None
            else self._shared(left, right)
        )
        jaccard = overlap / (size_sums - overlap)
        is_similar = jaccard >= thresholds[left]
        return (
            left[is_similar],
            right[is_similar],
            overlap[is_similar],
            jaccard[is_similar],
        )

    def _shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int32)
        for batch_slice, sizes, indices in _expand_ranges_in_batches(
            self.starts[left], self.sizes[left]
        ):
            lookup_keys = (
                np.repeat(right[batch_slice], sizes) * self.span + self.codes[indices]
            )
            is_member = (
                self.holdings.take(
                    np.searchsorted(self.holdings, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            overlap[batch_slice] = np.add.reduceat(is_member, np.cumsum(sizes) - sizes)
        return overlap
