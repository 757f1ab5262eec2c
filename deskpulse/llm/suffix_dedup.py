"""Byte-level deduplication using suffix arrays sorted with hash-based comparisons.

Suffixes are compared by binary searching for their longest common prefix (LCP), with one polynomial
prefix hash comparison per probe. A merge sort orders the suffixes with this comparator, and the result
is verified against the raw bytes.

``passages`` partitions the corpus into cells with no windows in common. Within a cell, only suffixes at
anchor positions are sorted, once on the original text and once on the reversed text. Two windows are equal
if and only if their anchors are at the same offset and match up to the window boundary in both directions.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from deskpulse.llm import arrays
from deskpulse.llm.passages import (
    PartitionLayout,
    find_anchor_runs,
    remove_duplicate_spans,
)
from deskpulse.llm.texts import Bytes, Texts

# Compares pairs of byte ranges: (left starts, right starts, lengths) -> equality mask.
RangeComparator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based byte offsets, end exclusive) and ``kept_bytes``, which is binary because removal may split
    a character. Matching uses the text before any removal and never crosses document boundaries.

    Null text is treated as empty, and long texts are not truncated. Duplicates within a document or
    between rows with the same id are retained. Null ids sort last. Empty input returns an empty result,
    and other columns are ignored.
    """
    anchor = max(1, min_length // 2)
    deduped = remove_duplicate_spans(
        docs,
        Bytes,
        min_length,
        anchor,
        lambda cell, ids: find_duplicate_spans(cell, ids, min_length, anchor),
        layout,
    )
    return deduped.withColumnsRenamed({"n_units": "n_bytes", "kept": "kept_bytes"})


def build_hash_comparator(data: np.ndarray, base: int) -> RangeComparator:
    """Build an O(1) range comparator from polynomial prefix hashes modulo 2^64. ``base`` must be odd."""
    powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_hashes[1:])

    def hashes_equal(
        left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (prefix_hashes[left + lengths] - prefix_hashes[left]) * powers[
            right
        ] == (prefix_hashes[right + lengths] - prefix_hashes[right]) * powers[left]

    return hashes_equal


class SuffixArray:
    """Sparse suffix array over ``data``, with suffixes given by ``starts`` and ``lengths`` and sorted per bucket.

    ``buckets`` holds offsets into the suffix list. ``order`` holds the sorted suffix indices, and ``common``
    holds each suffix's LCP length with its predecessor (-1 for the first in a bucket). On a hash collision,
    the sort falls back to direct byte comparisons, so both arrays are always exact.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        buckets: np.ndarray,
        base: int = arrays.HASH_BASE,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._buckets = buckets
        self._exactly_equal = Texts(data, np.array([0, len(data)])).equal_spans
        self.collided = not self._sort(build_hash_comparator(data, base))
        if self.collided:
            self._sort(self._exactly_equal)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by bucket and first ``prefix_length`` bytes."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids

    def _sort(self, comparator: RangeComparator) -> bool:
        """Merge sort all buckets bottom-up and return whether the result passes verification on the raw bytes."""
        self.order, sizes, run_size = (
            np.arange(len(self._starts)),
            np.diff(self._buckets),
            1,
        )
        while (is_unsorted := sizes > run_size).any():
            _, starts, lengths = arrays.split_ranges(
                self._buckets[:-1][is_unsorted], sizes[is_unsorted], 2 * run_size
            )
            self._merge(
                starts[lengths > run_size],
                run_size,
                lengths[lengths > run_size],
                comparator,
            )
            run_size *= 2
        positions = arrays.expand_ranges(self._buckets[:-1] + 1, sizes - 1)
        left = self.order[positions - 1]
        right = self.order[positions]
        self.common = np.full(len(self.order), -1)
        self.common[positions] = lcp = self._common_extension(left, right, comparator)
        left_byte = self._byte_after(left, lcp)
        right_byte = self._byte_after(right, lcp)
        is_ordered = (left_byte < right_byte) | (left_byte < 0)
        return (
            is_ordered.all()
            and self._exactly_equal(self._starts[left], self._starts[right], lcp).all()
        )

    def _merge(
        self,
        starts: np.ndarray,
        run_size: int,
        sizes: np.ndarray,
        comparator: RangeComparator,
    ) -> None:
        """Merge the first ``run_size`` suffixes of each range with the remainder, vectorized across ranges.

        Each right-run suffix is placed by binary search in the left run. Left-run suffixes fill the free slots.
        """
        slots = arrays.expand_ranges(starts + run_size, sizes - run_size)
        bases = np.repeat(starts, sizes - run_size)
        left = self.order[(starts[:, None] + np.arange(run_size)).ravel()]
        right = self.order[slots]
        ranks = np.full(len(right), run_size)
        # Skip the search for suffixes that sort after the entire left run, which is the common case for duplicates.
        search_indices = np.flatnonzero(
            self._precedes(right, self.order[bases + run_size - 1], comparator)
        )
        ranks[search_indices], step = 0, run_size
        while step := step // 2:
            pivots = self.order[
                bases[search_indices] + ranks[search_indices] + step - 1
            ]
            ranks[search_indices] += step * ~self._precedes(
                right[search_indices], pivots, comparator
            )
        free_slots = arrays.expand_ranges(starts, sizes)
        self.order[free_slots] = -1
        self.order[slots - run_size + ranks] = right
        # A hash collision can map two suffixes to one slot. Restore the previous order, which then fails verification.
        if len(free_slots := free_slots[self.order[free_slots] < 0]) != len(left):
            self.order[slots], free_slots = (
                right,
                (starts[:, None] + np.arange(run_size)).ravel(),
            )
        self.order[free_slots] = left

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, comparator: RangeComparator
    ) -> np.ndarray:
        lcp = self._common_extension(left, right, comparator)
        return self._byte_after(left, lcp) < self._byte_after(right, lcp)

    def _common_extension(
        self, left: np.ndarray, right: np.ndarray, comparator: RangeComparator
    ) -> np.ndarray:
        """Compute the LCP length of each suffix pair by binary search."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        left = self._starts[left]
        right = self._starts[right]
        mismatches = np.flatnonzero(~comparator(left, right, lcp))
        left = left[mismatches]
        right = right[mismatches]
        low = np.zeros_like(mismatches)
        high = lcp[mismatches]
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            mid = (low + high) >> 1
            is_match = comparator(left, right, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatches] = low
        return lcp

    def _byte_after(
        self, suffixes: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the byte after the first ``prefix_lengths`` bytes of each suffix, or -1 if the suffix ends there."""
        next_bytes = self._data.take(
            self._starts[suffixes] + prefix_lengths, mode="clip"
        ).astype(np.int16)
        return np.where(prefix_lengths < self._lengths[suffixes], next_bytes, -1)


def find_duplicate_spans(
    cell: Bytes, doc_ids: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of the spans whose windows all occur in a passage with a smaller document id."""
    runs = find_anchor_runs(cell, window, anchor)
    data = cell.texts.data
    order = np.argsort(runs.hashes)
    anchors = runs.anchors[order]
    buckets = arrays.run_offsets(runs.hashes[order])
    passage = arrays.row_indices_at(cell.offsets, anchors)
    forward_index = SuffixArray(
        data, anchors, np.minimum(cell.offsets[passage + 1] - anchors, window), buckets
    )
    backward_index = SuffixArray(
        data[::-1].copy(),
        len(data) - anchors,
        np.minimum(anchors - cell.offsets[passage], window - anchor),
        buckets,
    )
    anchor_doc_ids = doc_ids[passage]
    is_duplicate = np.zeros(len(data), bool)
    for anchor_offset in range(window - anchor + 1):
        window_keys = forward_index.classes(
            window - anchor_offset
        ) << 32 | backward_index.classes(anchor_offset)
        order = np.argsort(window_keys, kind="stable")
        group_offsets = arrays.run_offsets(window_keys[order])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(anchor_doc_ids[order], group_offsets[:-1]),
            np.diff(group_offsets),
        )
        is_duplicate[
            anchors[order[anchor_doc_ids[order] > min_doc_ids]] - anchor_offset
        ] = True
    starts, ends = arrays.find_true_runs(is_duplicate, cell.offsets)
    return starts, ends + window - 1
