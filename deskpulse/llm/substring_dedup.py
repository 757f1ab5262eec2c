"""Substring deduplication using relative Lempel-Ziv parsing.

``passages`` partitions candidate duplicate spans into reference blocks, so a document is compared with
exactly those blocks that could contain one of its long factors. Each block is indexed with a word-level
suffix array, and its passages are greedily factorized against documents with smaller ids. Factors at
least one window long are duplicate spans. Greedy parsing can split a duplicate window, so windows that
cross a factor boundary are also checked.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskpulse.llm import arrays
from deskpulse.llm.passages import PartitionLayout, remove_duplicate_spans
from deskpulse.llm.texts import Words


def remove_repeated_words(
    docs: DataFrame, window: int = 13, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans``
    (zero-based word offsets, end exclusive) and ``kept_text``, the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared exactly. Matching uses the text before any removal.

    Null and empty texts have no words, and long texts are not truncated. Duplicates within a document or
    between rows with the same id are retained. Null ids sort last. Empty input returns an empty result,
    and other columns are ignored.
    """
    deduped = remove_duplicate_spans(
        docs,
        Words,
        window,
        max(1, window // 2),
        lambda words, ids: find_duplicate_spans(words, ids, window),
        layout,
    )
    deduped = deduped.withColumn("kept", col("kept").cast("string"))
    return deduped.withColumnsRenamed({"n_units": "n_words", "kept": "kept_text"})


class ReferenceBlock:
    """Suffix array index over passages that finds each position's longest match in an earlier document."""

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        """Build the index from zero-based ``word_ids``, passage ``offsets`` and one document id per passage."""
        self.offsets = offsets
        self._remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_ids)
        )
        # Prefix doubling: _ranks[k] ranks positions by their next 2^k words, truncated at the passage end.
        self._ranks = [word_ids.astype(np.int32)]
        suffix_array = np.argsort(word_ids)
        while (stride := 1 << len(self._ranks) - 1) < self._remaining.max(initial=0):
            ranks = self._ranks[-1].copy()
            keys = ranks.astype(np.int64) << 32 | np.where(
                self._remaining > stride, np.roll(ranks, -stride) + 1, 0
            )
            suffix_array = np.argsort(keys)
            ranks[suffix_array] = arrays.row_indices(
                arrays.run_offsets(keys[suffix_array])
            )
            self._ranks.append(ranks)
        # The longest match is the nearest suffix from an earlier document, in either direction in the suffix array.
        word_doc_ids = np.repeat(doc_ids, np.diff(offsets))
        self._sources = np.empty((2, len(word_ids)), np.int64)
        for direction, order in enumerate((suffix_array, suffix_array[::-1])):
            self._sources[direction, order] = np.append(order, -1)[
                _find_previous_smaller(word_doc_ids[order])
            ]

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match in a passage with a smaller document id."""
        sources = self._sources[:, positions]
        max_lengths = np.minimum(
            self._remaining[sources], self._remaining[positions]
        ) * (sources >= 0)
        lengths = np.zeros_like(sources)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            is_match = ranks.take(sources + lengths, mode="clip") == ranks.take(
                positions + lengths, mode="clip"
            )
            lengths += is_match * (1 << level)
        return np.minimum(lengths, max_lengths).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize all passages at once and return factor starts and lengths (0 for a literal word)."""
        positions = self.offsets[:-1]
        ends = self.offsets[1:]
        factors = []
        while len(positions):
            factors.append((positions, lengths := self.longest_matches(positions)))
            positions = positions + np.maximum(lengths, 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return tuple(map(np.concatenate, zip(*factors)))

    def boundary_windows(
        self, starts: np.ndarray, lengths: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the start positions of windows that begin inside a factor and extend past its end."""
        counts = np.clip(lengths - 1, 0, window - 1)
        positions = arrays.expand_ranges(starts + lengths - counts, counts)
        return positions[self._remaining[positions] >= window]


def find_duplicate_spans(
    words: Words, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of the factors and cross-factor matches that span at least ``window`` words."""
    reference = ReferenceBlock(words.numbers(), words.offsets, doc_ids)
    starts, lengths = reference.factors()
    window_starts = reference.boundary_windows(starts, lengths, window)
    starts = np.append(starts, window_starts)
    lengths = np.append(lengths, reference.longest_matches(window_starts))
    return starts[lengths >= window], (starts + lengths)[lengths >= window]


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if there is none."""
    previous = np.arange(len(values)) - 1
    pending = np.arange(1, len(values))
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
        pending = pending[previous[pending] >= 0]
    return previous
