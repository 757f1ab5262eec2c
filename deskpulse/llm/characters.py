"""Code point arrays for texts, with hashed word and character n-gram features."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from deskpulse.llm import arrays
from deskpulse.llm.texts import Texts

BLANK = ord(" ")


class Features(NamedTuple):
    """A flat array of feature hashes, with offsets marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray


class Characters(NamedTuple):
    """The code points of a batch of texts, each padded with one space on both sides."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Self:
        """Decode an Arrow column, mapping null to empty, invalid UTF-8 to U+FFFD and ASCII whitespace to spaces."""
        texts = [
            str(raw or b"", "utf-8", "replace")
            for raw in column.cast(pa.large_binary()).to_pylist()
        ]
        texts = [f" {text.lower() if lower else text} " for text in texts]
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).copy()
        code_points[code_points - 0x09 < 5] = BLANK
        return cls(
            code_points, arrays.lengths_to_offsets([len(text) for text in texts])
        )

    def to_arrow(self) -> pa.Array:
        joined = str(self.points, "utf-32-le")
        return pa.array(
            [joined[start + 1 : end - 1] for start, end in pairwise(self.offsets)],
            pa.string(),
        )

    def words(self) -> Features:
        """Hash each space-delimited word."""
        starts, ends = arrays.find_true_runs(self.points != BLANK, self.offsets)
        hashes = Texts.packing(self.points, self.offsets).hash_spans(
            4 * starts, 4 * ends
        )
        return Features(hashes, np.searchsorted(starts, self.offsets))

    def ngrams(self, sizes: Sequence[int]) -> list[Features]:
        """Hash the n-grams of every word, including its surrounding spaces, for each size (3 or greater)."""
        features = []
        for size in sizes:
            starts = np.flatnonzero(
                arrays.sliding_min(self.points[1:-1] != BLANK, size - 2)
            )
            features.append(
                Features(
                    arrays.ngram_hashes(self.points, size)[starts],
                    np.searchsorted(starts, self.offsets),
                )
            )
        return features
