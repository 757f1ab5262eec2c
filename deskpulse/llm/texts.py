"""Flat NumPy representations of text columns, with helpers for vectorized processing in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deskpulse.llm import arrays

SLICE_BYTES = 1 << 19

_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Texts:
    """Byte strings stored in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create an instance from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def packing(cls, values: np.ndarray, offsets: np.ndarray) -> Self:
        """Reinterpret each row of a ragged array as a byte string."""
        return cls(values.view(np.uint8), offsets * values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            data_type
        )

    def lower_ascii(self) -> Self:
        return Texts(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the distinct texts in order of first occurrence, and each input text's index into them."""
        encoded = self.to_arrow(pa.large_binary()).dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract each byte range as a separate text."""
        offsets = arrays.lengths_to_offsets(lengths := ends - starts)
        data = np.empty(offsets[-1], np.uint8)
        for start, stop in arrays.iter_row_batches(offsets, 1 << 16):
            data[offsets[start] : offsets[stop]] = self.data[
                arrays.expand_ranges(starts[start:stop], lengths[start:stop])
            ]
        return Texts(data, offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = arrays.mix64(self._lanes(starts, lengths)) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        span_idx, positions, sizes = arrays.split_ranges(
            starts[long_idx] + 8, lengths[long_idx] - 8, 8
        )
        offsets = (positions - starts[long_idx][span_idx]).astype(np.uint64)
        np.add.at(
            hashes,
            long_idx[span_idx],
            arrays.mix64(self._lanes(positions, sizes) + offsets * arrays.HASH_BASE),
        )
        return hashes

    def equal_spans(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Test the ranges of ``lengths`` bytes starting at ``left`` and ``right`` for exact equality."""
        span_idx, starts, sizes = arrays.split_ranges(left, lengths, 8)
        is_equal = np.ones(len(left), bool)
        is_equal[
            span_idx[
                self._lanes(starts, sizes)
                != self._lanes(starts + (right - left)[span_idx], sizes)
            ]
        ] = False
        return is_equal

    def _lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        return self._every_lane[starts] & _LANE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _every_lane(self) -> np.ndarray:
        return np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=1
        )


class Bytes:
    """Byte-level view of texts. ``Words`` implements the same interface."""

    def __init__(self, texts: Texts):
        self.texts, self.offsets = texts, texts.offsets

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.texts.data[indices]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        return self.texts.spans(starts, ends)

    def keeping(self, keep_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return Texts(self.texts.data[keep_mask], offsets).to_arrow()


class Words:
    """Word-level view of texts, tokenized on ASCII whitespace."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.starts, self.ends = arrays.find_true_runs(
            (texts.data != 0x20) & (texts.data - 0x09 > 4), texts.offsets
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def symbols(self, indices: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return word hashes, which are consistent across tasks."""
        return self.texts.hash_spans(self.starts[indices], self.ends[indices])

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based, collision-free ids that are valid only within these texts."""
        return self.texts.spans(self.starts, self.ends).distinct()[1].astype(np.int64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract word ranges, preserving internal whitespace. Ranges must be non-empty."""
        return self.texts.spans(self.starts[starts], self.ends[ends - 1])

    def keeping(self, keep_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Filter words by ``keep_mask``, group them into texts by ``offsets`` and join them with single spaces."""
        words = self.texts.spans(
            self.starts[keep_mask], self.ends[keep_mask]
        ).to_arrow()
        return pc.binary_join(lists(words, offsets), b" ")


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        for start, stop in arrays.iter_row_batches(
            Texts.of(batch["text"]).offsets, size
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by applying ``func`` to each slice of texts.

    Requires no shuffle. Per-task working memory scales with the larger of ``size`` and the longest text.
    """
    output_schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])],
                column_names,
            )

    return rows.mapInArrow(map_batches, output_schema)
