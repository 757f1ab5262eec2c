"""Co-locate identical text windows without shuffling every window.

A window is a fixed number of consecutive units (bytes or words) in one document. Its anchor (minimizer)
is the substring of a fixed, shorter length with the smallest hash, so identical windows have identical
anchors and adjacent windows usually share one. The corpus is hash-partitioned into blocks, and then:

1. Each block emits its distinct anchors, using a few bytes per anchor.
2. Anchors that occur once are dropped, since their windows cannot be duplicates. The rest are assigned
   to cells. Rare anchors are partitioned by first occurrence, so a duplicated span stays together.
   Common anchors are partitioned by their own hash. For hot anchors, each window is partitioned by
   the hash of the whole window.
3. Each block deduplicates the passages around those anchors and shuffles them to their cells.
4. A matcher finds the windows in each cell that also occur in a document with a smaller id.
5. The matches are shuffled back to the blocks, which remove the duplicate spans from their documents.

A window's cell depends only on its content, so no duplicate is missed, and hashes only determine what
is compared. However often a text repeats, it adds one entry per block to any group.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from deskpulse.llm import arrays
from deskpulse.llm.tables import hash_bucket, select_document_texts
from deskpulse.llm.texts import Bytes, Texts, Words, lists

Units = Bytes | Words

# Takes a cell's passages and their document ids in ascending order. Returns the starts and ends of
# the unit ranges in which every window also occurs in a document with a smaller id.
Matcher = Callable[[Units, np.ndarray], tuple[np.ndarray, np.ndarray]]

_STEP = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_ID = np.iinfo(np.int64).max
_MAX_COUNT = np.iinfo(np.uint16).max

_POSTINGS_SCHEMA = (
    "bucket long, block long, anchors binary, counts binary, regions binary"
)
_ROUTES_SCHEMA = "block long, bucket long, anchors binary, cells binary"
_MATCHES_SCHEMA = "block long, start long, windows long, copy_of long"
_PASSAGES_SCHEMA = f"{_MATCHES_SCHEMA}, cell long, doc_id long, text binary"
_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. These do not affect results.

    A task holds one block of about ``block_bytes`` of text at a time. An anchor is rare if it occurs
    at most ``rare`` times, and is treated as a hot key if it occurs at least ``crowded`` times.
    """

    block_bytes: int = 6 << 20
    rare: int = 64
    crowded: int = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def find_anchor_runs(units: Units, window_size: int, anchor_size: int) -> AnchorRuns:
    """Select the anchor of every window and group windows into runs. Hash ties go to the leftmost substring."""
    offsets = units.offsets
    empty = np.empty(0, np.int64)
    batches = [(empty, empty, empty, empty.astype(np.uint64))]
    positions = np.arange(_STEP + window_size, dtype=np.uint64)
    for start in range(0, offsets[-1] - window_size + 1, _STEP):
        hashes = arrays.ngram_hashes(
            units.symbols(slice(start, start + _STEP + window_size - 1)), anchor_size
        )
        minimizers = arrays.sliding_min(
            hashes & ~_LOW_32_BITS_MASK | positions[: len(hashes)],
            window_size - anchor_size + 1,
        ).astype(np.int32)
        text_ends = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [start + 1, start + _STEP + window_size])
                )
            ]
            - start
        )
        boundary_windows = (text_ends[:, None] - np.arange(1, window_size)).ravel()
        minimizers[
            boundary_windows[
                (boundary_windows >= 0) & (boundary_windows < len(minimizers))
            ]
        ] = -1
        run_offsets = arrays.run_offsets(minimizers)
        valid_runs = np.flatnonzero(minimizers[run_offsets[:-1]] >= 0)
        anchors = minimizers[run_offsets[valid_runs]].astype(np.int64)
        batches.append(
            (
                run_offsets[valid_runs] + start,
                np.diff(run_offsets)[valid_runs],
                anchors + start,
                arrays.mix64(hashes[anchors]),
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*batches)))


def remove_duplicate_spans(
    docs: DataFrame,
    unit_type: type[Units],
    window_size: int,
    anchor_size: int,
    matcher: Matcher,
    layout: PartitionLayout,
) -> DataFrame:
    """Remove spans that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each input row.
    The texts are shuffled once, and the three stages that need them reuse that shuffle output.
    """
    if not 0 < anchor_size < window_size:
        raise ValueError(
            "A window must be longer than its anchor, which is at least one unit long"
        )
    texts = select_document_texts(docs).withColumn("text", col("text").cast("binary"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    # A small corpus still gets a few blocks per core.
    min_blocks = min(
        4 * docs.sparkSession.sparkContext.defaultParallelism, total_bytes >> 18
    )
    search = _DuplicateSearch(
        unit_type,
        window_size,
        anchor_size,
        matcher,
        layout,
        max(total_bytes // layout.block_bytes, min_blocks) + 1,
    )

    def group_by_block():
        return texts.select(
            hash_bucket(search.blocks, "doc_id", "text").alias("block"), "*"
        ).groupBy("block")

    postings = group_by_block().applyInArrow(
        lambda block: search.post_anchors(block), _POSTINGS_SCHEMA
    )
    routes = postings.groupBy("bucket").applyInArrow(
        lambda bucket: search.assign_cells(bucket), _ROUTES_SCHEMA
    )
    passages = (
        group_by_block()
        .cogroup(routes.groupBy("block"))
        .applyInArrow(lambda left, right: search.send(left, right), _PASSAGES_SCHEMA)
    )
    matches = passages.groupBy("cell").applyInArrow(
        lambda cell: search.match(cell), _MATCHES_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(matches.groupBy("block"))
        .applyInArrow(lambda left, right: search.cut(left, right), _RESULT_SCHEMA)
    )


class _Passages(NamedTuple):
    """Ordered runs of windows in a block. A negative cell marks the windows of a hot anchor."""

    starts: np.ndarray
    windows: np.ndarray
    cells: np.ndarray

    def at(self, indexer: np.ndarray) -> Self:
        return _Passages(*(column[indexer] for column in self))

    def joined(self, keys: np.ndarray) -> tuple[Self, np.ndarray]:
        """Merge contiguous runs with the same key, returning the merged runs and their keys."""
        cumulative_gaps = self.starts - arrays.lengths_to_offsets(self.windows)[:-1]
        offsets = np.union1d(
            arrays.run_offsets(keys), arrays.run_offsets(cumulative_gaps)
        )
        return (
            self.at(offsets[:-1])._replace(
                windows=arrays.row_sums(self.windows, offsets)
            ),
            keys[offsets[:-1]],
        )


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side implementation of the five stages described in the module docstring."""

    units: type[Units]
    width: int
    anchor: int
    matcher: Matcher
    layout: PartitionLayout
    blocks: int

    @property
    def cells(self) -> int:
        return 3 * self.blocks

    @property
    def passage_windows(self) -> int:
        """The maximum number of windows per passage. Adjacent passages overlap by a twentieth of that."""
        return 20 * self.width

    def post_anchors(self, block: pa.Table) -> pa.Table:
        """Emit a block's distinct anchors with their counts and first occurrences, packed into one row per bucket."""
        runs = find_anchor_runs(self._open(block)[1], self.width, self.anchor)
        order = np.argsort(keys := self._keys(runs.hashes))
        group_offsets = arrays.run_offsets(keys[order])
        keys = keys[order[group_offsets[:-1]]]
        first_positions = np.minimum.reduceat(runs.starts[order], group_offsets[:-1])
        row_offsets = arrays.run_offsets(buckets := keys >> 32)
        packed = {
            "anchors": keys.astype(np.uint32),
            "counts": np.minimum(np.diff(group_offsets), _MAX_COUNT).astype(np.uint16),
            "regions": (first_positions // (4 * self.passage_windows)).astype(
                np.uint16
            ),
        }
        return pa.table(
            {
                "bucket": buckets[row_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(row_offsets) - 1),
            }
            | {
                name: Texts.packing(values, row_offsets).to_arrow()
                for name, values in packed.items()
            }
        )

    def assign_cells(self, bucket: pa.Table) -> pa.Table:
        """Assign a cell to each repeated anchor in this bucket and return the assignments per block."""
        bucket = bucket.sort_by("block")
        anchors, row_offsets = _unpack_arrays(bucket["anchors"], np.uint32)
        counts, regions = (
            _unpack_arrays(bucket[name], np.uint16)[0] for name in ("counts", "regions")
        )
        order = (
            np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
            & 0xFFFFFFFF
        )
        group_offsets = arrays.run_offsets(anchors[order])
        totals = arrays.row_sums(counts[order], group_offsets)
        repeated = np.flatnonzero(totals > 1)
        totals = totals[repeated]
        first_postings = order[group_offsets[repeated]]
        posting_counts = np.diff(group_offsets)[repeated]

        region_keys = (
            bucket["block"].to_numpy()[
                arrays.row_indices_at(row_offsets, first_postings)
            ]
            << 16
            | regions[first_postings]
        )
        cells = self._cell_of(
            np.where(totals <= self.layout.rare, region_keys, anchors[first_postings])
        )
        cells = np.where(
            totals >= min(self.layout.crowded, _MAX_COUNT), -1 - cells, cells
        )
        shared_postings = order[
            arrays.expand_ranges(group_offsets[repeated], posting_counts)
        ]
        block_order = np.argsort(shared_postings)
        row_offsets = np.searchsorted(shared_postings[block_order], row_offsets)
        packed = {
            "anchors": anchors[shared_postings],
            "cells": np.repeat(cells, posting_counts).astype(np.int32),
        }
        routes = {
            name: Texts.packing(values[block_order], row_offsets).to_arrow()
            for name, values in packed.items()
        }
        return pa.table(
            {"block": bucket["block"], "bucket": bucket["bucket"]} | routes
        ).filter(np.diff(row_offsets) > 0)

    def send(self, block: pa.Table, routes: pa.Table) -> pa.Table:
        """Emit a block's distinct passages keyed by cell. Duplicates omit the text and reference their original."""
        doc_ids, units = self._open(block)
        doc_ids, block_id = doc_ids.fill_null(_MAX_ID).to_numpy(), block["block"][0]

        def build_table(
            passages: _Passages, original_starts: np.ndarray | None = None
        ) -> pa.Table:
            count = len(passages.starts)
            is_duplicate = original_starts is not None
            columns = {
                "block": pa.repeat(block_id, count),
                "start": passages.starts,
                "windows": passages.windows,
                "copy_of": (
                    original_starts if is_duplicate else pa.nulls(count, pa.int64())
                ),
                "cell": (
                    np.full(count, -1 - block_id.as_py())
                    if is_duplicate
                    else passages.cells
                ),
                "doc_id": doc_ids[
                    arrays.row_indices_at(units.offsets, passages.starts)
                ],
                "text": (
                    pa.nulls(count, pa.binary())
                    if is_duplicate
                    else self._texts(units, passages).to_arrow()
                ),
            }
            return pa.table(columns)

        passages, *duplicates = self._set_copies_aside(
            units, self._routed(units, routes)
        )
        windows, *window_duplicates = self._set_copies_aside(
            units, self._singly(units, passages.at(passages.cells < 0))
        )
        return pa.concat_tables(
            [
                build_table(passages.at(passages.cells >= 0)),
                build_table(windows),
                build_table(*duplicates),
                build_table(*window_duplicates),
            ]
        )

    def match(self, cell: pa.Table) -> pa.Table:
        """Find the duplicate windows in a cell's passages, keyed by block. ``copy_of`` references pass through."""
        if cell["cell"][0].as_py() < 0:
            return cell.select(["block", "start", "windows", "copy_of"])
        cell = cell.sort_by("doc_id")
        units = self.units(Texts.of(cell["text"]))
        starts, ends = self.matcher(units, cell["doc_id"].to_numpy())
        starts, ends = arrays.find_true_runs(
            arrays.ranges_to_mask(units.offsets[-1], starts, ends - self.width + 1),
            units.offsets,
        )
        passage_indices = arrays.row_indices_at(units.offsets, starts)
        matches = {
            "block": cell["block"].to_numpy()[passage_indices],
            "start": cell["start"].to_numpy()[passage_indices]
            + starts
            - units.offsets[passage_indices],
            "windows": ends - starts,
            "copy_of": pa.nulls(len(starts), pa.int64()),
        }
        return pa.table(matches)

    def cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove all units covered by a duplicate window from a block's documents."""
        doc_ids, units = self._open(block)
        offsets = units.offsets
        starts, ends = arrays.find_true_runs(
            _build_duplicate_window_mask(matches, doc_ids, offsets), offsets
        )
        is_removed = arrays.ranges_to_mask(offsets[-1], starts, ends + self.width - 1)
        starts, ends = arrays.find_true_runs(is_removed, offsets)
        row_offsets = np.searchsorted(starts, offsets)
        n_removed = arrays.row_sums(ends - starts, row_offsets)
        doc_starts = offsets[arrays.row_indices(row_offsets)]
        documents = {
            "doc_id": doc_ids,
            "n_units": np.diff(offsets),
            "n_removed": n_removed,
            "spans": lists(
                pa.StructArray.from_arrays(
                    [starts - doc_starts, ends - doc_starts], ["start", "end"]
                ),
                row_offsets,
            ),
            "kept": units.keeping(
                ~is_removed, offsets - arrays.lengths_to_offsets(n_removed)
            ),
        }
        return pa.table(documents)

    def _open(self, block: pa.Table) -> tuple[pa.ChunkedArray, Units]:
        """Return a block's document ids and units in an order that is deterministic across stages and retries."""
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return block["doc_id"], self.units(Texts.of(block["text"]))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Encode anchors as a bucket id plus 32 hash bits. The bucket count scales with the corpus, so collisions stay rare."""
        return (
            (hashes >> 32) * np.uint64(self.blocks) & ~_LOW_32_BITS_MASK
            | hashes & _LOW_32_BITS_MASK
        ).astype(np.int64)

    def _cell_of(self, values: np.ndarray) -> np.ndarray:
        return (arrays.mix64(values) % np.uint64(self.cells)).astype(np.int64)

    def _texts(self, units: Units, passages: _Passages) -> Texts:
        return units.spans(
            passages.starts, passages.starts + passages.windows + self.width - 1
        )

    def _routed(self, units: Units, routes: pa.Table) -> _Passages:
        """Return the windows whose anchors repeat, merging adjacent windows routed to the same cell."""
        anchors, row_offsets = _unpack_arrays(routes["anchors"], np.uint32)
        repeated_keys = pd.Index(
            np.repeat(routes["bucket"].to_numpy(), np.diff(row_offsets)) << 32 | anchors
        )
        runs = find_anchor_runs(units, self.width, self.anchor)
        route_indices = repeated_keys.get_indexer(self._keys(runs.hashes))
        starts, window_counts, route_indices = _Passages(
            runs.starts, runs.windows, route_indices
        ).at(route_indices >= 0)
        cells = _unpack_arrays(routes["cells"], np.int32)[0][route_indices].astype(
            np.int64
        )
        merged_runs, cells = _Passages(starts, window_counts, cells).joined(cells)
        run_indices, starts, window_counts = arrays.split_ranges(
            merged_runs.starts, merged_runs.windows, self.passage_windows
        )
        return _Passages(starts, window_counts, cells[run_indices])

    def _singly(self, units: Units, hot_passages: _Passages) -> _Passages:
        """Split passages into single windows, each routed by the hash of its full content."""
        lengths = hot_passages.windows + self.width - 1
        hashes = arrays.ngram_hashes(
            units.symbols(arrays.expand_ranges(hot_passages.starts, lengths)),
            self.width,
        )
        cells = self._cell_of(
            hashes[
                arrays.expand_ranges(
                    arrays.lengths_to_offsets(lengths)[:-1], hot_passages.windows
                )
            ]
        )
        return _Passages(
            arrays.expand_ranges(hot_passages.starts, hot_passages.windows),
            np.ones_like(cells),
            cells,
        )

    def _set_copies_aside(
        self, units: Units, passages: _Passages
    ) -> tuple[_Passages, _Passages, np.ndarray]:
        """Deduplicate passages by text, returning first occurrences, duplicate spans and their originals' start offsets."""
        text_ids = self._texts(units, passages).distinct()[1]
        original_starts = passages.starts[np.unique(text_ids, return_index=True)[1]][
            text_ids
        ]
        is_duplicate = original_starts != passages.starts
        duplicates, distances = passages.at(is_duplicate).joined(
            (passages.starts - original_starts)[is_duplicate]
        )
        return passages.at(~is_duplicate), duplicates, duplicates.starts - distances


def _build_duplicate_window_mask(
    matches: pa.Table, doc_ids: pa.ChunkedArray, offsets: np.ndarray
) -> np.ndarray:
    """Build a mask of a block's duplicate windows. A copy within the same document inherits its original's value."""
    starts = matches["start"].to_numpy()
    window_counts = matches["windows"].to_numpy()
    originals = pc.coalesce(matches["copy_of"], matches["start"]).to_numpy()
    doc_ids = doc_ids.fill_null(_MAX_ID).to_numpy()
    same_document = (
        doc_ids[arrays.row_indices_at(offsets, originals)]
        == doc_ids[arrays.row_indices_at(offsets, starts)]
    )
    is_same_doc_copy = same_document & (originals != starts)
    is_duplicate = arrays.ranges_to_mask(
        offsets[-1],
        starts[~is_same_doc_copy],
        (starts + window_counts)[~is_same_doc_copy],
    )
    copies, originals = (
        arrays.expand_ranges(pos[is_same_doc_copy], window_counts[is_same_doc_copy])
        for pos in (starts, originals)
    )
    # Propagate twice, since the windows of an original passage may themselves be copies of single windows.
    for _ in range(2):
        is_duplicate[copies] = is_duplicate[originals]
    return is_duplicate
