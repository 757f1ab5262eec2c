"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Compute a signature for every text and deduplicate identical texts.
2. Index each text by its (coordinate, value) pairs and apply prefix filtering. Similar texts share enough
   posting lists that one is among the shortest for both, so only that prefix of each text's lists is kept.
3. Group posting lists with the same minimum id into cells, then pack or split cells into bounded-size tiles.
4. Within a tile, merge each text's short posting lists to generate candidates, and probe the long lists
   only for those candidates. Verify pairs with enough collisions against their full shingle sets, unless
   they are already connected. A tile emits at most one edge per text rather than every matching pair.
5. In a split cell, first compare every chunk with chunk 0, which connects a large cluster of near-duplicates
   in linear time. If several components remain, regroup the cell's texts by their rarest shingles and
   compare only the texts outside the largest component with all other texts in their new cells.

A pair is skipped only if its texts are already connected or cannot meet the similarity threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from deskpulse.llm import arrays
from deskpulse.llm.components import connected_components
from deskpulse.llm.tables import (
    AliasedFrame,
    Store,
    hash_bucket,
    select_document_texts,
    split_into_tiles,
    explode_salts,
    with_salt,
    collect_salt_mask,
    with_group_totals,
    workspace,
)
from deskpulse.llm.texts import Texts, Words, lists, map_texts
from deskpulse.storage.scratch import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if the Jaccard similarity of their word shingle sets is at least ``percent`` percent.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.coordinates) < 1:
            raise ValueError(
                "A similarity needs 1 to 100 percent, and at least one word and one coordinate"
            )

    @property
    def min_collisions(self) -> int:
        """The match threshold: the lower ``miss_rate`` quantile of the binomial collision count."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


@dataclass(frozen=True)
class ChunkSize:
    """Approximate limits on texts and shingles per chunk. A tile holds two chunks. Does not affect results."""

    texts: int = 512
    shingles: int = 250_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest id, and that document is kept. Words are split
    on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and long
    texts are not truncated. Null, empty and blank texts have no shingles and never match. Rows with a null
    id never match either: they are kept, with a null component. Rows with the same id share a component
    unless they have no words. Empty input produces an empty result, and other columns are ignored.
    """
    texts = select_document_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    sketches = map_texts(
        texts,
        lambda column: _compute_sketches(column, similarity),
        "n_shingles long, signature array<long>",
    )
    chunk_fraction = least(
        lit(1.0), greatest(col("n_shingles") / chunk.shingles, lit(1 / chunk.texts))
    )
    with workspace() as store:
        sketches = with_salt(store(sketches, "signatures"), "doc_id")
        distinct_sketches = (
            sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"), collect_salt_mask())
            .withColumn("node", monotonically_increasing_id())
            .withColumn("load", chunk_fraction)
        )
        distinct_sketches = store(distinct_sketches, "distinct-texts")
        canonical_docs = explode_salts(
            distinct_sketches.select("digest", "salts", col("doc_id").alias("root"))
        )
        exact_match_edges = sketches.join(canonical_docs, ["digest", "salt"]).select(
            "doc_id", "root"
        )
        candidates = store(
            _find_candidates(distinct_sketches, texts, similarity), "candidates"
        )
        components = _SimilarityJoin(candidates, similarity, store).components(
            exact_match_edges
        )
        component_id = coalesce(
            when(col("n_shingles") > 0, col("component_id")), "doc_id"
        )
        result = sketches.join(components, col("doc_id") == col("node"), "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows whose id ``find_near_duplicates`` keeps, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
    )
    docs = AliasedFrame(docs)
    return docs.restore(
        docs.rows.join(duplicate_ids, docs.doc_id == col("doc_id"), "left_anti")
    )


def _assign_prefix_cells(postings: DataFrame) -> DataFrame:
    """Assign ``cells`` by prefix filtering to each ``node`` in at least ``needed`` shared posting lists.

    Posting lists are ordered by length, so singleton lists come first. A text in ``n`` shared lists
    therefore has ``n - needed + 1`` of them in its prefix.
    """
    length = count("*").alias("length")
    min_node = F.min("node").alias("cell")
    shared_postings = with_group_totals(
        postings, ["list"], "node", length, min_node, having=col("length") > 1
    )
    sorted_lists = sort_array(collect_list(struct("length", "list", "cell"))).alias(
        "lists"
    )
    surplus = F.size("lists") - col("needed")
    prefix = array_distinct(F.slice("lists.cell", 1, surplus + 1)).alias("cells")
    return (
        shared_postings.groupBy("node", "needed")
        .agg(sorted_lists)
        .where(surplus >= 0)
        .select("node", prefix)
    )


def _find_candidates(
    distinct_sketches: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the distinct texts whose signatures could match another, with their ``text`` and ``cells``."""
    postings = distinct_sketches.select(
        "node", posexplode("signature").alias("coordinate", "value")
    ).select(
        "node",
        xxhash64("coordinate", "value").alias("list"),
        lit(similarity.min_collisions).alias("needed"),
    )
    candidates = _assign_prefix_cells(postings).join(
        distinct_sketches.select("node", "doc_id", "digest", "load"), "node"
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("doc_id")
    )
    return (
        candidates.join(texts, ["doc_id", "digest"])
        .withColumn("place", row_num)
        .where("place = 1")
        .drop("place", "digest")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over the candidate texts.

    A member row assigns a ``node`` to a ``cell``, with its ``load`` and ``root`` (an id in the same component).
    """

    candidates: DataFrame
    similarity: SimilaritySettings
    store: Store

    def components(self, known_edges: DataFrame) -> DataFrame:
        members = self.candidates.select(
            "node", explode("cells").alias("cell"), "load", expr("doc_id AS root")
        )
        members = self._undecided(members)
        components = connected_components(
            self._links(members, _build_first_chunk_tiles).union(known_edges),
            self.store,
        )
        if (split_members := members.where("chunks > 1")).isEmpty():
            return components

        split_members = split_members.join(
            components.withColumnRenamed("node", "root"), "root", "left"
        )
        split_members = self._undecided(
            split_members.withColumn("root", coalesce("component_id", "root"))
        )
        if split_members.isEmpty():
            return components
        edges = self._links(
            self._undecided(self._regrouped(split_members)), _build_residual_tiles
        )
        return connected_components(edges.union(components), self.store)

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return members of cells that span multiple components, with the cell's chunk count as ``chunks``."""
        n_chunks = (
            ceil(F.sum(col("load").cast("decimal(20,9)"))).cast("long").alias("chunks")
        )
        is_mixed = (F.min("root") < F.max("root")).alias("is_mixed")
        members = members.select("node", "cell", "load", "root")
        members = with_group_totals(
            members, ["cell"], "node", n_chunks, is_mixed, having=col("is_mixed")
        )
        return self.store(members, "members")

    def _regrouped(self, members: DataFrame) -> DataFrame:
        """Reassign members to cells by their rarest shingles, which separates texts with different edits."""
        similarity = self.similarity
        nodes = members.select("node", "load", "root").distinct()
        texts = self.candidates.join(nodes, "node", "semi").select("node", "text")
        sets = map_texts(
            texts,
            lambda column: [_Shingles(column, similarity).hashed_sets()],
            "shingles array<long>",
        )
        min_overlap = expr(
            f"INT((size(shingles) * {similarity.percent}L + 99) div 100) AS needed"
        )
        cells = _assign_prefix_cells(
            self.store(sets, "shingles").select(
                "node", explode("shingles").alias("list"), min_overlap
            )
        )
        return nodes.join(cells, "node").withColumn("cell", explode("cells"))

    def _links(
        self, members: DataFrame, build_tiles: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Find the edges within each tile. Small cells share tiles, and ``build_tiles`` splits larger cells."""
        similarity = self.similarity
        tile_keys = ("cell", "low", "high")
        bucket = hash_bucket(
            math.ceil(members.agg(F.sum("load")).first()[0] or 1), "cell"
        )
        packed_tiles = (
            members.where("chunks = 1")
            .select("node", "root", lit(None), bucket, bucket)
            .distinct()
        )
        tiles = (
            build_tiles(members.where("chunks > 1"))
            .select("node", "root", *tile_keys)
            .union(packed_tiles)
        )
        tiles = tiles.join(self.candidates.select("node", "text"), "node").groupBy(
            *tile_keys
        )
        return tiles.applyInArrow(
            lambda tile: _join_tile(tile, similarity), "root long, new_root long"
        )


def _build_first_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair chunk 0 of a cell with each of its other chunks."""
    chunk = hash_bucket(col("chunks"), "node", "cell")
    tile_ids = when(chunk == 0, sequence(lit(1), col("chunks") - 1)).otherwise(
        array(chunk)
    )
    return members.select("*", lit(0).alias("low"), explode(tile_ids).alias("high"))


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair members outside a cell's largest component with all other members of the cell."""
    members = with_group_totals(
        members, ["cell", "root"], "node", count("*").alias("size")
    )
    members = with_group_totals(
        members, ["cell"], "node", F.max(struct("size", "root")).alias("largest")
    )
    return split_into_tiles(
        members, "node", col("root") != col("largest.root"), col("load")
    )


class _Shingles:
    """Shingle positions for a batch of texts. Texts shorter than a shingle are padded with empty words."""

    def __init__(
        self, column: pa.Array | pa.ChunkedArray, similarity: SimilaritySettings
    ):
        self._size = size = similarity.shingle_words
        self._words = Words(Texts.of(column).lower_ascii())
        word_counts = np.diff(self._words.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        padded_offsets = arrays.lengths_to_offsets(shingle_counts + size - 1)
        self._length = padded_offsets[-1]
        self._word_places = arrays.expand_ranges(padded_offsets[:-1], word_counts)
        self._starts = arrays.expand_ranges(padded_offsets[:-1], shingle_counts)
        self.offsets = arrays.lengths_to_offsets(shingle_counts)

    def hashed_sets(self) -> pa.ListArray:
        """Return each text's distinct shingles as hashes that are stable across tasks."""
        hashes = arrays.ngram_hashes(self._padded(self._words.symbols()), self._size)[
            self._starts
        ]
        sets = [
            pd.unique(text_hashes)
            for text_hashes in np.split(
                arrays.mix64(hashes).view(np.int64), self.offsets[1:-1]
            )
        ]
        return lists(
            np.concatenate(sets),
            arrays.lengths_to_offsets([len(text_hashes) for text_hashes in sets]),
        )

    def exact_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free integer ids, along with per-text offsets."""
        word_ids = self._padded(self._words.numbers() + 1)
        shingle_ids = word_ids[self._starts]
        for position in range(1, self._size):
            shingle_ids = pd.factorize(
                shingle_ids << 32 | word_ids[self._starts + position]
            )[0]
        packed_keys = np.sort(arrays.row_indices(self.offsets) << 32 | shingle_ids)
        packed_keys = packed_keys[arrays.run_offsets(packed_keys)[:-1]]
        return packed_keys & 0xFFFFFFFF, np.searchsorted(
            packed_keys, np.arange(len(self.offsets)) << 32
        )

    def _padded(self, words: np.ndarray) -> np.ndarray:
        padded = np.zeros(self._length, words.dtype)
        padded[self._word_places] = words
        return padded


def _compute_signatures(sets: pa.ListArray, n_coordinates: int) -> np.ndarray:
    """Compute MinHash signatures, permuting the shingle hashes with one odd multiplier per coordinate."""
    hashes = sets.values.to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(sets), n_coordinates), np.uint64)
    for coordinate, multiplier in enumerate(
        arrays.mix64(np.arange(1, n_coordinates + 1)) | 1
    ):
        signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
            hashes * multiplier, offsets[nonempty_rows]
        )
    return signatures.view(np.int64)


def _compute_sketches(
    column: pa.Array, similarity: SimilaritySettings
) -> tuple[pa.Array, pa.Array]:
    sets = _Shingles(column, similarity).hashed_sets()
    signatures = _compute_signatures(sets, similarity.coordinates).ravel()
    return sets.value_lengths().cast(pa.int64()), lists(
        signatures, np.arange(len(sets) + 1) * similarity.coordinates
    )


def iter_colliding_texts(
    signatures: np.ndarray, min_collisions: int, roots: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield text indices with the earlier texts that match on at least ``min_collisions`` coordinates.

    Candidates are sorted by descending collision count. Those that share the text's entry in ``roots``
    at that point in the iteration are excluded.
    """
    n_texts, n_coordinates = signatures.shape
    postings = np.argsort(signatures.T, axis=1, kind="stable")
    list_starts, n_preceding = (
        np.empty((n_texts, n_coordinates), np.int64) for _ in range(2)
    )
    for coordinate, rows in enumerate(postings):
        list_offsets = arrays.run_offsets(signatures[rows, coordinate])
        n_preceding[rows, coordinate] = positions = arrays.expand_ranges(
            0, np.diff(list_offsets)
        )
        list_starts[rows, coordinate] = (
            coordinate * n_texts + np.arange(n_texts) - positions
        )
    for row in np.flatnonzero((n_preceding > 0).sum(axis=1) >= min_collisions):
        prefix, suffix = np.split(
            np.argsort(n_preceding[row]), [n_coordinates - min_collisions + 1]
        )
        merged = postings.take(
            arrays.expand_ranges(list_starts[row, prefix], n_preceding[row, prefix])
        )
        collisions = np.bincount(merged, minlength=n_texts) * (roots != roots[row])
        candidates = np.flatnonzero(collisions)
        collisions = collisions[candidates] + (
            signatures[candidates][:, suffix] == signatures[row, suffix]
        ).sum(axis=1)
        order = np.argsort(-collisions, kind="stable")
        yield row, candidates[order[collisions[order] >= min_collisions]]


class _ShingleSets:
    """The full shingle sets of a tile's texts, used to verify exact Jaccard similarity."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray, percent: int):
        is_shared = np.bincount(members)[members] > 1
        self._sizes = np.diff(offsets)
        self._shared_sizes = arrays.row_sums(is_shared, offsets)
        self._percent = percent
        self._shared, self._offsets = members[is_shared], arrays.lengths_to_offsets(
            self._shared_sizes
        )
        self._marked_by = np.full(members.max() + 1, -1)

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the text at ``row`` meets the threshold."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._shared_sizes[candidates], self._shared_sizes[row]),
                row,
                candidates,
            )
        ]
        self._marked_by[self._shared[self._offsets[row] : self._offsets[row + 1]]] = row
        sizes = self._shared_sizes[candidates]
        in_both = (
            self._marked_by[
                self._shared[arrays.expand_ranges(self._offsets[candidates], sizes)]
            ]
            == row
        )
        return candidates[
            self._suffices(
                arrays.row_sums(in_both, arrays.lengths_to_offsets(sizes)),
                row,
                candidates,
            )
        ]

    def _suffices(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[row] + self._sizes[candidates] - overlap
        )


def _join_tile(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Merge matching texts in a tile and map each changed ``root`` to the smallest root in its component."""
    tile = tile.sort_by([("root", "ascending"), ("node", "ascending")])
    shingles = _Shingles(tile["text"], similarity)
    signatures = _compute_signatures(shingles.hashed_sets(), similarity.coordinates)
    sets = _ShingleSets(*shingles.exact_sets(), similarity.percent)
    roots = tile["root"].to_numpy().copy()
    for row, candidates in iter_colliding_texts(
        signatures, similarity.min_collisions, roots
    ):
        batch_size = 1
        while len(candidates := candidates[roots[candidates] != roots[row]]):
            if len(matches := sets.linked(row, candidates[:batch_size])):
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
            candidates = candidates[batch_size:]
            batch_size = 16 * batch_size
    return pa.table({"root": tile["root"], "new_root": roots}).filter(
        roots < tile["root"].to_numpy()
    )
