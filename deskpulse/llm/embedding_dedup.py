"""Near-duplicate vectors by an exact range join on the unit sphere.

A cosine threshold is a Euclidean radius between normalised vectors. Pivots drawn from each label's
vectors divide them into cells. A vector is at home in the cell of its nearest pivot, and a guest in
every cell that the triangle inequality cannot put out of reach. Of two cells only one sends guests to
the other, so each pair meets once. Cells join independently, large ones in tiles, and return a count
and one link per vector instead of pairs. Identical vectors take part once, with their number.

No link is missed. The work saved depends on the data: vectors spread evenly over many dimensions are
close to many cell borders, and counting the links of a dense cluster takes all its comparisons.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from deskpulse.llm import arrays
from deskpulse.llm.components import connected_components
from deskpulse.llm.tables import (
    AliasedFrame,
    hash_bucket,
    split_into_tiles,
    explode_salts,
    with_salt,
    collect_salt_mask,
    with_group_totals,
    workspace,
)
from deskpulse.llm.texts import lists
from deskpulse.storage.scratch import materialize

# Far more than rounding can shift a squared distance between unit vectors.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PartitionSettings:
    """How the work is divided. No result depends on it.

    A label gets one pivot per ``cell_vectors`` vectors, up to about ``max_pivots``. A task places about
    ``slice_vectors`` vectors among the pivots at a time, or joins two chunks of about ``chunk_vectors``.
    """

    cell_vectors: int = 512
    max_pivots: int = 1024
    slice_vectors: int = 4096
    chunk_vectors: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    partitioning: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """One row per row of ``vec_id``, ``embedding`` and ``label``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked if their labels and lengths are equal and their cosine, in double precision, is
    ``min_cosine`` or more. The component is named by the smallest id that links reach, which is kept.

    A row links with nothing if its id, label or vector is null, or if the vector is empty, zero, or holds
    a null or non-finite value. Rows with the same id count as separate vectors, and those that can link
    share a component. An empty table gives an empty result, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = with_salt(_prepare_vectors(AliasedFrame(embeddings)), "vec_id")
    with workspace() as store:
        points = (
            rows.filter(col("vector").isNotNull())
            .groupBy("label", "vector")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                collect_salt_mask(),
            )
        )
        points = store(
            points.withColumn("point", monotonically_increasing_id()),
            "distinct-vectors",
        )
        placed = store(_assign_cells(points, min_cosine, partitioning), "cells")
        members = placed.select("*", explode("cells").alias("cell")).drop("cells")
        tiles = split_into_tiles(
            members,
            "point",
            col("cell") == col("home"),
            lit(1 / partitioning.chunk_vectors),
        )
        found = tiles.groupBy("cell", "low", "high").applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "point long, links long, first_id long, root long",
        )
        found = store(found, "vector-links")

        linked = points.join(
            found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        counted = rows.join(
            explode_salts(linked), ["label", "vector", "salt"], "left"
        ).select(
            "vec_id",
            "first_id",
            expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        )
        counted = store(counted, "link-counts")
        links = found.select("first_id", "root").union(
            counted.select("vec_id", "first_id")
        )
        components = connected_components(links, store)
        component = coalesce(
            when(col("first_id").isNotNull(), col("component_id")), "vec_id"
        )
        result = counted.join(components, col("vec_id") == col("node"), "left").select(
            "vec_id",
            "n_links",
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "near-vectors")


def _prepare_vectors(embeddings: AliasedFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, which is null for rows that cannot link."""
    vec_id = embeddings["vec_id"].cast("long")
    label = embeddings["label"].cast("string")
    vector = embeddings["embedding"]
    if embeddings.rows.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    # NaN sorts above infinity, so it shows as the largest magnitude.
    largest = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_whole = F.size(array_compact(vector)) == F.size(vector)
    can_link = (
        vec_id.isNotNull()
        & label.isNotNull()
        & is_whole
        & (largest > 0)
        & (largest < math.inf)
    )
    return embeddings.rows.select(vec_id, label, when(can_link, vector)).toDF(
        "vec_id", "label", "vector"
    )


def _assign_cells(
    points: DataFrame, min_cosine: float, partitioning: PartitionSettings
) -> DataFrame:
    """Each point with its ``home`` and all its ``cells``, which are named by their pivots.

    A label's pivots are sent to each slice of its points. They are not broadcast, as labels may be many.
    """
    size = count("*").alias("size")
    leader = F.min("point").alias("leader")
    points = points.withColumn("length", F.size("vector"))
    spaces = with_group_totals(points, ["label", "length"], "point", size, leader)
    pivots = least(
        floor(col("size") / partitioning.cell_vectors), lit(partitioning.max_pivots)
    )
    is_pivot = (hash_bucket(col("size"), "vector") < pivots) | (
        col("point") == col("leader")
    )
    slices = ceil(col("size") / partitioning.slice_vectors)
    own = hash_bucket(slices, "point", "length")
    sliced = spaces.withColumns({"is_pivot": is_pivot, "own": own}).withColumn(
        "slice",
        explode(
            when(col("is_pivot"), sequence(lit(0), slices - 1)).otherwise(array("own"))
        ),
    )
    vector_type = dict(points.dtypes)["vector"]
    schema = f"point long, first_id long, copies long, vector {vector_type}, home long, cells array<long>"
    return sliced.groupBy("label", "length", "slice").applyInArrow(
        lambda rows: _place(rows, min_cosine), schema
    )


def _to_scaled_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows, each scaled by a power of two so that no square overflows or vanishes."""
    vectors = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot, and a mask of the cells that it joins.

    If x is at home with pivot h and y with pivot p, the triangle inequality gives
    d(x, y) >= (d(x, p) - d(x, h)) / 2. The way from x to y also crosses the plane halfway between the
    pivots, which multiplies that bound by (d(x, p) + d(x, h)) / d(h, p), a factor of 1 or more.
    """
    radius = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    everyone = np.arange(len(vectors))
    squared = 2 - 2 * _cosine_similarities(vectors, pivots)
    home = squared.argmin(axis=1)
    between = np.sqrt(2 - 2 * _cosine_similarities(pivots, pivots) + _TOLERANCE)
    in_reach = (
        squared - squared[everyone, home, None]
        <= 2 * radius * between[home] + _TOLERANCE
    )
    # Each cell sends guests to every second other cell and takes them from the rest.
    steps = np.subtract.outer(np.arange(len(pivots)), np.arange(len(pivots)))
    sends = (steps % 2 == 0) == (steps >= 0)
    return home, in_reach & sends[home]


def _place(rows: pa.Table, min_cosine: float) -> pa.Table:
    pivots = rows.filter(rows["is_pivot"]).sort_by("point")
    names = pivots["point"].to_numpy()
    home, joins = assign_cells(
        _to_scaled_matrix(rows["vector"]),
        _to_scaled_matrix(pivots["vector"]),
        min_cosine,
    )
    placed = {
        "home": names[home],
        "cells": lists(
            names[np.nonzero(joins)[1]], arrays.lengths_to_offsets(joins.sum(axis=1))
        ),
    }
    placed = pa.table(
        {name: rows[name] for name in ("point", "first_id", "copies", "vector")}
        | placed
    )
    return placed.filter(pc.equal(rows["own"], rows["slice"]))


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """For the points with links in a tile: how many vectors they link with, and the smallest id they reach."""
    tile = tile.sort_by("first_id")
    vectors = _to_scaled_matrix(tile["vector"])
    chunks = tile["chunk"].to_numpy()
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    lefts = np.flatnonzero(chunks == low)
    rights = np.flatnonzero(chunks == high)
    close = _cosine_similarities(vectors[lefts], vectors[rights]) >= min_cosine
    left, right = np.nonzero(np.triu(close, 1) if low == high else close)
    left = lefts[left]
    right = rights[right]
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = tile["first_id"].take(arrays.label_components(len(tile), left, right))
    found = pa.table(
        {
            "point": tile["point"],
            "links": links,
            "first_id": tile["first_id"],
            "root": roots,
        }
    )
    return found.filter(links > 0)
