"""Tests comparing the embedding range join with a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from deskpulse.llm.embedding_dedup import (
    PartitionSettings,
    assign_cells,
    find_near_duplicate_vectors,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    scattered = [
        (vector, index % 2)
        for index, vector in enumerate(rng.normal(size=(300, 3)).tolist())
    ]
    clustered = [
        (vector, 0)
        for vector in (np.ones(3) + rng.normal(scale=0.15, size=(150, 3))).tolist()
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows = [
        *scattered,
        *clustered,
        *[
            (vector, 0)
            for vector in [
                *invalid * 2,
                *[[1.0, 1.0, 1.0]] * 30,
                [2.0, 2.0, 2.0],
                [1.0, 1.0],
            ]
        ],
        *[([1.0, 1.0, 1.0], None)] * 2,
        # Cosine similarity is exactly 49/50 for the first two vectors and just below that for the last two.
        *[([7.0, 1.0, 0.0], 5), ([7.0, 0.0, 1.0], 5), ([7.0, -1.000001, 0.0], 5)],
    ]
    return [(index * 37 % 1009, *row) for index, row in enumerate(rows)]


@pytest.mark.parametrize(
    "partitioning",
    [PartitionSettings(), PartitionSettings(20, 8, 50, 25)],
    ids=["whole", "split"],
)
def test_degrees_and_components_match_brute_force(spark, partitioning):
    result_df = find_near_duplicate_vectors(
        documents(spark, vectors(), SCHEMA), 0.98, partitioning
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.near_vectors(vectors(), 0.98)
    )


def test_matches_extreme_norms_skips_null_ids_and_counts_duplicate_ids_twice(spark):
    rows = [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (2, [1e-300, 1e-300], 0),
        (None, [1.0, 1.0], 0),
    ]
    result_df = find_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).isEmpty()


def test_assign_cells_colocates_similar_pairs_once_with_bounded_replication():
    points = np.random.default_rng(1).normal(size=(800, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    primary_cell, membership = assign_cells(
        points, np.vstack([points[:30], 2 * points[:2]]), 0.98
    )
    left, right = np.nonzero(
        (points @ points.T >= 0.98) & (primary_cell[:, None] != primary_cell)
    )
    assert (
        len(left)
        and (
            membership[left, primary_cell[right]]
            != membership[right, primary_cell[left]]
        ).all()
    )
    assert membership[
        np.arange(800), primary_cell
    ].all() and membership.sum() < 3 * len(points)
