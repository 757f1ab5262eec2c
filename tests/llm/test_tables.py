"""Tests for the shared DataFrame helpers: tiling, prefix sums and connected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from deskpulse.llm.components import connected_components
from deskpulse.llm.tables import (
    select_document_texts,
    split_into_tiles,
    with_exclusive_prefix_sum,
    workspace,
)
from tests.llm import brute_force


def test_each_pair_with_active_member_is_assigned_to_exactly_one_bounded_tile(spark):
    members_df = spark.range(90).selectExpr("id", "IF(id < 80, 0, id % 2 + 1) AS cell")
    tiles = defaultdict(list)
    for row in split_into_tiles(
        members_df, "id", col("id") % 2 == 0, lit(0.1)
    ).collect():
        tiles[row.cell, row.low, row.high].append(row)
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if {a.chunk, b.chunk} == {low, high}
    )
    pairs = [
        (a.id, b.id)
        for a, b in combinations(members_df.collect(), 2)
        if a.cell == b.cell and not a.id & b.id & 1
    ]
    assert pair_counts == Counter(map(frozenset, pairs))
    assert max(map(len, tiles.values())) <= 35


def test_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS side")
    result_df = with_exclusive_prefix_sum(
        df, "before", col("id"), "side", expr("id div 7"), ["id"]
    )
    assert dict(result_df.select("id", "before").collect()) == {
        n: sum(range(n % 2, n, 2)) for n in range(40)
    }


def test_connected_components_of_shuffled_chain_and_star_centered_on_max_node(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 999) for leaf in range(100, 400)],
        (7, 7),
        (500, 500),
    ]
    with workspace() as store:
        actual = dict(
            connected_components(
                spark.createDataFrame([*edges, (None, 3)], "a long, b long"), store
            ).collect()
        )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_error_names_missing_input_column(spark):
    with pytest.raises(ValueError, match="no column text"):
        select_document_texts(spark.sql("SELECT 1 AS doc_id, 'a' AS Text"))
