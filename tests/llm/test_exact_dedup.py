"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import col, length

from deskpulse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(1, "a"), (2, "a"), (3, "A"), (4, "a "), (5, None), (6, "")],
    *[(7, LONG_TEXT), (8, LONG_TEXT + "."), (9, LONG_TEXT)],
    *[(10, "twice"), (10, "twice"), (None, "a"), (None, "nameless")],
]


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
def test_keeps_max_id_per_text_regardless_of_hash_collisions(spark, digest):
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, ROWS), digest=digest).drop("digest")
    ) == sort_rows(
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (None, 2, 3, False),
                (3, 3, 1, True),
                (4, 4, 1, True),
            ],
            *[
                (5, 6, 2, False),
                (6, 6, 2, True),
                (7, 9, 2, False),
                (8, 8, 1, True),
                (9, 9, 2, True),
            ],
            *[(10, 10, 2, True), (10, 10, 2, True), (None, None, 1, True)],
        ]
    )


def test_skewed_key_is_merged_across_partitions_and_salts(spark):
    docs_df = spark.range(0, 9000, 1, 12).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', STRING(id)) AS text"
    )
    hot_key_df = find_exact_duplicates(docs_df, merge_salts=5).filter(
        col("digest") == hashlib.sha256(b"hot").hexdigest()
    )
    assert collect_sorted_tuples(
        hot_key_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [(8997, 3000, False, 2999), (8997, 3000, True, 1)]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows([row[0] for row in deduplicated_df.collect()]) == sort_rows(
        [2, 3, 4, 6, 8, 9, 10, None]
    )


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
