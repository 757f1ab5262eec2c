"""Tests comparing MinHash near-duplicate detection with a brute-force all-pairs search."""

import numpy as np
import pytest

from deskpulse.llm.minhash import (
    ChunkSize,
    SimilaritySettings,
    iter_colliding_texts,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    collect_sorted_tuples,
    make_prose,
)


def corpus() -> list[tuple]:
    chain_words = make_prose(1, 300).split()
    long_text = make_prose(2, 60_000)
    threshold_words = make_prose(3, 24).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE\n",
            "a b c d",
            "A  b\tc d",
            "a b c d e",
            "ünï cödé 漢字 😀",
            "x " * 50,
            "x " * 5,
        ),
        # Transitive chain: adjacent texts are near-duplicates, but the first and last do not overlap.
        *[" ".join(chain_words[start : start + 104]) for start in range(0, 150, 7)],
        # Boundary case: 17 of 20 shared shingles is exactly the 85% Jaccard threshold.
        *[" ".join(threshold_words[:length]) for length in (24, 21, 18)],
        # Skew: a third of the rows are variants of one text, some too dissimilar to match any other.
        *[
            replace_random_words(make_prose(4, 150), seed, 1 + seed % 4)
            for seed in range(90)
        ],
        *[
            replace_random_words(make_prose(100 + seed // 3, 80), seed, seed % 3)
            for seed in range(120)
        ],
        *[
            long_text,
            replace_random_words(long_text, 0, 300),
            *[make_prose(5, 40)] * 20,
        ],
    ]
    return [(index * 37 % 1009 - 50, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("percent", "chunk"),
    [(80, ChunkSize()), (85, ChunkSize(texts=12))],
    ids=["whole", "split"],
)
def test_components_match_brute_force(spark, percent, chunk):
    result_df = find_near_duplicates(
        documents(spark, corpus()), SimilaritySettings(percent), chunk
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.near_duplicates(corpus(), percent)
    )


def test_components_match_brute_force_when_hub_chunk_is_empty(spark):
    rows = [
        (
            seed,
            replace_random_words(make_prose(seed // 3, 100), seed, 1 + seed // 3 % 2),
        )
        for seed in range(60)
    ]
    result_df = find_near_duplicates(documents(spark, rows), chunk=ChunkSize(texts=1))
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.near_duplicates(rows, 80)
    )


def test_null_ids_are_kept_and_duplicate_ids_are_kept_or_dropped_together(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (3, "c d"),
        (None, "a b"),
        (None, None),
        (4, "e"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows([row[:2] for row in deduplicated_df.collect()]) == sort_rows(
        [row for row in rows if row[0] not in (2, 3)]
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("min_collisions", [1, 5, 8])
def test_prefix_and_skip_merging_finds_all_pairs_meeting_min_collisions(min_collisions):
    signatures = np.random.default_rng(0).geometric(0.7, (60, 8))
    pairs = {
        (index, match)
        for index, matches in iter_colliding_texts(
            signatures, min_collisions, np.arange(60)
        )
        for match in matches
    }
    collisions = (signatures[:, None] == signatures).sum(axis=2)
    assert pairs and pairs == set(
        zip(*np.nonzero(np.tril(collisions >= min_collisions, -1)))
    )


def test_min_collisions_is_conservative_for_similarity_threshold():
    assert [
        SimilaritySettings(percent).min_collisions for percent in (1, 80, 85, 100)
    ] == [1, 34, 39, 64]
