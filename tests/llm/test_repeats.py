"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from deskpulse.llm import arrays
from deskpulse.llm.passages import PartitionLayout
from deskpulse.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from deskpulse.llm.suffix_dedup import SuffixArray, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    collect_sorted_tuples,
    make_prose,
)

parametrize_units = pytest.mark.parametrize(
    ("remove", "by_hand", "width"),
    [
        (remove_repeated_words, brute_force.repeated_words, 13),
        (remove_repeated_bytes, brute_force.repeated_bytes, 50),
    ],
    ids=["words", "bytes"],
)
SMALL_BLOCKS = PartitionLayout(block_bytes=30_000, rare=3, crowded=12)


def corpus() -> list[tuple]:
    passage = make_prose(0, 60)
    long_text = make_prose(1, 40_000)
    words = make_prose(2, 40).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            f"{make_prose(10 + n, n % 20)}\n{passage} {make_prose(100 + n, n % 7)}"
            for n in range(60)
        ],
        *[
            replace_random_words(make_prose(200 + n // 4, 90), n, n % 4)
            for n in range(60)
        ],
        *[
            " ".join(words[start:end])
            for start, end in ((0, 20), (10, 30), (0, 30), (27, 40), (28, 40), (27, 40))
        ],
        *[
            "\t ".join(words),
            passage[:49],
            passage[:120],
            passage[120:],
            make_prose(3, 30) * 3,
        ],
        *[
            long_text,
            replace_random_words(long_text, 0, 200),
            "a" * 70_000,
            "a" * 60,
            "ab c " * 9_000,
            "ab c " * 3_000 + passage,
        ],
    ]
    return [(index * 37 % 1009 - 50, text) for index, text in enumerate(texts)]


@parametrize_units
@pytest.mark.parametrize(
    "layout", [PartitionLayout(), SMALL_BLOCKS], ids=["large blocks", "small blocks"]
)
def test_deduplication_matches_brute_force(spark, remove, by_hand, width, layout):
    assert collect_sorted_tuples(
        remove(documents(spark, corpus()), width, layout)
    ) == sort_rows(by_hand(corpus(), width))


@parametrize_units
def test_deduplicates_short_windows_over_small_alphabet(spark, remove, by_hand, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "é"], k=rng.randrange(60))))
        for n in range(150)
    ]
    layout = PartitionLayout(block_bytes=1_500, rare=4, crowded=40)
    assert collect_sorted_tuples(
        remove(documents(spark, rows), width // 3, layout)
    ) == sort_rows(by_hand(rows, width // 3))


@parametrize_units
def test_equal_ids_are_not_deduplicated_and_null_ids_sort_last(
    spark, remove, by_hand, width
):
    text, other = make_prose(1, 30), make_prose(2, 30)
    rows = [
        (1, text),
        (1, text),
        (1, f"{text} more"),
        (None, text),
        (None, other),
        (None, other),
        (2, text),
        (2, text),
    ]
    removed_fractions = [
        (row[0], row[2] / row[1]) for row in remove(documents(spark, rows)).collect()
    ]
    assert sort_rows(removed_fractions) == sort_rows(
        [*[(1, 0.0)] * 3, *[(2, 1.0)] * 2, (None, 1.0), *[(None, 0.0)] * 2]
    )


@parametrize_units
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, remove, by_hand, width, rows):
    assert collect_sorted_tuples(remove(documents(spark, rows))) == by_hand(rows)


def test_factorization_is_greedy_and_references_only_smaller_ids():
    rng = np.random.default_rng(0)
    passages = [rng.integers(0, 3, rng.integers(1, 40)).tolist() for _ in range(30)]
    ids = np.arange(30) // 2
    offsets = arrays.lengths_to_offsets([len(passage) for passage in passages])
    expected = []
    for passage, doc_id, offset in zip(passages, ids, offsets):
        suffixes, position = [
            other[start:]
            for other in passages[: 2 * doc_id]
            for start in range(len(other))
        ], 0
        while position < len(passage):
            length = max(
                (
                    len(commonprefix([passage[position:], suffix]))
                    for suffix in suffixes
                ),
                default=0,
            )
            expected.append((offset + position, length))
            position += max(length, 1)
    assert (
        sorted(zip(*ReferenceBlock(np.concatenate(passages), offsets, ids).factors()))
        == expected
    )


@pytest.mark.parametrize(("base", "collides"), [(arrays.HASH_BASE, False), (1, True)])
def test_suffix_array_is_correct_despite_hash_collisions(base, collides):
    data = np.random.default_rng(0).integers(0, 2, 500, dtype=np.uint8)
    starts = np.arange(500)
    suffixes = [data[start : start + 12].tolist() for start in starts]
    suffix_array = SuffixArray(
        data, starts, np.minimum(500 - starts, 12), np.array([0, 1, 140, 500]), base
    )
    order = sorted(
        starts, key=lambda start: (start >= 1, start >= 140, suffixes[start])
    )
    lcp_lengths = [
        len(commonprefix([suffixes[order[rank - 1]], suffixes[order[rank]]]))
        for rank in range(500)
    ]
    assert suffix_array.order.tolist() == order and suffix_array.collided == collides
    assert suffix_array.common.tolist() == [
        -1 if rank in (0, 1, 140) else lcp for rank, lcp in enumerate(lcp_lengths)
    ]
