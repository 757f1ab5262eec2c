"""Tests for mixing sources according to target weights."""

import math
from collections import Counter, defaultdict

import pytest

from deskpulse.llm.mixing import MixSettings, golden_stride, mix_sources, mix_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_tuples,
    make_prose,
)

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixSettings((3, 1, 2), budget=1.5, max_epochs=2, block_tokens=64)

# Sorted by code point, nulls last.
SOURCES = ("", "B", "a", "empty", "hot", "￿", "😀", None)
ROWS = [
    *[
        (n, make_prose(n, 5 + n % 90), "hot" if n % 3 == 0 else SOURCES[n % 8])
        for n in range(600)
        if n % 8 != 3
    ],
    *[(700 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (800, "", "empty"),
        (801, "word " * 30_000, "hot"),
        (None, "no id", "B"),
        *[(802, "the same row", None)] * 2,
    ],
]


@pytest.fixture(scope="module")
def mix(spark):
    return [df.collect() for df in mix_sources(documents(spark, ROWS, SCHEMA), RECIPE)]


def test_sources_meet_redistributed_targets_within_max_epochs(mix):
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(
        source_sizes, dict(zip(SOURCES, (3, 1, 2) * 3)), 1.5, 2
    )
    assert (
        0
        < sum(targets[source] == 2 * source_sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    assert Counter((row.doc_id, row.size) for row in mix[1]) == Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in ROWS
    )
    for row in mix[1]:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5 for source in SOURCES
    )


def test_blocks_are_packed_and_every_prefix_matches_target_proportions(mix):
    blocks = defaultdict(list)
    for segment in sorted(
        mix[0], key=lambda segment: (segment.slot, segment.slot_offset)
    ):
        assert segment.slot_offset == sum(
            previous.tokens for previous in blocks[segment.slot]
        )
        blocks[segment.slot].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert all(
        len({segment.source for segment in block}) == 1 for block in blocks.values()
    )
    assert sum(
        sum(segment.tokens for segment in block) != 64 for block in blocks.values()
    ) < len(SOURCES)
    block_sources = [block[0].source for block in blocks.values()]
    prefix_counts = Counter()
    totals = Counter(block_sources)
    for length, source in enumerate(block_sources, start=1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - length * total / len(block_sources)) < 5
            for name, total in totals.items()
        )


def test_mix_is_independent_of_partitioning(spark, mix):
    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1], SCHEMA).repartition(5), RECIPE
    )
    assert Counter(repartitioned_mix.pieces.collect()) == Counter(mix[0])


def test_named_weights_upsample_and_downsample_whole_rows(spark):
    rows = [
        (n, "two words", source)
        for n, source in enumerate(["up", None, None, None, None, "unnamed"])
    ]
    docs_df = documents(spark, rows, SCHEMA)
    mixed_df = mix_documents(
        docs_df, MixSettings({"up": 9, None: 1}, budget=5 / 6, max_epochs=3)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[2] for row in mixed_df.collect()) == {"up": 3, None: 2}


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_sorted_tuples(
            mix_sources(documents(spark, [], SCHEMA), RECIPE).documents
        )
        == []
    )


@pytest.mark.parametrize("slots", [1, 2, 144, 30_030, 10**12])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixSettings((1, -1))
