"""Property-based tests comparing the array helpers with plain Python implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm import arrays
from deskpulse.llm.texts import Texts, Words, slice_batches
from tests.llm import brute_force

deterministic_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(st.none() | st.text("abAZé \t\n\x0e\x08", max_size=30), max_size=6)


@deterministic_settings
@given(TEXTS)
def test_splits_words_per_text_in_sliced_column(texts):
    words = Words(Texts.of(pa.array(["skipped", *texts], pa.string()).slice(1)))
    expected = [word for text in texts for word in brute_force.words(text)]
    rejoined = words.keeping(np.ones(len(expected), bool), words.offsets)
    assert rejoined.to_pylist() == [
        " ".join(brute_force.words(text)).encode() for text in texts
    ]
    for codes in (words.symbols(), words.numbers()):
        assert all(
            (expected[a] == expected[b]) == (codes[a] == codes[b])
            for a, b in combinations(range(len(codes)), 2)
        )


@deterministic_settings
@given(TEXTS)
def test_slice_batches_respects_size_limit_and_preserves_rows(texts):
    batches = list(
        slice_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], size=20
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len(batch) == 1 or len(Texts.of(batch["text"]).data) <= 20 for batch in batches
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10))))
def test_ranges_to_mask_covers_union_of_overlapping_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {
        index for start, length in spans for index in range(start, start + length)
    }
    assert arrays.ranges_to_mask(40, starts, starts + lengths).tolist() == [
        index in expected for index in range(40)
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_are_labelled_by_min_node_id(edges):
    roots = arrays.label_components(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == brute_force.components(range(20), edges)
