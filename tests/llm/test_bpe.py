"""Tests comparing the tokenization automaton with a reference BPE implementation and the tokenizers library."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskpulse.llm.bpe import BpeTokenizer, decode, encode, round_trip
from deskpulse.llm.queries import load_tokenizer
from deskpulse.llm.texts import Texts
from deskpulse.llm.token_automaton import TokenAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted_tuples,
    make_prose,
)

SPECIAL_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return load_tokenizer(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [b"".join(pair)]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 10:
        if (
            merged := b"".join(pair := tuple(rng.choices(tokens, k=2)))
        ) not in tokens and len(merged) < 6:
            merges.append(pair)
            tokens.append(merged)
    automaton = TokenAutomaton(merges)
    for path in product(tokens, repeat=3):
        is_canonical = list(path) == reference_bpe_merge(b"".join(path), merges)
        assert (
            automaton.accepts([automaton.labels.index(label) for label in path])
            == is_canonical
        )
    words = [bytes(rng.choices(b"ab", k=length)) for length in range(1, 80)]
    token_ids, offsets = automaton.encode(Texts.of(pa.array(words)))
    encodings = [
        [automaton.labels[token_id] for token_id in ids]
        for ids in np.split(token_ids, offsets[1:-1])
    ]
    assert encodings == [reference_bpe_merge(word, merges) for word in words]


def test_encode_matches_library_for_whitespace_contractions_and_special_tokens(
    tokenizer, library
):
    fragments = (
        " ",
        "\n",
        "　",
        "'",
        "s",
        "l",
        "re",
        "S",
        "7",
        "!",
        "é",
        SPECIAL_TOKEN,
    )
    texts = [
        "".join(sequence)
        for length in range(5)
        for sequence in product(fragments, repeat=length)
    ]
    texts += [SPECIAL_TOKEN[:5], SPECIAL_TOKEN[5:]]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encode_matches_library_for_full_vocab_and_random_token_sequences(
    tokenizer, library
):
    vocab = library.decode_batch([[token_id] for token_id in range(50_256)])
    rng = random.Random(0)
    texts = [
        *vocab,
        *["".join(rng.choices(vocab, k=4)).replace(" ", "") for _ in range(20_000)],
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), max_size=8))
def test_arbitrary_unicode_matches_library_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_and_round_trips_edge_case_long_and_duplicate_rows(
    spark, tokenizer, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 100_000),
        "ab" * 5_000,
        f"it's{SPECIAL_TOKEN} over",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    expected = [
        (doc_id, text or "", ids)
        for (doc_id, text), ids in zip(
            rows, encode_with_library(library, [t for _, t in rows])
        )
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(encode(docs_df, tokenizer)) == sort_rows(
        [(doc_id, ids) for doc_id, _, ids in expected]
    )
    expected_packed = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), text)
        for doc_id, text, ids in expected
    ]
    assert collect_sorted_tuples(round_trip(docs_df, tokenizer)) == sort_rows(
        expected_packed
    )


def test_decode_matches_library_for_truncated_utf8_and_unknown_ids(
    spark, tokenizer, library
):
    id_lists = [
        encode_with_library(library, ["a😀"])[0][:-1],
        [50_256, 64, 999_999],
        [],
    ]
    rows = [*enumerate(id_lists), (3, None), (4, [None, -1])]
    decoded_df = decode(
        documents(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([*library.decode_batch(id_lists, skip_special_tokens=False), "", ""])
    )


def test_empty_input_returns_empty_result(spark, tokenizer):
    assert round_trip(documents(spark, []), tokenizer).isEmpty()


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BpeTokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
