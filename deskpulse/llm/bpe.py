"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merges are compiled once into a ``TokenAutomaton``, whose size is bounded by the vocabulary. Tasks
split their texts into words, encode each distinct word in a batch slice with the automaton, and decode
by concatenating arc labels. No shuffle is required.

All three operators return one output row per input row and pass ids through, including null and
duplicate ids. Null input is treated as empty, long texts and words are not truncated, and invalid UTF-8
is replaced with U+FFFD. An empty table produces an empty result, and other columns are ignored.
"""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from deskpulse.llm import arrays
from deskpulse.llm.tables import AliasedFrame, select_document_texts
from deskpulse.llm.texts import Texts, lists, map_texts
from deskpulse.llm.token_automaton import TokenAutomaton
from deskpulse.llm.word_splitting import WordSplitter

# Words are deduplicated per slice, so larger slices re-encode fewer words.
_SLICE_BYTES = 2 << 20

# Vocabulary files store these bytes as the same code point and map all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeTokenizer:
    """A compiled byte-level BPE tokenizer that operates on Arrow columns."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[bytes, int],
    ):
        self._automaton = TokenAutomaton(merges)
        self._splitter = WordSplitter(list(special_ids))
        self._ids = np.array([ids[label] for label in self._automaton.labels], np.int32)
        self._special_words = pa.array(list(special_ids), pa.binary())
        self._special_ids = np.array(list(special_ids.values()), np.int32)
        labels = {
            token_id: label for label, token_id in (*ids.items(), *special_ids.items())
        }
        self._labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 2)],
            pa.binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported = [
            model.get("type") != "BPE" or config.get("normalizer"),
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *(model.get(option) for option in options),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        merges = [
            tuple(map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge))
            for merge in model["merges"]
        ]
        ids = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
        return cls(
            ids,
            merges,
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special token strings in a text are encoded as special tokens."""
        texts = Texts.of(column)
        word_offsets = self._splitter.word_offsets(texts)
        words, word_indices = Texts(texts.data, word_offsets).distinct()
        tokens, offsets = self._automaton.encode(words)
        special_indices = (
            pc.index_in(words.to_arrow(), self._special_words).fill_null(-1).to_numpy()
        )
        lookup_indices = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        lookup_table = lists(
            np.append(self._ids[tokens], self._special_ids),
            np.append(offsets, offsets[-1] + 1 + np.arange(len(self._special_ids))),
        )
        ids_by_word = lookup_table.take(lookup_indices[word_indices])
        return lists(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, texts.offsets)
            ],
        )

    def decode(self, column: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids = pc.list_flatten(column).fill_null(-1).to_numpy()
        labels = self._labels.take(
            np.where((ids >= 0) & (ids < len(self._labels)), ids, len(self._labels) - 1)
        )
        return pc.binary_join(
            lists(
                labels,
                arrays.lengths_to_offsets(pc.list_value_length(column).fill_null(0)),
            ),
            b"",
        )


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``."""
    return map_texts(
        _sanitize_utf8(docs),
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` to ``doc_id`` and ``text``, keeping special tokens."""

    def decode_batches(batches):
        for batch in batches:
            for start, end in arrays.iter_row_batches(
                batch["token_ids"].offsets.to_numpy(), _SLICE_BYTES
            ):
                rows = batch.slice(start, end - start)
                yield pa.record_batch(
                    [rows["doc_id"], tokenizer.decode(rows["token_ids"])],
                    ["doc_id", "text"],
                )

    encoded = AliasedFrame(encoded)
    tokens_df = encoded.rows.select(
        encoded.doc_id, encoded["token_ids"].cast("array<long>")
    ).toDF("doc_id", "token_ids")
    return _sanitize_utf8(
        tokens_df.mapInArrow(decode_batches, "doc_id long, text binary")
    )


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded_text``.

    Token ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    """

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = tokenizer.encode(texts)
        packed = Texts.packing(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().astype(np.int64)
        )
        return packed.to_arrow(), tokenizer.decode(ids)

    return map_texts(
        _sanitize_utf8(docs),
        encode_and_decode,
        "packed_ids binary, decoded binary",
        _SLICE_BYTES,
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        "packed_ids",
        col("decoded").cast("string").alias("decoded_text"),
    )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs).withColumn("text", make_valid_utf8("text"))
