"""Tests for the predefined corpus queries, run against the sample tables."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskpulse.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, collect_sorted_tuples
from tests.support.tables import read_rows, sample_dir


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def layout(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, query, column, folds, fold, threshold
):
    data_dir = sample_dir("sf0.1")
    result_df = query(spark, data_dir)
    labels = read_rows(data_dir, "labels")
    assert (
        layout(result_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    scored = {row.doc_id: row for row in result_df.collect()}
    assert scored.keys() == {row["doc_id"] for row in read_rows(data_dir, "documents")}
    for row in scored.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    # Low-quality samples can be labelled toxic without containing an insult, so evaluate toxicity on prose only.
    held_out = [
        row
        for row in labels
        if scored[row["doc_id"]].held_out and (row["quality"] or column == "quality")
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]].predicted == label
                    for row in held_out
                    if row[column] == label
                ]
            )
            >= 0.9
        )


def test_exact_duplicates(spark, data_dir, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    result_df = queries.exact_duplicates(spark, data_dir)
    assert (
        layout(result_df)
        == "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    )
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_source_mix(spark, data_dir, rows):
    result_df = queries.source_mix(spark, data_dir)
    assert layout(result_df).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    total_words = sum(len(brute_force.words(text)) for _, text in rows)
    assert sum(row.taken for row in result_df.collect()) == pytest.approx(
        1.5 * total_words, abs=10
    )


def test_bpe_round_trip(spark, data_dir, rows, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encoded = [
        (doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text))
        for doc_id, text, ids in encoded
    ]
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        layout(result_df)
        == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_near_duplicates(spark, data_dir, rows):
    result_df = queries.near_duplicates(spark, data_dir)
    assert (
        layout(result_df)
        == "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.near_duplicates(rows, 85)
    )


def test_near_vectors(spark, data_dir):
    vectors = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(data_dir, "embeddings")
    ]
    result_df = queries.near_vectors(spark, data_dir)
    assert (
        layout(result_df)
        == "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force.near_vectors(vectors, 0.98)
    )


def test_license_report(spark, data_dir, rows):
    result_df = queries.license_report(spark, data_dir)
    schema_prefix = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint"
    assert (
        layout(result_df)
        == f"{schema_prefix}, base_labels string, labels string, score double"
    )
    assert collect_sorted_tuples(result_df.drop("labels", "score")) == sort_rows(
        brute_force.find_base_phrases(rows)
    )


def test_repeated_word_windows(spark, data_dir, rows):
    result_df = queries.repeated_word_windows(spark, data_dir)
    assert (
        layout(result_df)
        == "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        [
            (*counts, sha256(deduplicated))
            for *counts, _, deduplicated in brute_force.repeated_words(rows)
        ]
    )


def test_repeated_byte_spans(spark, data_dir, rows):
    result_df = queries.repeated_byte_spans(spark, data_dir)
    assert (
        layout(result_df)
        == "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    expected = [
        (*counts, len(spans), sha256(deduplicated))
        for *counts, spans, deduplicated in brute_force.repeated_bytes(rows)
    ]
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
