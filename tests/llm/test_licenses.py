"""Tests for license scanning. The notices are synthetic."""

import random

import pytest

from deskpulse.llm.license_templates import BASE_PHRASES, NOTICES, Template
from deskpulse.llm.licenses import inverse_document_frequencies, scan_licenses
from deskpulse.llm.queries import license_report
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def test_base_phrase_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = (
        "cc",
        "BY",
        "by",
        "General Public",
        "license",
        "licenseé",
        "ALL rights",
        "reserved",
        "rİghts",
        "4",
    )
    separators = (" ", "-", "_", "\n\n", "", "\xa0", "\x7f", "@[")
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 40))
        for n in range(400)
    ]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "cc by " * 20_000 + "all rights reserved"])
    )
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = license_report(spark, str(tmp_path)).collect()
    assert sort_rows([row[:6] for row in report]) == sort_rows(
        brute_force.find_base_phrases(rows)
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(row.score == bool(row.labels) for row in report)


def test_each_notice_matches_its_template_at_expected_offset(spark):
    rows = [
        (doc_id, f"two words {notice.wording}.")
        for doc_id, notice in enumerate(NOTICES)
    ]
    for doc_id, _, matches in collect_sorted_tuples(
        scan_licenses(documents(spark, rows))
    ):
        assert (
            2 + NOTICES[doc_id].key_offsets[0],
            NOTICES[doc_id].label,
            1.0,
        ) in matches


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    texts = (
        "Distributed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Apache License, any Version 2.0",
    )
    results = [
        matches
        for _, _, matches in collect_sorted_tuples(
            scan_licenses(documents(spark, enumerate(texts)))
        )
    ]
    assert [[match[:2] for match in matches] for matches in results] == [
        [(3, "apache-2.0")],
        [(0, "apache-2.0")],
        [],
        [],
    ]
    assert 0.5 < results[1][0][2] < results[0][0][2] < 1


def test_preserves_null_and_duplicate_ids(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "so cc by"), (None, None)]
    expected = [
        *[(1, 2, [(0, "cc-by", 1.0)])] * 2,
        (1, 3, [(1, "cc-by", 1.0)]),
        (None, 0, []),
    ]
    assert (
        collect_sorted_tuples(scan_licenses(documents(spark, rows), BASE_PHRASES))
        == expected
    )


def test_rare_words_have_higher_idf(spark):
    words_df = spark.createDataFrame(
        [(["the", "the", "mit"],), (["the"],)], "words array<string>"
    )
    idf = inverse_document_frequencies(words_df, ["the", "mit", "gnu"])
    assert 1 == idf["the"] < idf["mit"] < idf["gnu"]


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        Template("vague", "do as you like")
