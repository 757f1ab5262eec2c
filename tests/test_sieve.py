"""Bloom filters produce no false negatives, even when saturated."""

import pytest

from deskpulse.model import cases
from deskpulse.operators import sieve
from deskpulse.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["roomy", "overfull"])
def any_sieve(request, monkeypatch):
    if request.param == "overfull":
        monkeypatch.setattr(sieve, "_MAX_WORDS", 2)


def test_multi_block_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    matched_df = spark.range(200_000).filter(
        sieve.build_bloom_predicate(spark.range(100_000))
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 2_000


@pytest.mark.parametrize("excluded", [[], [None, *range(100)]])
def test_anti_join_is_exact(spark, any_sieve, excluded):
    ids = [None, *range(400)]
    df, excluded_df = (
        spark.createDataFrame([(n,) for n in values], "id BIGINT")
        for values in (ids * 2, excluded)
    )
    assert_same_rows(
        sieve.anti_join(df, excluded_df), [(n,) for n in ids * 2 if n not in excluded]
    )


def test_bloom_prefilter_does_not_change_current_versions(spark, messy_dir, any_sieve):
    tables = list(map(Warehouse(spark, messy_dir).table, ("cases_raw", "case_updates")))
    expected = [tuple(row) for row in cases.current_versions(*tables).collect()]
    assert_same_rows(cases.current_versions(*tables, sift=True), expected)


@pytest.mark.parametrize("across_formats", [False, True])
def test_bloom_prefilter_does_not_change_deduplication(
    spark, messy_dir, any_sieve, across_formats
):
    raw_df = Warehouse(spark, messy_dir).table("cases_raw")
    expected = [
        tuple(row)
        for row in cases.deduplicate_cases(
            raw_df, across_formats=across_formats
        ).collect()
    ]
    assert_same_rows(
        cases.deduplicate_cases_prefiltered(raw_df, across_formats=across_formats),
        expected,
    )
