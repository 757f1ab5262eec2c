"""Tests for the generic DataFrame operators against brute-force reference results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import count

from deskpulse.operators.dedupe import keep_first_per_key, keep_last_per_key
from deskpulse.operators.intervals import flatten_overlapping_ranges
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.quantiles import (
    compute_group_quantiles,
    compute_global_quantile,
)
from deskpulse.operators.ranking import dense_rank_by_count, with_row_number
from deskpulse.operators.series import find_consecutive_runs, with_lagged_values
from tests.support.compare import assert_same_rows


def march(day):
    return date(2025, 3, day)


def test_deduplication_keeps_one_row_per_key_regardless_of_input_order(spark):
    df = spark.createDataFrame(
        [("a", 2), (None, 5), ("a", 1), (None, 4), ("a", 3)], "key STRING, place INT"
    )
    assert_same_rows(keep_first_per_key(df, ["key"], ["place"]), [("a", 1), (None, 4)])
    assert_same_rows(keep_last_per_key(df, ["key"], ["place"]), [("a", 3), (None, 5)])


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key STRING, x INT")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key STRING, y INT")
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "full"),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


@pytest.mark.parametrize("quantile", ["0", "0.5", "0.99", "1"])
def test_quantile_matches_value_at_sorted_index(spark, quantile):
    rng = random.Random(1)
    value_ranges = (
        (0, 20),
        (-1000, 100_000),
        (2**63 - 500, 2**63 - 1),
        (-(2**63), 2**63 - 1),
    )
    groups = [
        [rng.randint(*bounds) for _ in range(size)]
        for bounds in value_ranges
        for size in (1, 7, 100, 101, 200, 3929)
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ] + [(-1, None)]
    df = spark.createDataFrame(rows, "id INT, value BIGINT")
    expected = [
        sorted(values)[int(Decimal(quantile) * (len(values) - 1))] for values in groups
    ]
    assert_same_rows(
        compute_group_quantiles(df, "value", Decimal(quantile), ["id"]),
        enumerate(expected),
    )
    for group_id in (3, 10, 11, 17):
        assert (
            compute_global_quantile(
                df.filter(f"id = {group_id}"), "value", Decimal(quantile)
            )
            == expected[group_id]
        )
    assert (
        compute_global_quantile(df.filter("id = -1"), "value", Decimal(quantile))
        is None
    )


def test_quantile_refines_skewed_bucket_over_multiple_passes(spark):
    values = sorted(
        -(2**63) + step**power for power in (1, 3, 5, 8) for step in range(100)
    )
    df = spark.createDataFrame(
        [(None, value) for value in values], "id INT, value BIGINT"
    )
    assert compute_global_quantile(df, "value", 0.25) == values[99]
    assert_same_rows(
        compute_group_quantiles(df, "value", 0.25, ["id"]), [(None, values[99])]
    )


def test_overlapping_ranges_flatten_to_disjoint_intervals_with_max_value(spark):
    rng = random.Random(2)
    days = [date(1969, 11, 1) + timedelta(days=offset) for offset in range(150)]
    ranges = [
        (
            group,
            days[start],
            days[min(start + rng.choice((0, 1, 5, 20, 90)), 149)],
            rng.choice((None, *range(30))),
        )
        for group in range(30)
        for start in rng.choices(range(150), k=group + 1)
    ]

    def get_max_value(group, day):
        active_values = {
            x for g, start, end, x in ranges if g == group and start <= day <= end
        }
        return max(active_values - {None}, default=None)

    runs = [
        (g, x, list(run))
        for g in range(30)
        for x, run in groupby(days, key=lambda day, g=g: get_max_value(g, day))
    ]
    df = spark.createDataFrame(ranges, "id INT, first_day DATE, last_day DATE, x INT")
    expected = [(group, run[0], run[-1], x) for group, x, run in runs if x is not None]
    assert_same_rows(flatten_overlapping_ranges(df, ["id"], ["x"]), expected)


def test_dense_rank_gives_ties_same_rank_without_gaps(spark):
    df = spark.createDataFrame(
        [(None, 9), (None, 9), (None, 4), ("b", 1)], "team STRING, cases INT"
    )
    ranked_df = dense_rank_by_count(df, ["team"], "cases", "rank")
    assert_same_rows(ranked_df, [(None, 9, 1), (None, 9, 1), (None, 4, 2), ("b", 1, 1)])


def test_row_numbers_are_consecutive_across_buckets(spark):
    rows = [(group, value % 7, value) for group in ("a", None) for value in range(50)]
    df = spark.createDataFrame(rows, "site STRING, tier INT, value INT")
    sorted_values = sorted(range(50), key=lambda value: (value % 7, value))
    expected = [(*row, sorted_values.index(row[2]) + 1) for row in rows]
    assert_same_rows(
        with_row_number(df, ["site"], ["tier"], ["value"], "place"), expected
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [(1, [None, 1, None]), (None, [None, 1, 2]), (2, [None, None, 2])],
)
def test_lagged_values_respect_date_gaps(spark, days, expected):
    series_df = spark.createDataFrame(
        [("s", march(day), day) for day in (1, 2, 4)],
        "id STRING, report_date DATE, x INT",
    )
    lagged_df = with_lagged_values(series_df, ["id"], {"previous": "x"}, days).orderBy(
        "x"
    )
    assert [row.previous for row in lagged_df.collect()] == expected


def test_missing_day_ends_consecutive_run(spark):
    series_df = spark.createDataFrame(
        [("s", march(day)) for day in (1, 2, 3, 5)], "id STRING, report_date DATE"
    )
    runs_df = find_consecutive_runs(series_df, ["id"], days=count("*"))
    assert_same_rows(
        runs_df, [("s", march(1), march(3), 3), ("s", march(5), march(5), 1)]
    )
