"""Check sketch error bounds and compare statistical estimates with brute-force reference implementations."""

import math
import statistics
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from deskpulse.plans.estimates.agent_speed import mix_adjusted_agent_speed
from deskpulse.plans.estimates.outlier_limits import (
    iterative_handle_limits,
    compute_sigma_clipped_limits,
)
from deskpulse.plans.estimates.sketches import (
    approx_customers_affected,
    approx_handle_cap,
    approx_response_percentiles,
)
from tests.support.cases import cases_of
from tests.support.compare import assert_same_rows
from tests.support.tables import case, sample_dir


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.01")


def distance_from_position(sorted_values, value, position):
    """Return the distance from ``position`` to the nearest zero-based index of ``value`` in ``sorted_values``."""
    first = bisect_left(sorted_values, value)
    last = bisect_right(sorted_values, value) - 1
    assert first <= last, f"{value} is not one of the values"
    return max(first - position, position - last, 0)


def reference_sigma_clip(values):
    retained, iterations = list(values), 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = (
            Fraction(sum(value * value for value in retained), len(retained))
            - mean * mean
        )
        inliers = [
            value
            for value in retained
            if value <= mean or (value - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
                mean + 3 * math.sqrt(variance),
            )
        retained, iterations = inliers, iterations + 1


def test_approx_cap_is_within_rank_error_and_capped_metrics_are_exact(spark, data_dir):
    values = sorted(cases_of(data_dir, "all_cases").read_handle_seconds.dropna())
    (estimate,) = approx_handle_cap(spark, data_dir).collect()
    cap = estimate.approx_cap_seconds
    count = len(values)
    assert (
        distance_from_position(values, cap, 99 * (count - 1) // 100)
        <= 0.001 * count + 2
    )
    capped_mean = sum(min(value, cap) for value in values) / count
    assert_same_rows(
        [estimate],
        [
            (
                count,
                cap,
                count - bisect_right(values, cap),
                capped_mean,
                sum(values) / count,
            )
        ],
    )


def test_approx_response_percentiles_are_within_rank_error(spark, data_dir):
    responded_cases = cases_of(data_dir).dropna(subset="read_first_response_seconds")
    groups = responded_cases.groupby(
        ["week_start", "site_code", "channel_segment"]
    ).read_first_response_seconds
    expected = {key: sorted(values) for key, values in groups}
    rows = approx_response_percentiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for week, site, segment, count, *estimates in rows:
        values = expected[week, site or "", segment]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                distance_from_position(values, estimate, quantile * count - 1)
                <= 0.01 * count + 1
            )


def test_approx_distinct_customers_are_within_tolerance_at_every_grain(spark, data_dir):
    customer_cases = cases_of(data_dir).dropna(subset="customer_id")
    groups = {("overall", None, ""): customer_cases}
    groups |= {
        ("week", week, ""): cases
        for week, cases in customer_cases.groupby("week_start")
    }
    groups |= {
        ("site_week", *key): cases
        for key, cases in customer_cases.groupby(["week_start", "site_code"])
    }
    rows = approx_customers_affected(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        cases = groups[row.grain, row.week_start, row.site_code or ""]
        assert row.total_cases == len(cases)
        assert row.customers == pytest.approx(cases.customer_id.nunique(), rel=0.05)
        assert row.breached_customers == pytest.approx(
            cases[cases.is_breached].customer_id.nunique(), rel=0.05
        )


def test_sigma_clipping_matches_reference(spark, data_dir):
    timed_cases = cases_of(data_dir, "all_cases").dropna(subset="read_handle_seconds")
    groups = timed_cases.groupby(["site_code", "channel_segment"]).read_handle_seconds
    expected = [
        (site or None, segment, *reference_sigma_clip(values))
        for (site, segment), values in groups
    ]
    assert_same_rows(iterative_handle_limits(spark, data_dir), expected)


def test_sigma_clipping_is_exact_at_limit_and_within_bucket(warehouse):
    values_by_site = {
        "on_the_limit": [0] * 9 + [1],
        "close_together": [2**62 + step for step in [0, 1] * 20 + [9, 90, 900]],
    }
    rows = [
        case(f"{site}-{index}", site_code=site, handle_seconds=str(value))
        for site, values in values_by_site.items()
        for index, value in enumerate(values)
    ]
    expected = [
        (site, "realtime", *reference_sigma_clip(values))
        for site, values in values_by_site.items()
    ]
    assert [row[4] for row in expected] == [0, 3]
    limits_df = compute_sigma_clipped_limits(warehouse(cases_raw=rows).cases())
    assert_same_rows(limits_df, expected)
    assert limits_df.where("site_code = 'on_the_limit'").first().limit_seconds == 1


def test_agent_factors_match_full_ridge_regression(spark, data_dir):
    cases = (
        cases_of(data_dir)
        .dropna(subset="capped_handle")
        .query("capped_handle > 0 and agent != 'A999'")
    )
    log_times = np.log(cases.capped_handle.astype(float))
    agent_dummies = pd.get_dummies(cases.agent)
    mix_dummies = pd.get_dummies(cases.channel_segment + cases.case_complexity)
    design = np.hstack([agent_dummies, mix_dummies]).astype(float)
    penalty = np.diag([10.0] * agent_dummies.shape[1] + [0.0] * mix_dummies.shape[1])
    effects = dict(
        zip(
            agent_dummies.columns,
            np.linalg.solve(design.T @ design + penalty, design.T @ log_times),
        )
    )
    expected = [
        (
            agent,
            len(agent_log_times),
            math.exp(statistics.fmean(agent_log_times)),
            math.exp(effects[agent]),
        )
        for agent, agent_log_times in log_times.groupby(cases.agent)
    ]
    assert_same_rows(mix_adjusted_agent_speed(spark, data_dir), expected)
