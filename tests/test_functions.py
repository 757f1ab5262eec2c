"""Compare column expressions with pure-Python reference implementations."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.functions import segments
from deskpulse.functions.ratios import RoundingMode, rounded_mean, round_to_two_decimals
from deskpulse.functions.text import parse_long, parse_timestamp
from deskpulse.functions.times import hour_start, seconds_between, week_start
from deskpulse.policy import BACKLOG_THRESHOLDS, SLA_THRESHOLDS
from tests.support.faults import session_settings
from tests.support.messy import EXTREME_NUMBERS, EDGE_CASE_NUMBERS, EDGE_CASE_TIMES

LONGS = st.integers(-(2**63), 2**63 - 1)
few_examples_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def reference_parse_time(text):
    if text and text.isascii() and not re.search(r"^\s|[-/]\s", text):
        for time_format in (
            "%Y-%m-%d %H:%M:%S",
            "%m/%d/%Y %H:%M",
            "%d-%m-%Y %H:%M",
            "%Y-%m-%d",
        ):
            try:
                return datetime.strptime(text, time_format)
            except ValueError:
                continue
    return None


def reference_parse_number(text):
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    value = Decimal(text.strip())
    return int(value) if -(2**63) - 1 < value < 2**63 else None


def generate_typo_variants(texts, typos):
    """Generate synthetic variants of each string by inserting and substituting each typo at every position."""
    positions = [(text, pos) for text in texts for pos in range(len(text) + 1)]
    return [
        text[:pos] + typo + text[pos + offset :]
        for (text, pos), typo, offset in product(positions, typos, (0, 1))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_accepts_exactly_four_formats(spark, ansi):
    samples = (
        "2024-02-29 23:59:50",
        "03/09/2025 02:30",
        "30-11-2025 10:05",
        "2025-03-04",
        "0001-1-1 1:1:1",
    )
    texts = [
        *EDGE_CASE_TIMES,
        *generate_typo_variants(samples, ("", *"01369 \t\n\x0b-/:.+TZ", "٣")),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, parse_timestamp("text"), "text STRING", [(text,) for text in texts]
        )
    assert dict(zip(texts, parsed)) == {
        text: reference_parse_time(text) for text in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_long_truncates_toward_zero_or_returns_null(spark, ansi):
    samples = ("412", "-3.75", "1.5e2", ".5", "007")
    texts = [
        *EDGE_CASE_NUMBERS,
        *EXTREME_NUMBERS,
        *generate_typo_variants(samples, ("", *"09 \n\x0b\x00\x1f+-.eEdfLx_,", " ")),
    ]
    texts += [
        ".99999999999999999999",
        "9007199254740993e0",
        "9.223372036854775808e18",
        "-9.223372036854775808e18",
    ]
    texts += ["0.00120e4", "-0e400", "1e-400", "1" + "0" * 50 + "e-49", "1e99999999999"]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, parse_long("text"), "text STRING", [(text,) for text in texts]
        )
    assert dict(zip(texts, parsed)) == {
        text: reference_parse_number(text) for text in texts
    }


@pytest.mark.parametrize(
    ("halves", "mode"),
    [
        (RoundingMode.TO_EVEN, ROUND_HALF_EVEN),
        (RoundingMode.AWAY_FROM_ZERO, ROUND_HALF_UP),
    ],
)
@few_examples_settings
@given(st.lists(st.tuples(LONGS, st.integers(1, 10**12)), min_size=40, max_size=40))
def test_rounded_mean_matches_decimal_rounding(spark, halves, mode, quotients):
    near_ties = product(
        (1, -1), (0, 10**13 - 400, 10**18), range(195, 208), (8, 200, 600)
    )
    quotients = [
        *quotients,
        *[(sign * (base + step), count) for sign, base, step, count in near_ties],
    ]
    mean_expr = rounded_mean(
        "CAST(total AS DECIMAL(30, 0))", "n", halves, "DECIMAL(21, 2)"
    )
    with localcontext(prec=60):
        expected = [
            (Decimal(total) / count).quantize(Decimal("0.01"), mode)
            for total, count in quotients
        ]
    assert (
        evaluate_expression(spark, mean_expr, "total BIGINT, n BIGINT", quotients)
        == expected
    )


def test_rounded_mean_returns_null_for_zero_count(spark):
    assert evaluate_expression(
        spark,
        rounded_mean("total", "n", RoundingMode.TO_EVEN),
        "total BIGINT, n BIGINT",
        [(0, 0)],
    ) == [None]


def test_doubles_are_formatted_with_two_decimals(spark):
    values = [
        0.0,
        0.07,
        -12.3,
        1023.99,
        1024.0,
        1e7,
        98765432109.87,
        9.223372036854776e20,
    ]
    formatted = evaluate_expression(
        spark,
        round_to_two_decimals("x").cast("string"),
        "x DOUBLE",
        [(value,) for value in values],
    )
    assert formatted == [f"{value:.2f}" for value in values]


@pytest.mark.parametrize("limits", [SLA_THRESHOLDS, BACKLOG_THRESHOLDS])
def test_value_at_threshold_gets_more_severe_status(spark, limits):
    percentages = [
        (limits.warn - 0.01,),
        (float(limits.warn),),
        (limits.bad - 0.01,),
        (float(limits.bad),),
        (None,),
    ]
    statuses = evaluate_expression(
        spark, segments.status("pct", limits), "pct DOUBLE", percentages
    )
    assert statuses == ["green", "yellow", "yellow", "red", None]


@pytest.mark.parametrize(
    ("segment", "schema", "expected"),
    [
        (
            "priority_segment",
            "priority STRING",
            {"P1": "critical", "P2": "high", "p1": "standard", None: "standard"},
        ),
        (
            "channel_segment",
            "channel STRING",
            {"phone": "realtime", "email": "async", None: "scheduled"},
        ),
        (
            "tenure_segment",
            "tenure_months INT",
            {5: "new_hire", 6: "mid_tenure", 17: "mid_tenure", 18: "senior"},
        ),
    ],
)
def test_segments(spark, segment, schema, expected):
    assert evaluate_expression(
        spark, getattr(segments, segment)(), schema, [(key,) for key in expected]
    ) == [*expected.values()]


def test_top_priority_makes_any_issue_complex(spark):
    rows = [("refund", "P1"), ("account", None), ("refund", "P2"), (None, None)]
    complexities = evaluate_expression(
        spark, segments.complexity(), "issue_type STRING, priority STRING", rows
    )
    assert complexities == ["complex", "complex", "medium", "simple"]


def test_max_severity_level_returns_null_for_all_null_group(spark):
    levels_df = spark.createDataFrame(
        [(1, "normal"), (1, "watch"), (1, None), (2, None)], "id INT, signal STRING"
    )
    assert dict(
        levels_df.groupBy("id")
        .agg(segments.max_severity_level("signal", segments.SIGNALS))
        .collect()
    ) == {1: "watch", 2: None}


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00' AS a, TIMESTAMP_NTZ '2025-03-09 04:00:00' AS b"
    )
    result = dst_df.select(
        seconds_between("a", "b"), hour_start("a"), week_start("DATE(a)")
    ).first()
    assert tuple(result) == (5400, datetime(2025, 3, 9, 2), date(2025, 3, 3))
