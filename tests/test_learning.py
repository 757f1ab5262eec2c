"""Tests that the models beat naive baselines on the holdout period without data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from deskpulse.learning.breach_risk import learn_breach_risk
from deskpulse.learning.handle_time import learn_expected_handle_time
from deskpulse.learning.holdout import QUALITY_DOCUMENT
from deskpulse.learning.next_day_red import learn_next_day_sla_red
from deskpulse.learning.response_limits import learn_response_anomaly_limits
from deskpulse.learning.volume import forecast_volume, learn_volume_forecast
from deskpulse.policy import HOLDOUT_START, PERIOD_START
from tests.support.cases import cases_of, fill_null_site
from tests.support.compare import assert_same_rows, collect_table
from tests.support.messy import generate_messy_tables
from tests.support.tables import case, make_cases_for_day, sample_dir

# Maps each model to its prediction column.
PREDICTION_COLUMNS = {
    learn_breach_risk: "breach_probability",
    learn_expected_handle_time: "expected_handle_seconds",
    learn_next_day_sla_red: "red_probability",
    learn_response_anomaly_limits: "limit_sec",
    learn_volume_forecast: "forecast_cases",
}


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture
def history(data_dir):
    return cases_of(data_dir)[cases_of(data_dir).report_date < HOLDOUT_START]


@pytest.fixture
def held_out(data_dir):
    return cases_of(data_dir)[cases_of(data_dir).report_date >= HOLDOUT_START]


def area_under_roc(scores, labels):
    ranks = pd.Series(list(scores)).rank()
    labels = np.array(list(labels), dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def quantile_loss(actual, predicted):
    return np.maximum(0.95 * (actual - predicted), 0.05 * (predicted - actual)).sum()


def test_breach_risk_ranks_breached_cases_higher(spark, data_dir, held_out, output):
    scores = dict(
        learn_breach_risk(spark, data_dir, output.root).drop("case_id").collect()
    )
    assert scores.keys() == set(held_out.row_id)
    closed_cases = held_out.dropna(subset="resolved_ts")
    auc = area_under_roc(closed_cases.row_id.map(scores), closed_cases.is_breached)
    assert auc >= 0.65
    assert output.read_document(QUALITY_DOCUMENT)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_expected_handle_time_beats_median_baseline(
    spark, data_dir, history, held_out, output
):
    predictions = dict(
        learn_expected_handle_time(spark, data_dir, output.root)
        .drop("case_id")
        .collect()
    )
    assert predictions.keys() == set(held_out.row_id)
    train_cases, holdout_cases = (
        cases[cases.read_handle_seconds.astype(float) > 0]
        for cases in (history, held_out)
    )
    log_actual = np.log(holdout_cases.read_handle_seconds.astype(float))
    error = (np.log(holdout_cases.row_id.map(predictions)) - log_actual).abs().mean()
    assert (
        error
        <= 0.75
        * (math.log(train_cases.read_handle_seconds.median()) - log_actual).abs().mean()
    )
    assert output.read_document(QUALITY_DOCUMENT)["mean_log_error"] == pytest.approx(
        error
    )


def test_next_day_model_ranks_sites_that_turn_red_higher(
    spark, data_dir, held_out, output
):
    predictions = fill_null_site(
        collect_table(learn_next_day_sla_red(spark, data_dir, output.root)).dicts()
    )
    scores = {
        (row.report_date.toordinal(), row.site_code): row.red_probability
        for row in predictions.itertuples()
    }
    site_days = held_out.groupby(
        [held_out.report_date.map(date.toordinal), "site_code"]
    ).is_breached
    assert (
        scores.keys() == site_days.groups.keys()
        and predictions.total_cases.sum() == len(held_out)
    )
    is_red_next_day = {
        (day - 1, site): 100 * flags.sum() >= 12 * len(flags)
        for (day, site), flags in site_days
    }
    labelled_keys = [key for key in scores if key in is_red_next_day]
    auc = area_under_roc(
        map(scores.get, labelled_keys), map(is_red_next_day.get, labelled_keys)
    )
    assert auc >= 0.65
    assert output.read_document(QUALITY_DOCUMENT)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_response_limits_beat_global_limit_baseline(
    spark, data_dir, history, held_out, output
):
    group_keys = ["report_date", "site_code", "channel_segment"]
    frt_column = "read_first_response_seconds"
    train_stats, holdout_stats = (
        cases.dropna(subset=frt_column)
        .groupby(group_keys)[frt_column]
        .agg(["size", "mean"])
        for cases in (history, held_out)
    )
    predictions = fill_null_site(
        collect_table(
            learn_response_anomaly_limits(spark, data_dir, output.root)
        ).dicts()
    )
    assert_same_rows(
        predictions.iloc[:, :5].itertuples(index=False),
        holdout_stats.reset_index().itertuples(index=False),
    )
    assert (
        list(predictions.is_anomaly)
        == list(predictions.avg_frt_sec > predictions.limit_sec)
        and 0.03 <= predictions.is_anomaly.mean() <= 0.08
    )
    loss = quantile_loss(predictions.avg_frt_sec, predictions.limit_sec)
    assert loss <= 0.5 * quantile_loss(
        predictions.avg_frt_sec, train_stats["mean"].quantile(0.95)
    )
    assert output.read_document(QUALITY_DOCUMENT)["quantile_loss"] == pytest.approx(
        loss
    )


def test_volume_forecast_beats_constant_baseline(
    spark, data_dir, history, held_out, output
):
    forecast = fill_null_site(
        collect_table(learn_volume_forecast(spark, data_dir, output.root)).dicts()
    )
    assert not forecast.duplicated(["site_code", "forecast_date"]).any()
    assert len(forecast) == 14 * history.site_code.nunique()
    counts = held_out.groupby(["site_code", "report_date"]).size()
    actual = np.array(
        [
            counts.get((row.site_code, row.forecast_date), 0)
            for row in forecast.itertuples()
        ]
    )
    baseline = forecast.site_code.map(
        history[history.report_date >= PERIOD_START].site_code.value_counts() / 49
    ).fillna(0)
    error = (forecast.forecast_cases - actual).abs().sum()
    assert error <= 0.7 * (baseline - actual).abs().sum()
    assert output.read_document(QUALITY_DOCUMENT)["absolute_error"] == pytest.approx(
        error
    )


def test_volume_forecast_is_robust_to_single_day_outlier(spark):
    rows = [
        (PERIOD_START + timedelta(days=day), "S1", 1_000_000 if day == 20 else 100)
        for day in range(49)
    ]
    history_df = spark.createDataFrame(
        rows, "report_date DATE, site_code STRING, total_cases BIGINT"
    )
    assert all(
        100 <= row.forecast_cases <= 140
        for row in forecast_volume(history_df, HOLDOUT_START).collect()
    )


def test_volume_forecast_preserves_weekly_seasonality_and_uses_older_history(spark):
    days = [PERIOD_START + timedelta(days=day) for day in range(-70, 49)]
    rows = [(day, "mondays", 100 if day.weekday() == 0 else 4) for day in days] + [
        (day, "flat", 5000) for day in days
    ]
    rows += [(day, "fridays", 30) for day in days if day.weekday() == 4] + [
        (date(1970, 1, 1), "fridays", 1)
    ]
    # The last four low-volume weeks would dominate a 7-week history, but not the full 17 weeks.
    rows += [(day, "lull", 10 if day >= days[-28] else 50) for day in days]
    history_df = spark.createDataFrame(
        rows, "report_date DATE, site_code STRING, total_cases BIGINT"
    )
    expected = {
        "mondays": [100, *[4] * 6],
        "flat": [5000] * 7,
        "fridays": [0, 0, 0, 0, 30, 0, 0],
        "lull": [50] * 7,
    }
    for row in forecast_volume(history_df, HOLDOUT_START).collect():
        assert row.forecast_cases == pytest.approx(
            expected[row.site_code][row.forecast_date.weekday()], rel=0.02
        )


def test_handle_time_model_learns_rare_slow_issue_type(spark, warehouse):
    rows = make_cases_for_day(3, 2700, handle_seconds="60") + make_cases_for_day(
        3, 300, issue_type="audit", handle_seconds="6000"
    )
    rows += [
        case(issue, issue_type=issue, created_at="2025-03-20")
        for issue in ("audit", "voucher")
    ]
    predictions = dict(
        learn_expected_handle_time(spark, warehouse(cases_raw=rows).root)
        .drop("row_id")
        .collect()
    )
    assert predictions == pytest.approx({"audit": 6000, "voucher": 60}, rel=0.2)


OUTCOME_OVERRIDES = {"sla_breached": "1", "resolved_at": "", "handle_seconds": "9999"}
SLOW_RESPONSE_OVERRIDES = {"first_response_seconds": "9999"}


@pytest.mark.parametrize(
    ("model", "changes", "changed_from", "unaffected"),
    [
        (learn_breach_risk, OUTCOME_OVERRIDES, HOLDOUT_START, "true"),
        (
            learn_expected_handle_time,
            OUTCOME_OVERRIDES | SLOW_RESPONSE_OVERRIDES,
            HOLDOUT_START,
            "true",
        ),
        (
            learn_next_day_sla_red,
            OUTCOME_OVERRIDES | SLOW_RESPONSE_OVERRIDES,
            date(2025, 3, 18),
            "report_date = '2025-03-17'",
        ),
        (
            learn_response_anomaly_limits,
            SLOW_RESPONSE_OVERRIDES,
            date(2025, 3, 20),
            "report_date <= '2025-03-20'",
        ),
        (learn_volume_forecast, {"site_code": "S3"}, HOLDOUT_START, "true"),
    ],
)
def test_predictions_on_dirty_data_are_finite_and_do_not_leak_future_data(
    spark, messy_dir, warehouse, model, changes, changed_from, unaffected
):
    tables = generate_messy_tables()
    measured_cases = cases_of(messy_dir).dropna(subset="read_first_response_seconds")
    future_row_ids = set(
        measured_cases[measured_cases.report_date >= changed_from].row_id
    )
    tables["cases_raw"] = [
        row | changes if row["row_id"] in future_row_ids else row
        for row in tables["cases_raw"]
    ]
    before, after = (
        model(spark, input_dir)
        .where(unaffected)
        .drop("measured_cases", "avg_frt_sec", "is_anomaly")
        .collect()
        for input_dir in (messy_dir, warehouse(**tables).root)
    )
    assert before and all(
        0 <= row[PREDICTION_COLUMNS[model]] < math.inf for row in before
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "past_cases", [[], [case("C0")]], ids=["no history", "one past case"]
)
@pytest.mark.parametrize("model", PREDICTION_COLUMNS)
def test_models_handle_empty_or_minimal_training_data(
    spark, warehouse, model, past_cases
):
    unseen_case = case(
        created_at="2025-03-20",
        site_code=None,
        channel="fax",
        priority=None,
        agent_id="new",
    )
    predictions = (
        model(spark, warehouse(cases_raw=[*past_cases, unseen_case]).root)
        .select(PREDICTION_COLUMNS[model])
        .collect()
    )
    assert len(predictions) == (
        14 * len(past_cases) if model is learn_volume_forecast else 1
    )
    assert all(0 <= value < math.inf for (value,) in predictions)
