"""Incrementally update the warehouse: case facts, the five KPIs, alerts and reconciliation.

Changes propagate downstream. New rows are merged into the fact table, inserted and removed facts update
two aggregate tables, and each report is recomputed for the site-days on which one of its inputs changed.
Only changed rows are written.

All tables are written under one batch number. The ledger is written last to commit the batch, and readers
see only committed batches. A failed run is therefore invisible, and the next attempt supersedes it.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, date_add, expr, lit, sort_array

from deskpulse.functions.segments import SIGNALS, STATUSES, max_severity_level
from deskpulse.jobs.intake import IntakeLedger, NightlyInputs
from deskpulse.jobs.site_days import AggregateTable
from deskpulse.model.cases import (
    CASE_BUCKETS,
    CASE_TYPES,
    apply_handle_cap,
    case_schema,
    current_versions,
)
from deskpulse.model.facts import SITE_DAY, with_report_date
from deskpulse.model.roster import get_latest_roster_entries, with_attributes_as_of
from deskpulse.model.thresholds import THRESHOLD_KEY, threshold_periods
from deskpulse.operators.joins import null_safe_join, semi_join
from deskpulse.operators.series import with_lagged_values
from deskpulse.plans.kpis.backlog import backlog_risk
from deskpulse.plans.kpis.complexity import complexity_mix
from deskpulse.plans.kpis.productivity import rank_agents
from deskpulse.plans.kpis.response import RESPONSE_SERIES_KEYS, first_response_trend
from deskpulse.plans.kpis.sla import sla_breach
from deskpulse.plans.reconciliation.control_totals import (
    control_figures,
    reconcile_prepared_totals,
)
from deskpulse.policy import FIXED_HANDLE_CAP_SECONDS
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope
from deskpulse.storage.tables import KeyedTable, partition_by_bucket, partition_by_month

_FACT_SCHEMA = f"""{case_schema(*CASE_TYPES)}, handle_seconds_capped BIGINT, report_date DATE,
    pulled_at TIMESTAMP_NTZ, update_id BIGINT, row_id BIGINT"""
_HISTORY_SCHEMA = "agent_id STRING, export_date DATE, team STRING, tenure_months BIGINT"
_PERIOD_SCHEMA = """site_code STRING, priority STRING, first_day DATE, last_day DATE,
    warn_limit DOUBLE, bad_limit DOUBLE"""

# Nulls sort first, so corrections take precedence over exported rows. Equal versions match so a new cap is applied.
_IS_NOT_OLDER = "(new.pulled_at, new.update_id, new.row_id) >= (old.pulled_at, old.update_id, old.row_id)"


def _build_site_day_table(
    output: OutputFolder, name: str, segments: list[str], values: str
) -> KeyedTable:
    dimension_ddl = ", ".join(f"{column} STRING" for column in ("site_code", *segments))
    schema = f"report_date DATE, {dimension_ddl}, {values}"
    return KeyedTable(
        output, name, schema, [*SITE_DAY, *segments], partition_by_month("report_date")
    )


def _get_distinct_site_days(*tables: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [table.select(*SITE_DAY) for table in tables]
    ).distinct()


def _shift_report_date(df: DataFrame, days: int) -> DataFrame:
    return df.withColumn("report_date", date_add("report_date", days))


def evaluate_alert_rules(
    sla: DataFrame, backlog: DataFrame, response: DataFrame
) -> DataFrame:
    """Evaluate the dashboard rules on KPI tables and return the sorted ``alert_rules`` of each alerting site-day."""
    response_alerts = with_lagged_values(
        response.filter("frt_signal = 'alert'"),
        RESPONSE_SERIES_KEYS,
        {"day_before": "frt_signal"},
    )
    alerts_by_rule = {
        "sla_critical_red": sla.filter(
            "priority_segment = 'critical' AND sla_status = 'red'"
        ),
        "backlog_realtime_red": backlog.filter(
            "channel_segment = 'realtime' AND backlog_status = 'red'"
        ),
        "response_two_days": response_alerts.filter("day_before = 'alert'"),
    }
    alert_dfs = [
        df.select(*SITE_DAY, lit(rule).alias("rule"))
        for rule, df in alerts_by_rule.items()
    ]
    sorted_rules = sort_array(collect_set("rule")).alias("alert_rules")
    return reduce(DataFrame.unionByName, alert_dfs).groupBy(*SITE_DAY).agg(sorted_rules)


class NightlyStore:
    """The warehouse tables. Read them through ``published``, which never exposes a partially written batch."""

    def __init__(self, output: OutputFolder, buckets: int = CASE_BUCKETS):
        self.spark = output.spark
        self.ledger = IntakeLedger(output)
        fact_partitioning = partition_by_bucket("case_id", buckets, packed=True)
        self.facts = KeyedTable(
            output, "case_facts", _FACT_SCHEMA, ["case_id"], fact_partitioning
        )
        self.agent_history = KeyedTable(
            output,
            "agent_history",
            _HISTORY_SCHEMA,
            ["agent_id", "export_date"],
            partition_by_month("export_date"),
        )
        self.periods = KeyedTable(
            output, "threshold_periods", _PERIOD_SCHEMA, [*THRESHOLD_KEY, "first_day"]
        )
        self.segment_days = AggregateTable(
            output,
            "segment_days",
            ["breached_cases", "open_cases", "response_count", "response_sum"],
            ["priority", "priority_segment", "channel_segment", "case_complexity"],
        )
        self.agent_days = AggregateTable(
            output,
            "agent_days",
            ["breached_cases", "handle_count", "handle_sum"],
            ["agent_id"],
        )

        build_table = partial(_build_site_day_table, output)
        self.controls = build_table(
            "control_figures", [], "control_cases BIGINT, control_breached BIGINT"
        )
        self.sla = build_table(
            "kpi_sla_breach",
            ["priority_segment"],
            "total_cases BIGINT, sla_breach_pct DOUBLE, sla_status STRING",
        )
        self.response = build_table(
            "kpi_first_response_trend",
            ["channel_segment"],
            "avg_frt_sec DOUBLE, frt_7d_ma DOUBLE, frt_day_delta_sec DOUBLE, frt_signal STRING",
        )
        self.backlog = build_table(
            "kpi_backlog_risk",
            ["channel_segment", "priority_segment"],
            "total_cases BIGINT, open_cases BIGINT, open_case_pct DOUBLE, backlog_status STRING",
        )
        self.productivity = build_table(
            "kpi_productivity_rank",
            ["team", "tenure_segment", "agent_id"],
            "handled_cases BIGINT, avg_handle_sec DOUBLE, sla_breach_pct DOUBLE, handled_rank_in_team_site BIGINT",
        )
        self.complexity = build_table(
            "kpi_complexity_mix",
            ["case_complexity"],
            "case_count BIGINT, pct_of_site_day DOUBLE",
        )
        self.alerts = build_table("alerts", [], "alert_rules ARRAY<STRING>")
        self.reconciliation = build_table(
            "reconciliation",
            [],
            """extract_cases BIGINT, control_cases BIGINT, case_diff BIGINT,
            extract_breached BIGINT, control_breached BIGINT, breach_diff BIGINT, outcome STRING""",
        )

    def advance(
        self,
        inputs: NightlyInputs,
        until: date = date.max,
        cap_seconds: int = FIXED_HANDLE_CAP_SECONDS,
    ) -> None:
        """Process all pending input up to ``until`` as one batch. Changing the cap reprocesses every case."""
        batch = self.ledger.next_batch()
        with scratch_scope(self.spark):
            input_batches = materialize(
                self.ledger.pending(inputs, until, cap_seconds), "parcels"
            )
            raw_cases, updates, roster_exports = (
                inputs.rows_of(source, input_batches)
                for source in ("cases_raw", "case_updates", "roster_history")
            )
            versions = apply_handle_cap(
                with_report_date(current_versions(raw_cases, updates, sift=True)),
                cap_seconds,
            )
            fact_changes, roster_changes, period_changes, control_changes = (
                run_in_parallel(
                    self.spark,
                    lambda: self.facts.merge(versions, batch, update_if=_IS_NOT_OLDER),
                    lambda: self.agent_history.merge(
                        get_latest_roster_entries(
                            roster_exports, within=["export_date"]
                        ),
                        batch,
                        "true",
                    ),
                    lambda: self.periods.replace(
                        threshold_periods(inputs.sla_thresholds), batch
                    ),
                    lambda: self.controls.replace(
                        control_figures(inputs.control_totals), batch
                    ),
                )
            )
            run_in_parallel(
                self.spark,
                lambda: self._restate_segments(
                    fact_changes, period_changes, control_changes, batch
                ),
                lambda: self._restate_agents(fact_changes, roster_changes, batch),
            )
            self.ledger.upsert(input_batches, batch)

    def published(self, *tables: KeyedTable) -> list[DataFrame]:
        """Read a consistent snapshot of the given tables as of the last committed batch."""
        next_batch = self.ledger.next_batch()
        return [table.read(before=next_batch) for table in tables]

    def overview(self) -> DataFrame:
        """Summarize each site-day with cases: counts, worst statuses, top agents, alerts and control total variance."""
        reports = (
            self.sla,
            self.response,
            self.backlog,
            self.productivity,
            self.complexity,
        )
        tables = self.published(*reports, self.alerts, self.reconciliation)
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
            .groupBy(*SITE_DAY)
            .agg(
                expr("sum(extract_cases) AS total_cases"),
                expr("sum(extract_breached) AS breached_cases"),
                expr("sum(open_cases) AS open_cases"),
                expr(
                    "sum(IF(case_complexity = 'complex', case_count, 0)) AS complex_cases"
                ),
                max_severity_level("sla_status", STATUSES).alias("sla_status"),
                max_severity_level("backlog_status", STATUSES).alias("backlog_status"),
                max_severity_level("frt_signal", SIGNALS).alias("frt_signal"),
                expr("count_if(handled_rank_in_team_site = 1) AS top_ranked_agents"),
                expr("flatten(collect_list(alert_rules)) AS alert_rules"),
                expr("max(case_diff) AS case_diff"),
            )
            .filter("total_cases > 0")
        )

    def _restate_segments(
        self,
        fact_changes: DataFrame,
        period_changes: DataFrame,
        control_changes: DataFrame,
        batch: int,
    ) -> None:
        """Propagate changes in facts, thresholds and control totals to all reports except agent productivity."""
        aggregates = self.segment_days
        changed = aggregates.add(fact_changes, batch)
        threshold_affected = changed.limit(0)
        if not period_changes.isEmpty():
            in_period = "report_date BETWEEN first_day AND last_day"
            threshold_affected = null_safe_join(
                aggregates.read(batch),
                period_changes,
                THRESHOLD_KEY,
                "semi",
                also=in_period,
            )
        changed_days = _get_distinct_site_days(changed)
        days_to_reconcile = _get_distinct_site_days(changed, control_changes)

        def reconcile() -> DataFrame:
            if self.reconciliation.is_new(batch):
                return self.reconciliation.upsert(
                    reconcile_prepared_totals(aggregates.read(), self.controls.read()),
                    batch,
                )
            reconciled = reconcile_prepared_totals(
                aggregates.lookup(days_to_reconcile),
                self.controls.lookup(days_to_reconcile),
            )
            return self.reconciliation.replace(reconciled, batch, days_to_reconcile)

        compute_sla = partial(sla_breach, thresholds=self.periods.read())
        sla_changes, backlog_changes, response_changes, *_ = run_in_parallel(
            self.spark,
            lambda: self.sla.refresh(
                compute_sla,
                aggregates,
                _get_distinct_site_days(changed, threshold_affected),
                batch,
            ),
            lambda: self.backlog.refresh(backlog_risk, aggregates, changed_days, batch),
            # The moving average can span gaps of any length, so recompute the full series of each changed site.
            lambda: self.response.refresh(
                first_response_trend, aggregates, changed.select("site_code"), batch
            ),
            lambda: self.complexity.refresh(
                complexity_mix, aggregates, changed_days, batch
            ),
            reconcile,
        )
        self._restate_alerts(
            _get_distinct_site_days(
                sla_changes,
                backlog_changes,
                response_changes,
                _shift_report_date(response_changes, 1),
            ),
            batch,
        )

    def _restate_alerts(self, site_days: DataFrame, batch: int) -> None:
        scope = materialize(site_days, "alert_days")
        response = self.response.lookup(
            _get_distinct_site_days(scope, _shift_report_date(scope, -1))
        )
        alerts = evaluate_alert_rules(
            self.sla.lookup(scope), self.backlog.lookup(scope), response
        )
        self.alerts.replace(semi_join(alerts, scope), batch, scope)

    def _restate_agents(
        self, fact_changes: DataFrame, roster_changes: DataFrame, batch: int
    ) -> None:
        """Recompute ranks for site-days where cases changed or an agent worked on or after a changed roster entry."""
        changed = [self.agent_days.add(fact_changes, batch)]
        if min_export_date := roster_changes.agg(
            F.min("export_date").cast("string")
        ).first()[0]:
            candidates = self.agent_days.read(batch).filter(
                f"report_date >= DATE '{min_export_date}'"
            )
            changed.append(
                null_safe_join(
                    candidates,
                    roster_changes,
                    ["agent_id"],
                    "semi",
                    also="export_date <= report_date",
                )
            )

        def compute_ranks(agent_days: DataFrame) -> DataFrame:
            return rank_agents(
                with_attributes_as_of(
                    agent_days, self.agent_history.read(), "team", "tenure_months"
                )
            )

        self.productivity.refresh(
            compute_ranks, self.agent_days, _get_distinct_site_days(*changed), batch
        )


def warehouse_nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date.max,
    cap_seconds: int = FIXED_HANDLE_CAP_SECONDS,
    buckets: int = CASE_BUCKETS,
) -> DataFrame:
    """Update facts, KPIs, alerts and reconciliation through ``last_day`` and return an overview per site and day."""
    inputs = NightlyInputs(
        *map(Warehouse(spark, data_dir).table, NightlyInputs._fields)
    )
    store = NightlyStore(OutputFolder.at(spark, output_dir), buckets)
    store.advance(inputs, last_day, cap_seconds)
    return store.overview()
