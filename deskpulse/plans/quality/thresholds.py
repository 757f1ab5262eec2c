"""Audit the manually maintained threshold table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr

from deskpulse.model.thresholds import THRESHOLD_KEY, normalize_threshold_rules
from deskpulse.sources.warehouse import Warehouse


def audit_threshold_ranges(thresholds: DataFrame, facts: DataFrame) -> DataFrame:
    """Count invalid ranges, overlaps, swapped limits and cases with zero or multiple rules, per site and priority.

    A sweep line avoids joining rules to each other or to cases. Both are combined into a timeline with
    one row per date, where a running sum gives the number of active rules. A rule overlaps exactly those
    that are active when it starts and those that start later while it is still active.
    """
    rules = normalize_threshold_rules(thresholds)
    starts = rules.selectExpr(
        *THRESHOLD_KEY,
        "first_day AS day",
        "1 AS rule_rows",
        "INT(is_valid) AS started",
        "IF(warn_threshold_pct > bad_threshold_pct, 1, 0) AS swapped",
    )
    ends = rules.filter("is_valid").selectExpr(
        *THRESHOLD_KEY, "date_add(last_day, 1) AS day", "1 AS ended"
    )
    cases = facts.dropna(subset=list(THRESHOLD_KEY)).selectExpr(
        *THRESHOLD_KEY, "report_date AS day", "total_cases"
    )
    events = starts.unionByName(ends, allowMissingColumns=True).unionByName(
        cases, allowMissingColumns=True
    )

    count_columns = ("rule_rows", "started", "ended", "swapped", "total_cases")
    running_window = Window.partitionBy(*THRESHOLD_KEY).orderBy("day")
    timeline = (
        events.groupBy(*THRESHOLD_KEY, "day")
        .agg(
            *[
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_columns
            ]
        )
        .withColumn("in_force", expr("sum(started - ended)").over(running_window))
    )
    audit = timeline.groupBy(*THRESHOLD_KEY).agg(
        expr("sum(rule_rows) AS rule_rows"),
        expr("sum(rule_rows - started) AS invalid_ranges"),
        expr(
            "sum(started * (in_force - started) + started * (started - 1) DIV 2) AS overlapping_pairs"
        ),
        expr("sum(swapped) AS swapped_limits"),
        expr("sum(total_cases) AS total_cases"),
        expr("sum(IF(in_force = 0, total_cases, 0)) AS uncovered_cases"),
        expr("sum(IF(in_force > 1, total_cases, 0)) AS multi_matched_cases"),
    )
    return audit.withColumn(
        "is_safe", expr("invalid_ranges + overlapping_pairs + swapped_limits = 0")
    )


def threshold_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and overlapping threshold ranges, with counts of cases matching zero or multiple rules."""
    warehouse = Warehouse(spark, data_dir)
    return audit_threshold_ranges(warehouse.table("sla_thresholds"), warehouse.facts())
