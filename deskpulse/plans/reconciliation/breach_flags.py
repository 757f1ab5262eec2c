"""Reconcile the source systems' SLA breach flags against case timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.functions.times import seconds_between, timestamp_literal
from deskpulse.policy import AS_OF
from deskpulse.sources.warehouse import Warehouse


def reconcile_breach_flags(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Count confirmed, missed and false breaches per site and priority segment, based on elapsed time.

    A closed case can be checked if it has a target and wasn't resolved before its creation. An open
    case counts as a mismatch only if it is overdue at ``as_of`` and not flagged.
    """
    end_ts = f"IF(is_open_case = 1, {timestamp_literal(as_of)}, resolved_ts)"
    case_flags = facts.withColumn(
        "elapsed", seconds_between("created_ts", end_ts)
    ).selectExpr(
        "site_code",
        "priority_segment",
        "is_open_case = 1 AS is_open",
        "is_open_case = 0 AND elapsed >= 0 AND sla_target_seconds IS NOT NULL AS checkable",
        "elapsed > sla_target_seconds AS overdue",
        "breached_cases = 1 AS flagged",
    )
    return case_flags.groupBy("site_code", "priority_segment").agg(
        expr("count(*) AS total_cases"),
        expr("count_if(checkable) AS checked_cases"),
        expr("count_if(checkable AND overdue AND flagged) AS confirmed_breaches"),
        expr("count_if(checkable AND overdue AND NOT flagged) AS missed_breaches"),
        expr("count_if(checkable AND NOT overdue AND flagged) AS false_breaches"),
        expr("count_if(is_open AND overdue AND NOT flagged) AS open_overdue_unflagged"),
    )


def sla_flag_recheck(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute SLA breaches from timestamps and targets, and count incorrect source flags."""
    return reconcile_breach_flags(Warehouse(spark, data_dir).facts(), as_of)
