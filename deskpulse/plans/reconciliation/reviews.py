"""Sample cases for manual quality review and compare recorded values with the review findings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, when, xxhash64

from deskpulse.functions.ratios import mean, percent
from deskpulse.functions.segments import complexity
from deskpulse.functions.times import week_start
from deskpulse.model.cases import LOAD_ORDER, parse_case_columns
from deskpulse.model.facts import aggregate_measures
from deskpulse.operators.dedupe import keep_first_per_key, keep_last_per_key
from deskpulse.operators.joins import null_safe_join
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope

STRATUM = ("week_start", "site_code", "case_complexity")


def get_latest_reviews(qa_reviews: DataFrame) -> DataFrame:
    """Return the latest review for each case id, with its findings prefixed with ``found_``."""
    return keep_last_per_key(
        qa_reviews.filter("case_id != ''"), ["case_id"], ["review_id"]
    ).selectExpr(
        "case_id",
        "reviewed_on",
        "issue_type AS found_issue",
        "priority AS found_priority",
        "sla_breached AS found_breach",
    )


def draw_stratified_sample(
    facts: DataFrame, size: int = 3, seed: int = 42
) -> DataFrame:
    """Sample ``size`` cases per week, site and complexity class, or all cases if the stratum has fewer.

    The cases with the lowest seeded hash of their row id are selected, so the sample is independent of
    partitioning. Each map task shuffles only its local top ``size`` rows per stratum.
    """
    cases = materialize(
        facts.select(*STRATUM, "row_id", "case_id"), "review_candidates"
    )
    sample_window = Window.partitionBy(*STRATUM).orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    sample = cases.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= size
    )
    stratum_counts = cases.groupBy(*STRATUM).agg(count("*").alias("stratum_cases"))
    weight = mean("stratum_cases", f"least(stratum_cases, {size:d})")
    return null_safe_join(sample, stratum_counts, STRATUM).select(
        *STRATUM,
        "draw_no",
        "stratum_cases",
        weight.alias("sample_weight"),
        "row_id",
        "case_id",
    )


def compute_review_agreement(raw: DataFrame, qa_reviews: DataFrame) -> DataFrame:
    """Count reviews and their issue and priority mismatches by review week, recorded and reviewed complexity."""
    reviews = get_latest_reviews(qa_reviews).filter(
        "found_issue != '' AND found_priority != ''"
    )
    # Few cases are reviewed, so join first to reduce the number of rows to deduplicate.
    reviewed_cases = parse_case_columns(
        keep_first_per_key(
            null_safe_join(raw, reviews, ["case_id"], "inner"), ["case_id"], LOAD_ORDER
        )
    )
    return reviewed_cases.groupBy(
        week_start("reviewed_on").alias("week_start"),
        complexity().alias("recorded_complexity"),
        complexity("found_issue", "found_priority").alias("reviewed_complexity"),
    ).agg(
        expr("count(*) AS review_count"),
        expr("count_if(issue_type != found_issue) AS issue_mismatches"),
        expr(
            "count_if(priority IS DISTINCT FROM found_priority) AS priority_mismatches"
        ),
    )


def audit_breach_rates(
    facts: DataFrame, qa_reviews: DataFrame, z: float = 1.96
) -> DataFrame:
    """Check whether each audited site's reported breach rate lies within its sample's Wilson score interval."""
    audited = (
        get_latest_reviews(qa_reviews)
        .filter("found_breach IN (0, 1)")
        .select("case_id", "found_breach")
    )
    sites = aggregate_measures(
        null_safe_join(facts, audited, ["case_id"]),
        "site_code",
        audited_cases=count("found_breach"),
        found=F.sum("found_breach"),
    ).filter("audited_cases > 0")

    centre = f"found + {z * z / 2}D"
    margin = (
        f"{z}D * sqrt(found / audited_cases * (audited_cases - found) + {z * z / 4}D)"
    )
    trials = f"audited_cases + {z * z}D"
    lower_bound = when(expr("found = 0"), 0.0).otherwise(
        percent(f"{centre} - {margin}", trials)
    )
    upper_bound = when(expr("found = audited_cases"), 100.0).otherwise(
        percent(f"{centre} + {margin}", trials)
    )
    verdict = """CASE WHEN reported_pct < audit_low_pct THEN 'under_reported'
                      WHEN reported_pct > audit_high_pct THEN 'over_reported' ELSE 'consistent' END"""
    return sites.select(
        "site_code",
        "total_cases",
        percent("breached_cases", "total_cases").alias("reported_pct"),
        "audited_cases",
        percent("found", "audited_cases").alias("audited_pct"),
        lower_bound.alias("audit_low_pct"),
        upper_bound.alias("audit_high_pct"),
    ).withColumn("verdict", expr(verdict))


def weekly_qa_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Write the weekly review list: up to ``size`` random cases per site and complexity class."""
    output = OutputFolder.at(spark, output_dir)
    with scratch_scope(spark):
        return output.write_table(
            "review_list",
            draw_stratified_sample(Warehouse(spark, data_dir).facts(), size, seed),
        )


def qa_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often manual reviews disagree with the recorded issue type, priority and complexity class."""
    warehouse = Warehouse(spark, data_dir)
    return compute_review_agreement(
        warehouse.table("cases_raw"), warehouse.table("qa_reviews")
    )


def sla_audit_against_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each site's reported breach rate against the rate found in its audited cases."""
    warehouse = Warehouse(spark, data_dir)
    return audit_breach_rates(warehouse.facts(), warehouse.table("qa_reviews"))
