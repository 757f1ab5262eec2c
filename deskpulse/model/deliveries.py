"""The nightly delivery log and manifest parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import MIN_SHARE_OF_EXPECTED_ROWS

IS_SHORT_OF_MANIFEST = f"case_rows < {MIN_SHARE_OF_EXPECTED_ROWS} * expected_case_rows"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_manifest(deliveries: DataFrame) -> DataFrame:
    """Parse the ``manifest`` JSON into ``has_manifest``, ``manifest_is_object`` and ``expected_case_rows``.

    The expected row count must be a JSON integer; quoted or fractional numbers yield null.
    """
    # Spark stops parsing after the first JSON value and ignores trailing content. Wrap the text once in
    # an array and once in an object: both parse only if it is a single value.
    is_object = rf"""manifest RLIKE r'^\s*\{{'
        AND size(from_json('[' || manifest || ']', 'array<string>', {_STRICT_JSON_OPTIONS})) = 1
        AND size(from_json('{{"m":' || manifest || '}}', 'map<string, string>', {_STRICT_JSON_OPTIONS})) = 1"""
    expected_rows = f"from_json(manifest, 'expected_case_rows BIGINT', {_STRICT_JSON_OPTIONS}).expected_case_rows"
    return deliveries.withColumns(
        {
            "has_manifest": expr("coalesce(manifest != '', false)"),
            "manifest_is_object": expr(f"coalesce({is_object}, false)"),
        }
    ).withColumn(
        "expected_case_rows", expr(f"IF(manifest_is_object, {expected_rows}, NULL)")
    )


def get_delivery_runs(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's ``feed`` and the ``run_date`` on which it was ingested."""
    return deliveries.selectExpr("delivery_id", "feed", "DATE(run_at) AS run_date")


def with_delivery(df: DataFrame, deliveries: DataFrame, how: str = "left") -> DataFrame:
    """Add ``feed`` and ``run_date``. Rows with no matching delivery get nulls, or are dropped by an inner join."""
    return null_safe_join(df, get_delivery_runs(deliveries), ["delivery_id"], how)
