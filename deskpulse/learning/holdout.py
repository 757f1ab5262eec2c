"""Time-based train/holdout splitting and model evaluation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

MODEL_DOCUMENT = "model.json"
QUALITY_DOCUMENT = "holdout_quality.json"

# Saved parameters are rounded to hide floating-point differences caused by summation order across tasks.
MODEL_DECIMALS = 6


def split_by_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split on ``report_date`` into rows before the cutoff and rows on or after it."""
    return df.filter(f"report_date < DATE '{cutoff}'"), df.filter(
        f"report_date >= DATE '{cutoff}'"
    )


def compute_auc_metrics(
    scored_df: DataFrame, probability_column: str, label: str
) -> dict[str, float | None]:
    """Return the positive and negative counts and the ROC AUC, which is None unless both classes are present.

    Rows with a null label are skipped. Probabilities are rounded to four decimals, so at most 10,001
    bins are collected to the driver.
    """
    bins = scored_df.groupBy(F.round(probability_column, 4)).agg(
        count_if(expr(label)), count_if(~expr(label))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
