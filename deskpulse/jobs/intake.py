"""Track which input a store has processed, without keeping row-level state.

Input arrives in batches, identified by ``parcel``: a case delivery, a day of corrections or a roster export.
The ledger stores a fingerprint of each input batch's ids. If the fingerprint changes, the whole batch is
reprocessed, so late-arriving rows are never missed. Change detection reads two narrow input columns and
shuffles only the per-batch aggregates.
"""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from deskpulse.model.deliveries import get_delivery_runs
from deskpulse.operators.joins import null_safe_join, semi_join
from deskpulse.operators.sieve import anti_join
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize
from deskpulse.storage.tables import KeyedTable

# Source table -> (id column, SQL expression for a row's input batch key).
_BATCH_KEYS_BY_SOURCE = {
    "cases_raw": ("row_id", "delivery_id"),
    "case_updates": ("update_id", "BIGINT(unix_date(DATE(pulled_at)))"),
    "roster_history": ("row_id", "BIGINT(unix_date(export_date))"),
}

_LEDGER_SCHEMA = """source STRING, parcel BIGINT, row_count BIGINT, first_id BIGINT, last_id BIGINT,
    checksum BIGINT, cap_seconds BIGINT"""


class NightlyInputs(NamedTuple):
    """The full source tables of a nightly run. The first four are append-only, and the last two are mutable."""

    cases_raw: DataFrame
    deliveries: DataFrame
    case_updates: DataFrame
    roster_history: DataFrame
    sla_thresholds: DataFrame
    control_totals: DataFrame

    def parcels(self, source: str) -> DataFrame:
        """Return each input batch's fingerprint and ``due_date``. Unlogged deliveries use the latest run date."""
        id_column, batch_key_expr = _BATCH_KEYS_BY_SOURCE[source]
        input_batches = (
            getattr(self, source)
            .groupBy(lit(source).alias("source"), expr(batch_key_expr).alias("parcel"))
            .agg(
                count("*").alias("row_count"),
                F.min(id_column).alias("first_id"),
                F.max(id_column).alias("last_id"),
                bit_xor(xxhash64(id_column)).alias("checksum"),
            )
        )
        if source != "cases_raw":
            return input_batches.withColumn(
                "due_date", expr("date_from_unix_date(INT(parcel))")
            )
        runs = get_delivery_runs(self.deliveries).selectExpr(
            "delivery_id AS parcel", "run_date"
        )
        latest_run_date = lit(runs.agg(F.max("run_date")).first()[0])
        due_date = coalesce("run_date", latest_run_date, expr(f"DATE '{date.min}'"))
        return null_safe_join(input_batches, runs, ["parcel"]).select(
            *input_batches.columns, due_date.alias("due_date")
        )

    def rows_of(self, source: str, input_batches: DataFrame) -> DataFrame:
        """Return the source rows in the given input batches. An id range filter lets the scan skip earlier runs.

        If most rows in the range are needed, the rest are removed with an anti join to avoid shuffling a large load.
        """
        (id_column, batch_key_expr), source_df = _BATCH_KEYS_BY_SOURCE[source], getattr(
            self, source
        )
        selected = input_batches.filter(col("source") == source)
        min_id, max_id, row_count = selected.agg(
            F.min("first_id"), F.max("last_id"), F.sum("row_count")
        ).first()
        if min_id is None:
            return source_df.limit(0)
        candidates = source_df.filter(
            col(id_column).between(min_id, max_id)
        ).withColumn("parcel", expr(batch_key_expr))
        excluded = materialize(
            null_safe_join(
                candidates.groupBy("parcel").count(), selected, ["parcel"], "anti"
            ),
            "other_parcels",
        )
        if not (excluded_row_count := excluded.agg(F.sum("count")).first()[0]):
            return candidates.drop("parcel")
        if excluded_row_count < row_count:
            return anti_join(candidates, excluded.select("parcel")).drop("parcel")
        return semi_join(candidates, selected.select("parcel")).drop("parcel")


class IntakeLedger(KeyedTable):
    """Records each processed input batch and the handle time cap applied to it."""

    def __init__(self, output: OutputFolder):
        super().__init__(output, "intake_ledger", _LEDGER_SCHEMA, ["source", "parcel"])

    def pending(
        self, inputs: NightlyInputs, until: date, cap_seconds: int
    ) -> DataFrame:
        """Return entries for input batches that are new and due by ``until``, or whose fingerprint or cap changed."""
        input_batches = reduce(
            DataFrame.unionByName, map(inputs.parcels, _BATCH_KEYS_BY_SOURCE)
        )
        processed = self.read().select(*self.keys, struct(*self.columns).alias("taken"))
        is_due = expr(f"taken IS NOT NULL OR due_date <= DATE '{until}'")
        return (
            null_safe_join(
                input_batches.withColumn(
                    "cap_seconds", lit(cap_seconds).cast("bigint")
                ),
                processed,
                self.keys,
            )
            .filter(is_due & ~struct(*self.columns).eqNullSafe(col("taken")))
            .select(*self.columns)
        )
