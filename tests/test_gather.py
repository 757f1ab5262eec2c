"""Test that shuffling rows in compressed blocks preserves their values."""

from deskpulse.operators.gather import rebalance_compressed
from tests.support.compare import assert_same_rows
from tests.support.faults import session_settings


def test_rebalance_compressed_preserves_rows_across_chunks(spark):
    df = spark.range(0, 500, 1, 3).selectExpr(
        "STRING(id % 7) AS part",
        "IF(id % 3 = 0, NULL, id DIV 2) AS number",
        "IF(id % 5 = 0, NULL, repeat('é', id % 4)) AS text",
        "IF(id % 2 = 0, DATE '0001-01-01', DATE '1582-10-10') AS day",
        "IF(id % 2 = 0, TIMESTAMP_NTZ '2025-03-09 02:30:00', TIMESTAMP_NTZ '9999-12-31 23:59:59') AS moment",
        "id % 11 = 0 AS flag",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_same_rows(
            rebalance_compressed(df, "part", chunk_bytes=2_000),
            [tuple(row) for row in df.collect()],
        )
        assert rebalance_compressed(df.filter("number < 0"), "part").isEmpty()
