"""Shared Spark session and warehouse fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from deskpulse.session import build_session
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Skip the optimising JIT and file-listing jobs: neither pays off for thousands of tiny plans on local data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = build_session("deskpulse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def warehouse(spark, tmp_path_factory) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from lists of rows keyed by table name."""
    return lambda **tables: Warehouse(
        spark, write_warehouse(tmp_path_factory.mktemp("warehouse"), **tables)
    )


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
