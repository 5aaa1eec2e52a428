"""Shared fixtures: a small Spark session and the test data directories."""

import pytest

from ledgerfold.operators.salting import MIN_BLOCK_ROWS_SETTING
from ledgerfold.session import build_session
from ledgerfold.sources.bank import Bank
from tests.odd_bank import write_edge_case_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The test tables are too small to benefit from the optimizing JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # A zone far from UTC with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Low enough to trigger salting of the hot keys in the test tables.
        MIN_BLOCK_ROWS_SETTING: "20",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_bank(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_bank(spark, odd_folder):
    return Bank.in_folder(spark, odd_folder)
