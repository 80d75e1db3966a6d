import os
from pathlib import Path

import pytest

from fleetpulse.cluster import session_builder
from fleetpulse.sources.telemetry import Telemetry
from tests.support import frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with an unusual UTC offset to catch results that depend on the time zone."""
    session = (
        session_builder("fleetpulse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path of a landing folder containing one month of synthetic telemetry."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def sample(spark, sample_source) -> Telemetry:
    return Telemetry.open(spark, sample_source)


@pytest.fixture
def fleet_of(spark):
    """Return a factory that builds telemetry from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: Telemetry.empty(spark).replace(
        **{name: frame(name, rows) for name, rows in tables.items()}
    )
