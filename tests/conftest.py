import os
from pathlib import Path

import pytest

from adtally.operators.skew import MIN_CHUNK_ROWS_SETTING
from adtally.session import build_session, overridden
from adtally.sources import scratch
from tests import traffic
from tests.topics import Topics


@pytest.fixture(scope="session")
def spark():
    # Most tests are too short to benefit from the JVM's optimizing JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    # A fractional-hour UTC offset exposes any code that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("adtally tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path of a dataset large enough to train the models."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return traffic.write_tables(
        tmp_path_factory.mktemp("awkward"), **traffic.generate_edge_case_tables()
    )


@pytest.fixture
def topics(spark, tmp_path):
    return Topics(spark, tmp_path)


@pytest.fixture
def tiny_pieces(spark):
    """Treat any key with more than a few rows as a hot key."""
    with overridden(spark, {MIN_CHUNK_ROWS_SETTING: 4}):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins for all but the smallest tables."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
