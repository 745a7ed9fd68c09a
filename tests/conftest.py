"""Shared Spark session and dataset fixtures."""

import os

import pytest

from spindlebook.session import build_session
from tests.rough_data import write_dirty_tables
from tests.support import SMALL_HOT_GROUPS, configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The data spans this zone's DST gap (02:00 to 03:00 on 2024-03-10), which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def hot_groups(spark):
    """Treat groups of a few dozen rows as skewed, so small datasets exercise the skew-handling code paths."""
    with configured(spark, SMALL_HOT_GROUPS):
        yield


@pytest.fixture(params=["whole_groups", "hot_groups"])
def either_path(request):
    """Run a test twice: with each group in a single task, and with skewed groups split into blocks."""
    if request.param == "hot_groups":
        request.getfixturevalue("hot_groups")


@pytest.fixture(params=["medium_dir", "rough_dir"])
def either_dir(request):
    """Run a test twice: on regular data and on dirty data."""
    return request.getfixturevalue(request.param)
