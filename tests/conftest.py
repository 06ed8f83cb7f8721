import os

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables
from tickladder.operators.skew import MAX_GROUP_ROWS_SETTING
from tickladder.session import build_session

# Tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a zone with DST and a half-hour offset to expose any dependence on the session time zone.
    session = build_session(
        "tickladder-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            # Cost tests look up stages by id; above this limit, Spark evicts even recent stages.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Treat groups of more than 40 rows as hot keys, so small inputs exercise skew handling."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "40")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
