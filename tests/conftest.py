"""Fixtures shared by all tests."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from panelkit.operators.groups import MAX_GROUP_ROWS_SETTING
from tests import odd_tables, support

# On tables this small, the JVM's optimising compiler costs more time than it saves.
SHORT_RUN_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with default planner settings, as results must not depend on recommended ones."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    """Path to a sample dataset large enough for statistical checks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Path to sample tables with hot keys, extreme values and malformed text."""
    return odd_tables.write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    """Path to empty copies of the sample tables."""
    return odd_tables.write_empty_tables(data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """A DataFrame factory, called as ``table("a int, b string", (1, "x"), ...)``."""
    return partial(support.build_table, spark)


@pytest.fixture
def sliced(spark):
    """Treat any group with more than 40 rows as too large for a single task."""
    with support.temporary_conf(spark, MAX_GROUP_ROWS_SETTING, "40"):
        yield


@pytest.fixture(params=["whole groups", "sliced groups"])
def both_plans(request):
    """Run a test with both the small-group and the large-group query plan."""
    if request.param == "sliced groups":
        request.getfixturevalue("sliced")
