"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gameflow.operators.slices import MIN_SLICE_ROWS_SETTING
from gameflow.session import DEFAULT_SETTINGS
from gameflow.sources import scratch
from tests import samples
from tests.support import settings, write_raw_tables

# Test tables are tiny, so query planning and compilation dominate the run time.
_TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark's default, under which registered tables go stale unless they are refreshed.
    "spark.sql.filesourceTableRelationCacheSize": "1000",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[*]").config(
        map=DEFAULT_SETTINGS | _TEST_SPARK_SETTINGS
    )
    builder = builder.config(
        "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Expose time zone dependencies with a zone far from UTC that has a half-hour offset and DST.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    if not session.conf.get(scratch.SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return data_dir


@pytest.fixture(scope="session")
def mixed_dir(spark, data_root, tmp_path_factory):
    """Write the sf0.001 tables plus synthetic edge-case rows and return their directory."""
    users, sessions = samples.generate_store_dump()
    return write_raw_tables(
        tmp_path_factory.mktemp("mixed"),
        base=f"{data_root}/sf0.001",
        api_requests=samples.generate_request_log(seed=1),
        request_arrivals=samples.generate_arrivals(
            samples.generate_request_log(seed=1)
        ),
        topic_records=samples.topic(seed=1, wrong_times=[-2e9 - 0.5, 6e9]),
        user_records=users,
        session_records=sessions,
        store_entries=samples.store_entries(),
        access_log=samples.access_log(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write raw tables with an item catalog but no user activity and return their directory."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that a key with a few dozen rows is treated as skewed."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 8}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def stored_tables(spark):
    """Yield a function that lists this test's intermediate tables currently on disk."""
    with scratch.scope(spark):
        scratch_dir = Path(
            scratch.new_folder(spark, "probe").removeprefix("file:")
        ).parent
        yield lambda: list(scratch_dir.rglob("gameflow-stage-*"))
