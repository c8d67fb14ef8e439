"""Shared fixtures: the Spark session, data directories and a thread pool for slow test cases."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowgauge.schema import MODELS_SCHEMA
from flowgauge.session import build_session
from tests.awkward_data import generate_edge_case_rows, write_edge_case_tables
from tests.builders import write_empty_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "flowgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries finish before the JVM's optimising compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session that mimics large-scale plans: no partition coalescing or automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table except ``saved_models`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    write_table(
        data_dir / "saved_models.parquet",
        MODELS_SCHEMA,
        generate_edge_case_rows("saved_models"),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def pool():
    """A thread pool for a module's slow test cases, which mostly wait on small Spark jobs."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def selected(request):
    """A function that lists a parameter's distinct values across the module's selected tests."""

    def get_param_values(parameter):
        items = (
            item for item in request.session.items if item.module is request.module
        )
        param_sets = (
            item.callspec.params for item in items if hasattr(item, "callspec")
        )
        return list(
            dict.fromkeys(
                params[parameter] for params in param_sets if parameter in params
            )
        )

    return get_param_values
