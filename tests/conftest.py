import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tillbook.session import session_builder
from tillbook.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with a DST transition in the data range, which must not affect results."""
    session = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory of the sample shop tables."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables()},
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def reports(tmp_path) -> str:
    return str(tmp_path / "reports")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates executor loss.

    Local mode has no executor to kill, so it drops the test's shuffle outputs and all cached RDD blocks instead.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_master = spark_env.blockManager().master()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def simulate_executor_loss() -> None:
        for shuffle_id in get_shuffle_ids() - existing_shuffle_ids:
            status = tracker.shuffleStatuses().get(shuffle_id)
            if status.isDefined():
                status.get().removeOutputsOnExecutor(spark_env.executorId())
        tracker.incrementEpoch()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)

    existing_shuffle_ids = get_shuffle_ids()
    return simulate_executor_loss
