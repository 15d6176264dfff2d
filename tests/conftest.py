import os
from pathlib import Path

import pytest

from leafledger.runtime import CHECKPOINT_SETTING, build_session
from leafledger.sources.warehouse import Warehouse
from tests.support.odd_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Tests run many tiny jobs, and each task would otherwise zero a large memory page.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(monkeypatch, settings):
    """Force large-table code paths on small data: many ranges, salting and no broadcast joins."""
    monkeypatch.setattr("leafledger.runtime.MIN_TASK_BYTES", 1)
    monkeypatch.setattr("leafledger.operators.ordered._MIN_ROWS_PER_RANGE", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)
