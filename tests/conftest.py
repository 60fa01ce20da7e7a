"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.session import build_session
from tests.builders import settings
from tests.odd_tables import write_edge_case_tables
from tests.plan_shapes import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "claimloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: no broadcast joins, no partition coalescing, salted keys.

    Also asserts that every Parquet write during the test has a plan that scales to a large cluster.
    """
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    monkeypatch.setattr("claimloom.operators.joins.HOT_KEY_SAMPLE", 1.0)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
