"""Fixtures for the text operator tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import settings
from tests.plan_shapes import get_physical_plan

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|"
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.fixture
def large_corpus(spark, monkeypatch):
    """Force large-corpus code paths and assert that every Parquet write has a scalable plan."""
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    monkeypatch.setattr("claimloom.operators.joins.HOT_KEY_SAMPLE", 1.0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
