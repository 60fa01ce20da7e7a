"""Tests for running user-supplied SQL."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from claimloom.store.sql import run_sql
from claimloom.workspace import run_concurrently
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def test_as_number_casts_strings_in_parameterized_query(spark):
    values_df = make_df(
        spark, [("9",), ("10.5",), ("high",), ("nan",), (None,)], "value string"
    )
    query = "SELECT as_number(value) FROM cells WHERE as_number(value) > :least;"
    assert_rows_equal(run_sql(query, {"cells": values_df}, {"least": 9}), [(10.5,)])


def test_concurrent_queries_use_isolated_tables(spark):
    def count_rows(size):
        return run_sql(
            "SELECT count(*) FROM cells", {"cells": spark.range(size)}
        ).first()[0]

    assert run_concurrently(
        spark, [partial(count_rows, size) for size in range(16)]
    ) == list(range(16))


def test_run_sql_leaves_session_temp_views_unchanged(spark):
    spark.range(7).createOrReplaceTempView("mine")
    tables = {"mine": spark.range(1), "lent": spark.range(2)}
    result = run_sql("SELECT * FROM mine UNION ALL SELECT * FROM lent", tables)
    with pytest.raises(AnalysisException):
        run_sql("SELECT nothing FROM mine", tables)
    assert (result.count(), spark.table("mine").count()) == (3, 7)
    assert not spark.catalog.tableExists("lent")
