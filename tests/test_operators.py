"""Tests that skew-resistant operators match naive implementations and spread work across tasks."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimloom.operators.joins import Lookup, find_skewed_keys, lookup_join
from claimloom.operators.quantiles import exact_quantiles, group_quantiles
from claimloom.operators.running import with_running_aggregates, with_average_rank
from claimloom.operators.versions import (
    as_of_join,
    most_frequent,
    diff_by_key,
    get_latest_records,
)
from tests.builders import make_df, settings
from tests.comparison import assert_rows_equal


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one key and some keys are null.

    There are more partitions than salt buckets per hot key, so every salt value occurs.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END"
    return spark.range(30_000, numPartitions=40).selectExpr(f"{key_expr} AS key")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup_df = spark.range(0, 20_000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"], how), facts.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_partitions(spark, facts):
    assert len(find_skewed_keys(facts, ["key"])) == 2
    joined_df = lookup_join(facts, spark.range(30_000).toDF("key"), ["key"])
    hot_key_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0)
    )
    assert max(row[1] for row in hot_key_counts_df.collect()) < 7_000


def test_broadcast_uses_in_memory_size_not_disk_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert Lookup(spark.range(1000), ["id"]).is_small
        padded_df = spark.range(1000).selectExpr(
            "id", "struct(repeat('x', 5000)) AS padding"
        )
        assert not Lookup(padded_df, ["id"]).is_small


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_match_window_functions(spark, group_by):
    rng = Random(1)
    keys = ["hot"] * 5 + [None, None, "a", "z"]
    rows = [
        (rng.choice(keys), rng.randrange(150), rng.choice([None, -2, 5]))
        for _ in range(600)
    ]
    df = make_df(spark, rows, "key string, at int, x bigint").withColumn(
        "y", F.expr("x * at")
    )
    window = Window.partitionBy(*group_by)
    expected = df.select(
        "*",
        F.sum("x").over(window.orderBy("at")).alias("running_x"),
        F.sum("x").over(window).alias("overall_x"),
        F.max("y").over(window.orderBy("at")).alias("running_y"),
        F.max("y").over(window).alias("overall_y"),
    )
    assert_rows_equal(
        with_running_aggregates(df, group_by, ["at"], sums=["x"], maxima=["y"]),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_ties_share_their_average_rank(spark):
    df = make_df(spark, [(10.0,), (20.0,), (20.0,), (30.0,)], "x double")
    expected = [(10.0, 1.0, 4), (20.0, 2.5, 4), (20.0, 2.5, 4), (30.0, 4.0, 4)]
    assert_rows_equal(with_average_rank(df, "x"), expected)


DISTRIBUTIONS = {
    "one value": [5.0],
    "all equal": [2.5] * 50,
    "mostly zero": [0.0] * 700 + list(np.linspace(0.01, 9, 301)),
    "heavy tails": list(np.random.default_rng(0).standard_cauchy(5000) ** 3),
    "crowded": [1 + step * 2.0**-50 for step in range(3000)] + [1.001, 1e300, -1e300],
    "tiny": [step * 5e-324 for step in range(-20, 20)],
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(spark, name):
    values = DISTRIBUTIONS[name]
    probabilities = [0, 0.33, 0.66, 0.9, 1]
    df = make_df(spark, [(value,) for value in [*values, None]], "x double")
    for probability, quantile in zip(
        probabilities, exact_quantiles(df, "x", probabilities), strict=True
    ):
        assert quantile.population == len(values)
        assert (
            quantile.below
            == sorted(values)[round(probability * 100) * (len(values) - 1) // 100]
        )
        assert quantile.value == pytest.approx(
            np.quantile(values, probability), rel=1e-12
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("point", [0, 0.5, 0.9, 1])
def test_group_quantiles_match_numpy(spark, point):
    rows = [(name, value) for name, values in DISTRIBUTIONS.items() for value in values]
    actual = group_quantiles(
        make_df(spark, rows, "name string, x double"), ["name"], "x", point
    )
    expected = [
        (name, float(np.quantile(values, point)))
        for name, values in DISTRIBUTIONS.items()
    ]
    assert_rows_equal(actual.select("name", "quantile"), expected)


def test_quantiles_handle_empty_input_and_reject_invalid_probability(spark):
    assert exact_quantiles(spark.range(0), "id", [0.5])[0].value is None
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", [33])


def test_get_latest_records_keeps_one_full_row_per_key(spark):
    versions = [("old", 1, 1), (None, 1, 2), ("only", 2, 1)]
    df = make_df(spark, versions, "note string, key int, at int")
    assert_rows_equal(
        get_latest_records(df, ["key"], ["at"], count_as="n"),
        [(None, 1, 2, 2), ("only", 2, 1, 1)],
    )


def test_most_frequent_skips_nulls_and_breaks_ties_by_code_point(spark):
    label_counts = [(1, None, 9), (1, "😀", 2), (1, "～", 2), (1, "a", 1), (2, None, 1)]
    df = make_df(spark, label_counts, "key int, label string, n int")
    assert_rows_equal(
        df.groupBy("key").agg(most_frequent("label", "n")), [(1, "～"), (2, None)]
    )


def test_as_of_join_matches_latest_version_on_or_before_date(spark):
    jan_1, jan_2, jan_3, jan_4 = (date(2026, 1, day) for day in (1, 2, 3, 4))
    versions = [("a", jan_2, "v1"), ("a", jan_4, None)]
    versions_df = make_df(spark, versions, "k string, since date, v string")
    events = [("a", jan_1), ("a", jan_2), ("a", jan_3), ("a", jan_4), (None, jan_3)]
    assert_rows_equal(
        as_of_join(
            make_df(spark, events, "k string, day date"),
            versions_df,
            ["k"],
            "day",
            "since",
        ),
        [
            ("a", jan_1, None, None),
            ("a", jan_2, jan_2, "v1"),
            ("a", jan_3, jan_2, "v1"),
            ("a", jan_4, jan_4, None),
            (None, jan_3, None, None),
        ],
    )


def test_diff_by_key_is_null_safe(spark):
    old_df = make_df(
        spark, [(1, None), (2, None), (3, "1"), (4, None)], "k int, v string"
    )
    new_df = make_df(
        spark, [(1, None), (2, ""), (3, "1.0"), (5, None)], "k int, v string"
    )
    assert_rows_equal(
        diff_by_key(old_df, new_df, ["k"], "v"),
        [
            (2, "changed", None, ""),
            (3, "changed", "1", "1.0"),
            (4, "removed", None, None),
            (5, "added", None, None),
        ],
    )
