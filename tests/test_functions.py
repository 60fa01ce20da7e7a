"""Tests for parsing, exact arithmetic, value formatting, identifiers and CSV fields."""

import csv
import hashlib
import hmac
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.functions.csv_text import split_csv_line_sql, null_if_missing_sql
from claimloom.functions.identifiers import HmacTokenizer, feature_id
from claimloom.functions.numeric import (
    exact_sum_sql,
    finalize_sum_sql,
    round_four_places_sql,
    merge_partial_sums_sql,
    partial_sum_sql,
    format_value_sql,
)
from claimloom.functions.parsing import parse_sql, parse_time_sql
from claimloom.functions.quoting import quote_identifier, text_sql
from tests.builders import make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def exact_sum(value_sql):
    return F.expr(exact_sum_sql(value_sql))


def evaluate_sql(spark, sql, values, data_type="string"):
    rows = (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .selectExpr(sql)
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "double",
            {
                "30.0": 30.0,
                "+8.50": 8.5,
                ".75": 0.75,
                "5.": 5.0,
                "1.2e+02": 120.0,
                " -7 ": -7.0,
            },
            [
                "NaN",
                "inf",
                "1e999",
                "30d",
                "1f",
                "1,250",
                "0x10",
                "",
                " ",
                "1\n",
                "\t1",
                "٣",
                None,
            ],
        ),
        (
            "int",
            {"30.0": 30, "1e2": 100, "-2147483648": -(2**31), " +1": 1},
            ["0.5", "2147483648", "1e30", "one"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "9007199254740993": 2**53 + 1, "3.0": 3},
            ["9223372036854775808", "1.5"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2026-6-9",
                "2026-06-09 tbc",
                "2026-06-09\n",
                "20260609",
                "2026",
                None,
            ],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, good, bad):
    parsed = evaluate_sql(spark, parse_sql("x", data_type), [*good, *bad])
    assert parsed == [*good.values(), *[None] * len(bad)]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(-(6 * 10**15), 6 * 10**15), min_size=1), min_size=20)
)
def test_exact_sum_returns_nearest_double_to_decimal_sum(spark, groups):
    decimals = [
        [Decimal(unscaled).scaleb(-8) for unscaled in group] for group in groups
    ]
    rows = [
        (key, float(value)) for key, group in enumerate(decimals) for value in group
    ]
    sums_df = (
        make_df(spark, rows, "key int, x double")
        .repartition(5)
        .groupBy("key")
        .agg(exact_sum("x"))
    )
    assert dict(sums_df.collect()) == {
        key: float(sum(group)) for key, group in enumerate(decimals)
    }


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 10**13), min_size=1), min_size=20))
def test_exact_sum_handles_large_monetary_amounts(spark, groups):
    rows = [(key, cents / 100) for key, group in enumerate(groups) for cents in group]
    sums_df = (
        make_df(spark, rows, "key int, x double").groupBy("key").agg(exact_sum("x"))
    )
    assert dict(sums_df.collect()) == {
        key: sum(group) / 100 for key, group in enumerate(groups)
    }


def test_exact_sum_preserves_ties_nulls_and_extreme_values(spark):
    rows = [(1, 0.1), (1, 0.2), (2, 0.3), (3, None), (4, 1e300), (4, 1.0)]
    sums_df = (
        make_df(spark, rows, "key int, x double").groupBy("key").agg(exact_sum("x"))
    )
    assert dict(sums_df.collect()) == {1: 0.3, 2: 0.3, 3: None, 4: 1e300}


def test_exact_sum_preserves_precision_across_magnitudes(spark):
    values = [
        60000001.00004,
        59999999.00004,
        4e-9,
        1.123456789012,
        -1e15 - 0.125,
        1 / 3,
        1e22,
    ]
    df = make_df(spark, [(value,) for value in values], "x double")
    assert dict(df.groupBy("x").agg(exact_sum("x")).collect()) == dict(
        zip(values, values)
    )


def test_merged_partial_sums_match_single_stage_sum(spark):
    values = [
        1e12 + 0.1,
        1e-7 / 4,
        0.07,
        2e20,
        -1e12,
        60000001.00004,
        -2e20,
        -60000001.0,
    ]
    df = make_df(
        spark, [(i % 3, value) for i, value in enumerate(values)], "key int, x double"
    )
    partial_sums_df = df.groupBy("key").agg(F.expr(partial_sum_sql("x")).alias("part"))
    merged_sum = partial_sums_df.selectExpr(
        finalize_sum_sql(merge_partial_sums_sql("part"))
    ).first()[0]
    assert merged_sum == df.agg(exact_sum("x")).first()[0] == 0.170040025


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss"]
    good = {
        "03/04/2026": datetime(2026, 3, 4),
        "14/03/2026": datetime(2026, 3, 14),
        "20240229": datetime(2024, 2, 29),
        "2026-03-08 02:30:59": datetime(2026, 3, 8, 2, 30, 59),
    }
    bad = [
        "3/4/2026",
        "20250229",
        "2026-03-08",
        "2026-03-08 24:00:00",
        "20260101\n",
        "",
        None,
    ]
    parsed = evaluate_sql(spark, parse_time_sql("x", formats), [*good, *bad])
    assert parsed == [*good.values(), *[None] * len(bad)]
    with pytest.raises(ValueError, match="not a format"):
        parse_time_sql("x", ["dd MMM yyyy"])


def test_formats_doubles_in_plain_notation_rounded_to_four_decimals(spark):
    expected_by_value = {
        30.0: "30.0",
        0.0001: "0.0001",
        1 / 32: "0.0312",
        0.00035: "0.0004",
        12500000.0: "12500000.0",
        -0.00001: "0.0",
        -1.25: "-1.25",
        1e40: "1" + "0" * 40 + ".0",
    }
    sql = format_value_sql(round_four_places_sql("x"), "double")
    assert evaluate_sql(spark, sql, expected_by_value, "double") == list(
        expected_by_value.values()
    )


def test_feature_id_matches_known_hash(spark):
    schema = (
        "entity_id string, entity_type string, feature_name string, as_of_date string"
    )
    df = make_df(spark, [("A1", "member", "age", "2026-06-09")], schema)
    assert df.select(feature_id()).first()[0] == "77a40d45bfa4a0a68ba6f9058ea4e805"


# Both secrets are dummy test values.
@pytest.mark.parametrize("secret", ["short", "longer than one block " * 5])
def test_tokens_match_hmac_and_query_plans_do_not_leak_key(spark, capsys, secret):
    ids_df = make_df(spark, [("mé",), ("",), (None,)], "id string")
    tokens_df = ids_df.select(HmacTokenizer(spark, secret).token("member", F.col("id")))
    expected = [
        hmac.new(
            secret.encode(), f"member:{member_id}".encode(), hashlib.sha256
        ).hexdigest()
        for member_id in ("mé", "")
    ]
    assert [row[0] for row in tokens_df.collect()] == [*expected, None]
    tokens_df.explain(extended=True)
    plans = capsys.readouterr().out
    assert secret not in plans
    assert "36363636" not in plans


@hypothesis_settings
@given(st.lists(st.lists(st.text(alphabet='ab ,"\\é😀'), min_size=2), min_size=20))
def test_csv_fields_round_trip_from_python_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_sql(spark, split_csv_line_sql("x"), buffer.getvalue().splitlines())
        == records
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'say ""a, b"" ' * 50_000
    assert evaluate_sql(spark, split_csv_line_sql("x"), [f'1,"{long_field}"']) == [
        ["1", long_field.replace('""', '"')]
    ]


def test_null_markers_require_exact_match(spark):
    fields = ["NA", '"NA"', "", '""', "#N/A N/A", "na", " NA", '"""NA"""', "none"]
    field_sql = null_if_missing_sql(f"({split_csv_line_sql('x')})[0]")
    assert evaluate_sql(spark, field_sql, fields) == [None] * 5 + [
        "na",
        " NA",
        '"NA"',
        "none",
    ]


def test_quoting_escapes_special_characters(spark):
    text = "it's a `b`.c \\n"
    row = (
        spark.range(1)
        .selectExpr(f"{text_sql(text)} AS {quote_identifier(text)}")
        .first()
    )
    assert row.asDict() == {text: text}


def test_exact_sum_handles_scaled_total_exceeding_64_bits(spark):
    amounts_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -0.0101D, 999999999.99D) AS amount"
    )
    assert (
        amounts_df.selectExpr(exact_sum_sql("amount")).first()[0]
        == 1_999_999_999_969_900.0
    )


def test_exact_sum_preserves_18_decimal_places(spark):
    assert spark.range(2).selectExpr(exact_sum_sql("2e-18D")).first()[0] == 4e-18
