"""Tests for validation rules, their precedence, and the inputs they accept."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimloom.errors import ValidationError
from claimloom.quality.validation import (
    validate_batches,
    require_valid_claims,
    require_valid_features,
    split_valid,
)
from claimloom.schema import CLAIM_COLUMNS
from claimloom.store.monitoring import audit_runs
from tests.builders import (
    FEATURES_SCHEMA,
    claim,
    make_claims_df,
    make_df,
    make_submission,
    submissions,
)
from tests.comparison import assert_rows_equal


def get_validation_failure(validate, df):
    with pytest.raises(ValidationError) as exc_info:
        validate(df)
    return exc_info.value.check, *exc_info.value.columns


# The invalid values in this file are synthetic test data.
@pytest.mark.parametrize(
    ("flaws", "failure"),
    [
        ({"provider_id": None}, ("null_id", "provider_id")),
        ({"service_date": "2025-02-30"}, ("invalid_date", "service_date")),
        ({"member_birth_date": None}, ("invalid_date", "member_birth_date")),
        ({"risk_score": "NaN"}, ("non_numeric", "risk_score")),
        ({"days_supply": "1.5"}, ("non_numeric", "days_supply")),
        ({"allowed_amount": "-0.01"}, ("negative_amount", "allowed_amount")),
        ({"allowed_amount": "-1", "claim_id": None}, ("null_id", "claim_id")),
        ({"allowed_amount": "-1", "risk_score": "abc"}, ("non_numeric", "risk_score")),
    ],
)
def test_first_failed_rule_rejects_all_claims(spark, flaws, failure):
    df = submissions(spark, make_submission(), make_submission(**flaws))
    assert get_validation_failure(require_valid_claims, df) == failure


def test_missing_columns_take_precedence_over_empty_input(spark):
    renamed_df = (
        make_claims_df(spark)
        .drop("claim_id")
        .withColumnRenamed("risk_score", "RISK_SCORE")
    )
    failure = get_validation_failure(require_valid_claims, renamed_df)
    assert failure == ("missing_columns", "claim_id", "risk_score")
    assert get_validation_failure(require_valid_claims, make_claims_df(spark)) == (
        "no_rows",
    )


@pytest.mark.parametrize("number", [float("nan"), float("-inf"), None])
def test_typed_numbers_must_be_finite(spark, number):
    df = make_claims_df(spark, claim(paid_amount=number))
    assert get_validation_failure(require_valid_claims, df) == (
        "non_numeric",
        "paid_amount",
    )


def test_accepts_edge_case_values_and_extra_columns(spark):
    edge_case = claim(
        claim_id="", member_id="NA", paid_amount=-5.0, denial_flag=2, allowed_amount=0.0
    )
    df = make_claims_df(spark, edge_case, edge_case).select(
        F.lit(1).alias("a.b c"), *reversed(CLAIM_COLUMNS)
    )
    assert_rows_equal(require_valid_claims(df), df)


def test_casts_columns_to_schema_types(spark):
    expected_df = make_claims_df(
        spark, claim(claim_id="7", denial_flag=1, days_supply=30)
    )
    input_df = expected_df.withColumns(
        {
            "claim_id": F.lit(7),
            "service_date": F.col("service_date").cast("timestamp_ntz"),
            "allowed_amount": F.lit(Decimal("100.00")),
            "days_supply": F.lit(30.0),
            "denial_flag": F.lit(True),
            "readmission_30d": F.lit(0).cast("bigint"),
        }
    )
    assert_rows_equal(require_valid_claims(input_df), expected_df)


def test_batch_reports_first_failed_rule_across_rows(spark):
    df = submissions(
        spark,
        make_submission(batch_id=1),
        make_submission(batch_id=2, allowed_amount="-1"),
        make_submission(batch_id=2, member_birth_date="unknown"),
        make_submission(batch_id=3, denial_flag="Y"),
    )
    assert_rows_equal(
        validate_batches(df),
        [
            (1, 1, True, None, None),
            (2, 2, False, "invalid_date", None),
            (3, 1, False, "non_numeric", "denial_flag"),
        ],
    )


def test_invalid_rows_keep_raw_values_and_list_all_bad_columns(spark):
    invalid_row = make_submission(
        2, risk_score="high", allowed_amount="-1", claim_id=None
    )
    valid_df, invalid_df = split_valid(
        submissions(spark, make_submission(1, days_supply=" 30.0"), invalid_row)
    )
    assert_rows_equal(valid_df.select("submission_id", "days_supply"), [(1, 30)])
    assert_rows_equal(
        invalid_df.select("submission_id", "risk_score", "bad_columns"),
        [(2, "high", "allowed_amount,claim_id,risk_score")],
    )


def test_feature_validation_rejects_missing_columns_empty_input_and_null_ids(spark):
    valid_df = make_df(
        spark, [("id", "m1", "member", "age", None, "2026-06-09")], FEATURES_SCHEMA
    )
    require_valid_features(valid_df)
    null_id_df = valid_df.withColumn("entity_id", F.lit(None))
    assert get_validation_failure(require_valid_features, null_id_df) == ("null_id",)
    for validate in (require_valid_features, audit_runs):
        assert get_validation_failure(validate, valid_df.drop("as_of_date")) == (
            "missing_columns",
            "as_of_date",
        )
        assert get_validation_failure(validate, valid_df.limit(0)) == ("no_rows",)
