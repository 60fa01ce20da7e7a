"""Tests that compare reports with hand-computed expected values."""

from datetime import date, datetime

from claimloom.analytics.costs import profile_tiers
from claimloom.analytics.members import compute_days_covered
from claimloom.quality.profiles import misspelt_ids, repeated_services
from claimloom.schema import FEATURE_KEY, REQUESTS_SCHEMA
from claimloom.store.history import value_versions
from claimloom.store.monitoring import summarize_demand, drift
from tests.builders import FEATURES_SCHEMA, claim, make_claims_df, make_df
from tests.comparison import assert_rows_equal


def make_age_feature_store(spark, ages_by_run):
    """Build an age-only features DataFrame, using each value's index in its run as the member ID."""
    rows = [
        (f"{run_date}/{member_id}", str(member_id), "member", "age", value, run_date)
        for run_date, values in ages_by_run.items()
        for member_id, value in enumerate(values)
    ]
    return make_df(spark, rows, FEATURES_SCHEMA)


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    ages_by_run = {
        "2026-01-01": ["1", "2", "2.0", "4", "nan"],
        "2026-02-01": ["2", "3", "5", "5", "6"],
    }
    # The empirical CDFs of the two runs are 3/4 and 1/5 at age 2. At age 4 they are 1 and 0.4,
    # which gives the maximum difference of 0.6.
    expected = [("member", "age", "2026-02-01", "2026-01-01", 4, 5, 0.6)]
    assert_rows_equal(drift(make_age_feature_store(spark, ages_by_run)), expected)


def test_new_version_starts_when_string_value_changes(spark):
    ages_by_month = {1: "1", 2: "1", 3: None, 4: None, 6: "1", 7: "1.0"}
    features_df = make_age_feature_store(
        spark, {f"2026-0{month}-01": [value] for month, value in ages_by_month.items()}
    )
    assert_rows_equal(
        value_versions(features_df).drop(*FEATURE_KEY),
        [
            (1, "1", date(2026, 1, 1), date(2026, 3, 1)),
            (2, None, date(2026, 3, 1), date(2026, 6, 1)),
            (3, "1", date(2026, 6, 1), date(2026, 7, 1)),
            (4, "1.0", date(2026, 7, 1), None),
        ],
    )


def test_demand_deduplicates_retries_and_counts_nulls_as_misses(spark):
    request_specs = [
        (1, "0", 9),
        (2, "0", 10),
        (2, "0", 10),
        (3, "0", 15),
        (4, "1", 20),
    ]
    requests = [
        (request_id, "member", member_id, "age", datetime(2026, 1, day))
        for request_id, member_id, day in request_specs
    ]
    features_df = make_age_feature_store(spark, {"2026-01-10": ["40", None]})
    actual = summarize_demand(features_df, make_df(spark, requests, REQUESTS_SCHEMA))
    assert_rows_equal(actual, [("member", "age", 4, 0.5, 2.5, 5)])


def test_days_covered_does_not_double_count_overlapping_fills(spark):
    # The one-year window starts 10 June. Fills cover 10-14 June, 1 July-19 August and its last day.
    fills = {date(2025, 6, 5): 10, date(2025, 7, 1): 30, date(2025, 7, 21): 30}
    fills |= {date(2026, 6, 9): 90, date(2026, 1, 1): -30}
    rows = [
        claim(service_date=fill_date, days_supply=days)
        for fill_date, days in fills.items()
    ]
    actual = compute_days_covered(
        make_claims_df(spark, *rows, claim(member_id="none")), date(2026, 6, 9)
    )
    assert_rows_equal(actual, [("m1", 56, 56 / 365, 293), ("none", 0, 0.0, 365)])


def test_duplicate_service_excess_excludes_highest_cost_claim(spark):
    claim_amounts = [("a", 10.0), ("a", 30.0), ("b", 20.0), ("c", 5.5)]
    rows = [
        claim(claim_id=claim_id, allowed_amount=amount)
        for claim_id, amount in claim_amounts
    ]
    actual = repeated_services(
        make_claims_df(spark, *rows, claim(claim_id="d", provider_id="p2"))
    )
    assert_rows_equal(actual, [("m1", "p1", "99001", date(2026, 1, 15), 3, 25.5)])


def test_most_frequent_id_spelling_is_canonical(spark):
    rows = [
        claim(member_id=spelling)
        for spelling in ("m1", "m1", "m1", "M1", "M1", " m1", "m 1")
    ]
    expected = [("member", "M1", "m1", 2), ("member", " m1", "m1", 1)]
    assert_rows_equal(misspelt_ids(make_claims_df(spark, *rows)), expected)


def test_tier_profile_is_not_rounded(spark):
    row = claim(risk_score=1.123456789012, allowed_amount=60000001.00004)
    tier = profile_tiers(make_claims_df(spark, row)).first()
    assert (tier.mean_risk_score, tier.total_allowed) == (
        1.123456789012,
        60000001.00004,
    )
