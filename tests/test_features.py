"""Hand-calculated edge cases and property-based tests for feature computation."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import compute_long_features, compute_wide_features
from claimloom.features.lineage import calculation_sql, build_lineage
from claimloom.features.point_in_time import (
    compute_point_in_time_features,
    compute_member_snapshots,
    month_ends,
)
from claimloom.quality.metrics import measure_quality
from claimloom.quality.validation import require_valid_claims
from claimloom.rules import Rules
from claimloom.schema import REQUESTS_SCHEMA
from claimloom.sources.claims import read_claims
from claimloom.sources.tables import load_table
from claimloom.store.lookups import to_wide
from claimloom.workspace import materialize
from tests.builders import claim, make_claims_df, make_df
from tests.comparison import assert_rows_equal

# The recent period starts on 2025-02-28 and the prior period on 2024-08-31.
EDGE_CASE_DATE = date(2025, 8, 31)
# Synthetic claims; each record spans two source lines.
EDGE_CASE_CLAIMS_CSV = """\
claim_id,member_id,provider_id,service_code,service_date,member_birth_date,allowed_amount,\
days_supply,risk_score,diagnosis_code,place_of_service,provider_specialty,referring_provider_id,\
clinical_appropriateness,denial_flag,readmission_30d,paid_amount,procedure_code,claim_status,\
adverse_event_flag,quality_score_cms
k1,A,V1,99001,2024-08-31,2000-08-31,100,200,1,\
E11.2,ER,Radiology,V2,review,0,1,0,X,PAID,0,4
k2,A,V1,99001,2025-02-28,2000-08-31,150,200,2,\
E11.2,er,Cardiology,V2,appropriate,1,0,0,X,PAID,0,4
k3,A,V2,90001,2025-10-01,2000-08-31,50,-10,3,\
e11.2,OFFICE,Lab,V2,review,0,0,0,X,PAID,0,4
k4,A,V3,00100,2024-08-30,2000-08-31,20000000,0,4,\
,,Neurology,,review,0,0,0,X,PAID,0,4
k5,B,V2,80001,2025-06-01,1980-01-01,200,73,0.03125,\
I109,ER,Lab,V1,appropriate,1,0,0,X,PAID,0,4
k6,C,V4,70001,2025-02-27,1990-01-01,40,0,0.0001,\
Z00,OFFICE,,V1,appropriate,0,0,0,X,PAID,0,4
k7,D,V4,J0001,2024-12-01,1970-01-01,0,0,1,\
Z00,OFFICE,Lab,,appropriate,0,0,0,X,PAID,0,4
k8,D,V4,J0001,2025-05-01,1960-01-01,80,0,1,\
Z00,OFFICE,Lab,NA,,0,0,0,X,PAID,0,4
k9,E,V4,j0001,2024-12-01,2026-01-01,60,0,1,\
Z00,OFFICE,Lab,V1,review,0,0,0,X,PAID,0,4
k9,E,V4,j0001,2025-05-01,2026-01-01,0,0,1,\
Z00,OFFICE,Lab,V1,review,0,0,0,X,PAID,0,4
"""
# Expected serialized feature values, in catalog declaration order.
EDGE_CASE_EXPECTED_VALUES = {
    "member": {
        "A": "24 2.5 2 97.5 1 1 0.75 1.0 1.0 high",
        "B": "45 0.0312 1 73.0 0 1 0.0 0.0 0.2 high",
        "C": "35 0.0001 0 0.0 0 0 0.0 0.0 0.0 low",
        "D": "65 1.0 0 0.0 0 0 0.0 0.0 0.0 medium",
        "E": "0 1.0 0 0.0 0 0 0.0 -1.0 0.0 low",
    },
    "provider": {
        "V1": "Cardiology 1 4.0 0.5 0.0 0.5 0.375 concentrated",
        "V2": "Lab 2 4.0 0.0 0.0 0.5 0.375 diverse",
        "V3": "Neurology 1 4.0 0.0 0.0 0.0 0.0 concentrated",
        "V4": "Lab 3 4.0 0.0 0.0 0.0 0.75 concentrated",
    },
    "service_line": {
        "00100": "procedure 1 20000000.0 1 review",
        "70001": "radiology 1 40.0 0 appropriate",
        "80001": "laboratory 1 200.0 0 appropriate",
        "90001": "therapy 1 50.0 0 review",
        "99001": "evaluation_management 2 125.0 0 appropriate",
        "J0001": "pharmacy 2 40.0 0 appropriate",
        "j0001": "procedure 2 30.0 0 review",
    },
}


@pytest.fixture(scope="module")
def edge_claims(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "claims.csv"
    path.write_text(EDGE_CASE_CLAIMS_CSV)
    return require_valid_claims(read_claims(spark, path))


@pytest.fixture(scope="module")
def edge_features(edge_claims):
    return materialize(compute_long_features(edge_claims, EDGE_CASE_DATE))


def collect_feature_values(features_df):
    return dict(features_df.select("feature_name", "feature_value").collect())


def test_edge_case_feature_values(edge_features):
    expected = [
        (entity_type, entity_id, feature.name, value, "2025-08-31")
        for entity_type, entity in catalog.build_entities().items()
        for entity_id, values in EDGE_CASE_EXPECTED_VALUES[entity_type].items()
        for feature, value in zip(entity.features, values.split(), strict=True)
    ]
    assert len(expected) == 5 * 10 + 4 * 8 + 7 * 5
    columns = [
        "entity_type",
        "entity_id",
        "feature_name",
        "feature_value",
        "as_of_date",
    ]
    assert_rows_equal(edge_features.select(columns), expected)


def test_edge_case_quality_metrics(edge_claims):
    assert [
        row.value for row in measure_quality(edge_claims).collect()
    ] == pytest.approx([10, 9, 5, 4, 7, 1, 7, 0.2, 0.1])


def test_single_claim_with_null_categorical_columns(spark):
    row = claim(provider_specialty=None, clinical_appropriateness=None)
    values = collect_feature_values(compute_long_features(make_claims_df(spark, row)))
    assert len(values) == 23
    assert values["utilization_tier"] == "low"
    assert values["cost_efficiency_percentile"] == "0.0"
    assert values["outlier_flag"] == "1"
    assert values["specialty"] is None
    assert values["clinical_appropriateness"] is None


claims_strategy = st.lists(
    st.builds(
        claim,
        member_id=st.sampled_from("abcdefg"),
        provider_id=st.sampled_from("abc"),
        service_code=st.sampled_from("abcd"),
        allowed_amount=st.integers(0, 4).map(float),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(claims_strategy)
def test_feature_invariants_hold_for_generated_claims(spark, rows):
    feature_rows = compute_long_features(make_claims_df(spark, *rows)).collect()
    feature_counts = {"member_id": 10, "provider_id": 8, "service_code": 5}
    expected_count = sum(
        count * len({row[key] for row in rows}) for key, count in feature_counts.items()
    )
    assert (
        len(feature_rows)
        == len({row.feature_id for row in feature_rows})
        == expected_count
    )
    assert any(
        row.feature_value == "1"
        for row in feature_rows
        if row.feature_name == "outlier_flag"
    )

    def get_member_cost(tier_row):
        return sum(
            row["allowed_amount"]
            for row in rows
            if row["member_id"] == tier_row.entity_id
        )

    tier_rows = sorted(
        (row for row in feature_rows if row.feature_name == "utilization_tier"),
        key=get_member_cost,
    )
    tier_ranks = [
        ["low", "medium", "high"].index(row.feature_value) for row in tier_rows
    ]
    assert tier_ranks == sorted(tier_ranks)


def test_features_are_independent_of_row_order_and_partitioning(spark, sample_dir):
    claims_df = load_table(spark, sample_dir, "claims")
    shuffled_df = claims_df.repartition(7).sortWithinPartitions(F.hash("claim_id"))
    assert_rows_equal(
        compute_long_features(shuffled_df), compute_long_features(claims_df)
    )


@pytest.mark.parametrize(
    "entity", catalog.build_entities().values(), ids=catalog.build_entities()
)
def test_each_feature_is_reproducible_in_isolation_and_from_lineage_sql(
    spark, edge_claims, edge_features, entity
):
    edge_claims.createOrReplaceTempView("raw_claims")
    wide_rows = to_wide(edge_features, entity).collect()
    for name, sql in calculation_sql(entity, EDGE_CASE_DATE).items():
        expected = [(row[entity.key], row[name]) for row in wide_rows]
        assert_rows_equal(
            compute_wide_features(edge_claims, entity.only([name]), EDGE_CASE_DATE),
            expected,
        )
        assert_rows_equal(spark.sql(sql), expected)


def test_lineage_has_one_row_per_feature_row(edge_features):
    lineage_df = build_lineage(
        edge_features, EDGE_CASE_DATE, run_time=datetime(2026, 1, 2, tzinfo=UTC)
    )
    assert_rows_equal(
        lineage_df.select("feature_id"), edge_features.select("feature_id").distinct()
    )
    assert_rows_equal(
        lineage_df.groupBy("data_source", "last_updated").agg(
            F.count_distinct("calculation_sql")
        ),
        [("raw_claims", "2026-01-02T00:00:00.000000+00:00", 23)],
    )


@pytest.mark.parametrize(
    "selection", [{"member": ["avg_cost"]}, {"patient": ["age"]}, {}]
)
def test_rejects_invalid_feature_selection(spark, selection):
    with pytest.raises(ValueError, match="unknown|no feature"):
        compute_long_features(make_claims_df(spark, claim()), selection=selection)


def test_rules_can_be_overridden(spark, tmp_path):
    overrides = {
        "chronic_prefixes": ["Z"],
        "specialist_specialties": ["Women's {health}"],
        "category_prefixes": [["990", "{visit}"]],
        "adherence_days": 60,
        "diverse_referrers": 1,
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))
    row = claim(
        provider_specialty="Women's {health}",
        days_supply=30,
        referring_provider_id="p2",
    )
    rules = Rules.from_json_file(tmp_path / "rules.json")
    values = collect_feature_values(
        compute_long_features(make_claims_df(spark, row), rules=rules)
    )
    assert values["chronic_condition_count"] == "1"
    assert values["specialist_usage"] == "1.0"
    assert values["category"] == "{visit}"
    assert values["medication_adherence"] == "0.5"
    assert values["referral_pattern"] == "diverse"


def test_point_in_time_features_use_claims_received_strictly_before_request(spark):
    noon = datetime(2026, 1, 20, 12)
    just_after_noon = datetime(2026, 1, 20, 12, 0, 0, 1)
    requests = [
        (1, "member", "m1", "age", noon),
        (2, "member", "m1", None, just_after_noon),
    ]
    claims_df = make_claims_df(spark, claim(received_at=noon, place_of_service="ER"))
    assert_rows_equal(
        compute_point_in_time_features(
            make_df(spark, requests * 2, REQUESTS_SCHEMA), claims_df
        ),
        [(1, "m1", 0, 0, 0.0, None, None), (2, "m1", 1, 1, 100.0, 1.0, 0)],
    )


@pytest.mark.parametrize(("members", "months"), [(1000, 12), (4000, 12), (1000, 24)])
def test_snapshot_partition_size_stays_bounded_as_members_and_dates_grow(
    spark, monkeypatch, members, months
):
    monkeypatch.setattr("claimloom.features.point_in_time.SUMMARIES_PER_TASK", 1200)
    dates = month_ends(date(2026, 1, 1), date(2027, 12, 1))[:months]
    claims_df = make_claims_df(
        spark, *(claim(member_id=f"m{i}") for i in range(members))
    )
    partition_counts_df = (
        compute_member_snapshots(claims_df, dates)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == members * months
    assert max(partition_sizes) <= 2 * 1200


def test_month_ends():
    expected = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    assert month_ends(date(2023, 12, 5), date(2024, 2, 1)) == expected
