"""Tests that query plans avoid unnecessary scans and shuffles."""

import pytest

from claimloom.analytics.members import compute_days_covered
from claimloom.features import catalog
from claimloom.features.compute import compute_long_features, aggregate_by_entity
from claimloom.plans.build import build_store
from claimloom.quality.validation import count_violations
from claimloom.sources.tables import Table, load_table
from claimloom.store import queries
from claimloom.store.lookups import get_entity_features
from claimloom.store.storage import FeatureStore
from tests.plan_shapes import assert_scalable, get_scanned_columns, get_physical_plan


@pytest.fixture
def claims(spark, sample_dir):
    return load_table(spark, sample_dir, "claims")


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
        "SELECT percentile(id, 0.5) FROM range(9)",
        "SELECT * FROM range(9) a, range(9) b",
    ],
)
def test_unscalable_plans_are_detected(spark, sql):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(sql))


def test_aggregations_use_one_scan_and_one_shuffle(claims):
    members_df = aggregate_by_entity(claims, catalog.build_member_entity())
    for df in (members_df, count_violations(claims), compute_days_covered(claims)):
        assert len(get_scanned_columns(df)) == 1
        assert get_physical_plan(df).count("Exchange") == 1


def test_feature_selection_prunes_columns(claims):
    features_df = compute_long_features(
        claims, selection={"member": ["er_visit_count"]}
    )
    assert get_scanned_columns(features_df) == [{"member_id", "place_of_service"}]


def test_report_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(queries.top_risk_members(spark, sample_dir), "formatted")
    assert "EqualTo(feature_name,risk_score)" in plan
    assert "EqualTo(as_of_date," in plan
    assert "TakeOrderedAndProject" in plan


def test_entity_lookup_uses_partition_pruning_and_pushdown(spark, claims, tmp_path):
    version = FeatureStore(spark, tmp_path).draft()
    version.write_features(compute_long_features(claims, selection={"member": ["age"]}))
    plan = get_physical_plan(
        get_entity_features(version.features, "member", "m1"), "formatted"
    )
    assert "= member)" in plan.partition("PartitionFilters:")[2].splitlines()[0]
    assert "EqualTo(entity_id,m1)" in plan


def test_default_provider_aggregation_avoids_expand(claims):
    providers_df = aggregate_by_entity(claims, catalog.build_provider_entity())
    assert "Expand" not in get_physical_plan(providers_df)
    assert len(get_scanned_columns(providers_df)) == 2


def test_cohort_query_scans_lineage_once_without_shuffling_it(spark, sample_dir):
    plan = get_physical_plan(queries.store_sql_cohort(spark, sample_dir))
    assert plan.count("stored_lineage") == 1
    assert "hashpartitioning(feature_id" not in plan


def test_lineage_lookup_does_not_rescan_lineage_table(spark, sample_dir):
    assert "stored_lineage" not in get_physical_plan(
        queries.lookup_lineage(spark, sample_dir)
    )


def test_build_scans_claims_six_times(spark, claims, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Table, "read", lambda _: claims.mapInArrow(count_rows, claims.schema)
    )
    build_store(spark, tmp_path / "claims", tmp_path / "store", tmp_path / "outputs")
    assert rows_read.value == 6 * claims.count()
