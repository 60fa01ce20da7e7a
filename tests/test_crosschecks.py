"""Cross-check every query that has a SQL equivalent against DuckDB."""

import pytest

from claimloom.analytics import crosscheck as analytics_sql
from claimloom.analytics import queries as analytics
from claimloom.errors import ValidationError
from claimloom.features import crosscheck as features_sql
from claimloom.features import queries as features
from claimloom.plans import crosscheck as plans_sql
from claimloom.plans import queries as plans
from claimloom.quality import crosscheck as quality_sql
from claimloom.quality import queries as quality
from claimloom.store import crosscheck as store_sql
from claimloom.store import queries as store
from claimloom.streaming import crosscheck as streaming_sql
from claimloom.streaming import queries as streaming
from tests.builders import settings
from tests.comparison import assert_matches_sql
from tests.plan_shapes import assert_scalable

SQL_BY_QUERY = {
    plans.ingest_claims_parquet: plans_sql.INGEST_CLAIMS_PARQUET_SQL,
    plans.quarantine_invalid_claims: plans_sql.QUARANTINE_INVALID_CLAIMS_SQL,
    plans.build_feature_store: plans_sql.BUILD_FEATURE_STORE_SQL,
    plans.schema_manifest: plans_sql.SCHEMA_MANIFEST_SQL,
    plans.replace_feature_store: plans_sql.REPLACE_FEATURE_STORE_SQL,
    plans.refresh_feature_store: plans_sql.REFRESH_FEATURE_STORE_SQL,
    plans.migrate_feature_store: plans_sql.MIGRATE_FEATURE_STORE_SQL,
    plans.merge_claim_adjustments: plans_sql.MERGE_CLAIM_ADJUSTMENTS_SQL,
    plans.latest_claim_versions: plans_sql.LATEST_CLAIM_VERSIONS_SQL,
    plans.backfill_member_snapshots: plans_sql.BACKFILL_MEMBER_SNAPSHOTS_SQL,
    plans.publish_online_features: plans_sql.PUBLISH_ONLINE_FEATURES_SQL,
    quality.check_required_columns: quality_sql.CHECK_REQUIRED_COLUMNS_SQL,
    quality.delivery_verdicts: quality_sql.DELIVERY_VERDICTS_SQL,
    quality.validate_claims: quality_sql.VALIDATE_CLAIMS_SQL,
    quality.validate_claim_batches: quality_sql.VALIDATE_CLAIM_BATCHES_SQL,
    quality.quality_metrics: quality_sql.QUALITY_METRICS_SQL,
    quality.claims_column_profile: quality_sql.CLAIMS_COLUMN_PROFILE_SQL,
    quality.claim_consistency_checks: quality_sql.CLAIM_CONSISTENCY_CHECKS_SQL,
    quality.duplicate_claim_ids: quality_sql.DUPLICATE_CLAIM_IDS_SQL,
    quality.double_billed_services: quality_sql.DOUBLE_BILLED_SERVICES_SQL,
    quality.id_spelling_variants: quality_sql.ID_SPELLING_VARIANTS_SQL,
    features.member_features: features_sql.MEMBER_FEATURES_SQL,
    features.provider_features: features_sql.PROVIDER_FEATURES_SQL,
    features.service_line_features: features_sql.SERVICE_LINE_FEATURES_SQL,
    features.build_selected_features: features_sql.BUILD_SELECTED_FEATURES_SQL,
    features.cost_thresholds: features_sql.COST_THRESHOLDS_SQL,
    features.claim_indicators: features_sql.CLAIM_INDICATORS_SQL,
    features.claims_with_features: features_sql.CLAIMS_WITH_FEATURES_SQL,
    features.point_in_time_member_features: features_sql.POINT_IN_TIME_MEMBER_FEATURES_SQL,
    store.top_risk_members: store_sql.TOP_RISK_MEMBERS_SQL,
    store.quality_leaders: store_sql.QUALITY_LEADERS_SQL,
    store.quality_leaders_per_specialty: store_sql.QUALITY_LEADERS_PER_SPECIALTY_SQL,
    store.service_outliers: store_sql.SERVICE_OUTLIERS_SQL,
    store.features_preview: store_sql.FEATURES_PREVIEW_SQL,
    store.lookup_entity_features: store_sql.LOOKUP_ENTITY_FEATURES_SQL,
    store.lookup_feature: store_sql.LOOKUP_FEATURE_SQL,
    store.lookup_lineage: store_sql.LOOKUP_LINEAGE_SQL,
    store.point_in_time_lookup: store_sql.POINT_IN_TIME_LOOKUP_SQL,
    store.pivot_member_features: store_sql.PIVOT_MEMBER_FEATURES_SQL,
    store.store_sql_cohort: store_sql.STORE_SQL_COHORT_SQL,
    store.member_summary_sql: store_sql.MEMBER_SUMMARY_SQL,
    store.provider_summary_sql: store_sql.PROVIDER_SUMMARY_SQL,
    store.service_summary_sql: store_sql.SERVICE_SUMMARY_SQL,
    store.feature_version_history: store_sql.FEATURE_VERSION_HISTORY_SQL,
    store.snapshot_diff: store_sql.SNAPSHOT_DIFF_SQL,
    store.utilization_tier_transitions: store_sql.UTILIZATION_TIER_TRANSITIONS_SQL,
    store.feature_coverage: store_sql.FEATURE_COVERAGE_SQL,
    store.validate_feature_store: store_sql.VALIDATE_FEATURE_STORE_SQL,
    store.lineage_reconciliation: store_sql.LINEAGE_RECONCILIATION_SQL,
    store.feature_value_profile: store_sql.FEATURE_VALUE_PROFILE_SQL,
    store.feature_drift: store_sql.FEATURE_DRIFT_SQL,
    store.feature_demand: store_sql.FEATURE_DEMAND_SQL,
    store.claims_with_stored_features: store_sql.CLAIMS_WITH_STORED_FEATURES_SQL,
    analytics.utilization_tier_profile: analytics_sql.UTILIZATION_TIER_PROFILE_SQL,
    analytics.service_category_monthly_cost: analytics_sql.SERVICE_CATEGORY_MONTHLY_COST_SQL,
    analytics.claim_lag_triangle: analytics_sql.CLAIM_LAG_TRIANGLE_SQL,
    analytics.high_cost_claims: analytics_sql.HIGH_COST_CLAIMS_SQL,
    analytics.provider_peer_efficiency: analytics_sql.PROVIDER_PEER_EFFICIENCY_SQL,
    analytics.provider_service_mix_adjustment: analytics_sql.PROVIDER_SERVICE_MIX_ADJUSTMENT_SQL,
    analytics.member_primary_provider: analytics_sql.MEMBER_PRIMARY_PROVIDER_SQL,
    analytics.medication_days_covered: analytics_sql.MEDICATION_DAYS_COVERED_SQL,
    analytics.derived_readmissions: analytics_sql.DERIVED_READMISSIONS_SQL,
    analytics.referral_concentration: analytics_sql.REFERRAL_CONCENTRATION_SQL,
    analytics.referral_networks: analytics_sql.REFERRAL_NETWORKS_SQL,
    streaming.stream_ingest_claims: streaming_sql.STREAM_INGEST_CLAIMS_SQL,
    streaming.stream_daily_quality_metrics: streaming_sql.STREAM_DAILY_QUALITY_METRICS_SQL,
    streaming.stream_distinct_claims: streaming_sql.STREAM_DISTINCT_CLAIMS_SQL,
    streaming.stream_member_features: streaming_sql.STREAM_MEMBER_FEATURES_SQL,
    streaming.stream_provider_monthly_rates: streaming_sql.STREAM_PROVIDER_MONTHLY_RATES_SQL,
    streaming.stream_frequent_er_alerts: streaming_sql.STREAM_FREQUENT_ER_ALERTS_SQL,
    streaming.stream_serve_requests: streaming_sql.STREAM_SERVE_REQUESTS_SQL,
    streaming.stream_apply_adjustments: streaming_sql.STREAM_APPLY_ADJUSTMENTS_SQL,
}
QUERIES_REQUIRING_ROWS = {
    plans.ingest_claims_parquet,
    plans.build_feature_store,
    plans.replace_feature_store,
    plans.refresh_feature_store,
    plans.migrate_feature_store,
    store.validate_feature_store,
}

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    list(SQL_BY_QUERY.items()),
    ids=[query.__name__ for query in SQL_BY_QUERY],
)


@parametrize_queries
def test_matches_duckdb_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_duckdb_on_edge_cases_in_non_utc_time_zone(spark, odd_dir, query, sql):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result_df = query(spark, odd_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, sql, odd_dir)


@parametrize_queries
def test_matches_duckdb_or_raises_on_empty_tables(spark, empty_dir, query, sql):
    if query in QUERIES_REQUIRING_ROWS:
        with pytest.raises(ValidationError, match="there are no"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
