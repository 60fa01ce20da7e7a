"""Entry points for lookups, reports and audits of the archived runs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.features import catalog
from claimloom.rules import DEFAULT_RULES
from claimloom.schema import FEATURE_KEY
from claimloom.sources.tables import load_table
from claimloom.store import history, lookups, monitoring, reports, sql
from claimloom.store.runs import select_latest_run


def top_risk_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by risk score in the latest run."""
    return reports.highest_risk_members(
        select_latest_run(_load_features(spark, data_dir))
    )


def quality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's providers and their specialties, by descending quality score."""
    return reports.providers_by_quality(
        select_latest_run(_load_features(spark, data_dir))
    )


def quality_leaders_per_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three providers by quality score per specialty in the latest run."""
    return reports.best_providers_per_specialty(
        select_latest_run(_load_features(spark, data_dir))
    )


def service_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service codes flagged as high-cost outliers in the latest run."""
    return reports.outlier_services(select_latest_run(_load_features(spark, data_dir)))


def features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first fifteen rows of the latest run."""
    return reports.first_rows(select_latest_run(_load_features(spark, data_dir)))


def lineage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary lineage rows."""
    return reports.sample_lineage(_load_lineage(spark, data_dir))


def lookup_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's features for every entity ever requested."""
    run = select_latest_run(_load_features(spark, data_dir))
    return lookups.get_features_for_entities(run, _load_requests(spark, data_dir))


def lookup_feature(
    spark: SparkSession, data_dir: str, name: str = "cost_trend_12m"
) -> DataFrame:
    """Return one feature's values for all entities and runs."""
    return lookups.get_feature_values(_load_features(spark, data_dir), name)


def lookup_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, calculation and update time of each requested value in the latest run."""
    run = select_latest_run(_load_features(spark, data_dir))
    return lookups.trace_lineage(
        run, _load_lineage(spark, data_dir), _load_requests(spark, data_dir)
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored value as of each request's date."""
    results = lookups.get_point_in_time_values(
        _load_features(spark, data_dir), _load_requests(spark, data_dir)
    )
    return results.drop(*FEATURE_KEY)


def claims_with_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the stored member features as of its service date."""
    claims = load_table(spark, data_dir, "claims").select(
        "member_id", "service_date", "claim_id"
    )
    features = _load_features(spark, data_dir)
    return lookups.with_point_in_time_features(
        claims, features, catalog.build_member_entity(), "service_date"
    )


def pivot_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored member features to one typed row per run and member."""
    return lookups.to_wide(
        _load_features(spark, data_dir), catalog.build_member_entity()
    )


def store_sql_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-utilization, chronically ill members with low medication adherence using SQL."""
    tables = _load_features(spark, data_dir), _load_lineage(spark, data_dir)
    return sql.query_store(sql.ADHERENCE_COHORT_SQL, *tables, {"adherence_below": 0.8})


def member_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member risk and utilization from claims using SQL."""
    parameters = {"emergency_place": DEFAULT_RULES.emergency_place}
    claims = load_table(spark, data_dir, "claims")
    return sql.run_sql(sql.MEMBER_SUMMARY_SQL, {"claims": claims}, parameters)


def provider_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member attribution and quality per provider from claims using SQL."""
    return sql.run_sql(
        sql.PROVIDER_SUMMARY_SQL, {"claims": load_table(spark, data_dir, "claims")}
    )


def service_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize service frequency and cost from claims using SQL."""
    return sql.run_sql(
        sql.SERVICE_SUMMARY_SQL, {"claims": load_table(spark, data_dir, "claims")}
    )


def feature_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of each feature, with validity dates."""
    return history.value_versions(_load_features(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed between the last two runs."""
    return history.latest_changes(_load_features(spark, data_dir))


def utilization_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by utilization tier transition between consecutive runs."""
    return history.tier_transitions(_load_features(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feature and run."""
    return monitoring.coverage(_load_features(spark, data_dir))


def validate_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, mismatched feature IDs and incomplete entities per run."""
    return monitoring.audit_runs(_load_features(spark, data_dir))


def lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature IDs with missing, duplicate or orphaned lineage rows."""
    return monitoring.reconcile_lineage(
        _load_features(spark, data_dir), _load_lineage(spark, data_dir)
    )


def feature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, answered share and value age for each requested feature."""
    return monitoring.summarize_demand(
        _load_features(spark, data_dir), _load_requests(spark, data_dir)
    )


def feature_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per feature and run."""
    return monitoring.profile_values(_load_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each numeric feature between consecutive runs."""
    return monitoring.drift(_load_features(spark, data_dir))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_features")


def _load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_lineage")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feature_requests")
