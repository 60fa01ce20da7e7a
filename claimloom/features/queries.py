"""Feature queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.features import catalog
from claimloom.features.compute import compute_long_features, compute_wide_features
from claimloom.features.explain import (
    cost_cut_points,
    enrich_claims,
    add_claim_indicators,
)
from claimloom.features.point_in_time import compute_point_in_time_features
from claimloom.sources.tables import load_table

SAMPLE_SELECTION = {
    "member": ["er_visit_count"],
    "provider": ["referral_pattern"],
    "service_line": ["frequency_annual"],
}


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten risk, cost and utilization features for each member."""
    return compute_wide_features(
        load_table(spark, data_dir, "claims"), catalog.build_member_entity()
    )


def provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight quality, cost and referral features for each provider."""
    return compute_wide_features(
        load_table(spark, data_dir, "claims"), catalog.build_provider_entity()
    )


def service_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five frequency, cost and appropriateness features for each service code."""
    return compute_wide_features(
        load_table(spark, data_dir, "claims"), catalog.service_line()
    )


def build_selected_features(
    spark: SparkSession, data_dir: str, selection: dict[str, list[str]] | None = None
) -> DataFrame:
    """Compute only the selected features, in the store's long format."""
    claims = load_table(spark, data_dir, "claims")
    return compute_long_features(
        claims, selection=SAMPLE_SELECTION if selection is None else selection
    )


def cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cost thresholds for member utilization tiers and service outliers."""
    return cost_cut_points(load_table(spark, data_dir, "claims"))


def claim_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with the indicators that it contributes to the features."""
    return add_claim_indicators(load_table(spark, data_dir, "claims"))


def claims_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with member, provider and service line features."""
    return enrich_claims(load_table(spark, data_dir, "claims"))


def point_in_time_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member utilization as of each request's timestamp."""
    requests = load_table(spark, data_dir, "feature_requests")
    return compute_point_in_time_features(
        requests, load_table(spark, data_dir, "claims")
    )
