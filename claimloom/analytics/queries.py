"""Entry points that run each analysis against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import costs, members, providers, referrals
from claimloom.sources.tables import Table, load_table
from claimloom.workspace import scratch_folder


def utilization_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member count, cost share, risk and ER use for each utilization tier."""
    return costs.profile_tiers(load_table(spark, data_dir, "claims"))


def approx_utilization_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member a utilization tier using approximate quantiles."""
    return costs.estimate_utilization_tiers(load_table(spark, data_dir, "claims"))


def service_category_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, members, cost and denials by service category and month."""
    return costs.monthly_cost_by_category(load_table(spark, data_dir, "claims"))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim lag triangle by service month and months to receipt."""
    return costs.lag_triangle(load_table(spark, data_dir, "claims"))


def high_cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose allowed amount exceeds the 90th percentile for their service."""
    return costs.claims_above_quantile(load_table(spark, data_dir, "claims"))


def approx_service_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile allowed amount for each service."""
    return costs.estimate_price_quantiles(load_table(spark, data_dir, "claims"))


def provider_peer_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by cost efficiency within their specialty."""
    return providers.efficiency_among_peers(load_table(spark, data_dir, "claims"))


def provider_service_mix_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's cost and readmissions with those expected for its service mix."""
    return providers.adjust_for_service_mix(load_table(spark, data_dir, "claims"))


def approx_provider_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarterly member sketches per provider and return their distinct count estimates."""
    sketches = providers.sketch_members_by_quarter(
        load_table(spark, data_dir, "claims")
    )
    stored_sketches = Table(spark, scratch_folder(spark, "sketches")).replace(sketches)
    return providers.estimate_distinct_members(stored_sketches)


def member_primary_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider with the most visit days for each member."""
    return members.primary_providers(load_table(spark, data_dir, "claims"))


def medication_days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's medication days covered over the trailing year."""
    return members.compute_days_covered(load_table(spark, data_dir, "claims"))


def derived_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmissions derived from inpatient claims alongside the reported flag."""
    return members.readmissions(load_table(spark, data_dir, "claims"))


def referral_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's referrer count, top referrer share and referral concentration."""
    return referrals.referrer_dependence(load_table(spark, data_dir, "claims"))


def referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the provider referral graph."""
    return referrals.networks(load_table(spark, data_dir, "claims"))


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of providers who mostly refer to each other."""
    return referrals.communities(load_table(spark, data_dir, "claims"))


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank in the referral graph."""
    return referrals.influence(load_table(spark, data_dir, "claims"))
