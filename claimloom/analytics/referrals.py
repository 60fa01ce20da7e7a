"""Referral graph analytics: concentration, connected components, communities and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators import graph
from claimloom.operators.versions import most_frequent
from claimloom.workspace import materialize


def referrer_dependence(claims: DataFrame) -> DataFrame:
    """Compute each provider's referrer count, top referrer share and Herfindahl-Hirschman index."""
    referral_counts = _count_referrals(claims).withColumn(
        "referred",
        F.expr("CASE WHEN referring_provider_id IS NOT NULL THEN claims END"),
    )
    return referral_counts.groupBy("provider_id").agg(
        F.expr("coalesce(sum(referred), 0)").alias("referred_claims"),
        F.count("referred").alias("referrers"),
        most_frequent("referring_provider_id", "claims").alias("top_referrer"),
        F.expr("max(referred) / sum(referred)").alias("top_share"),
        F.expr("sum(pow(referred, 2)) / pow(sum(referred), 2)").alias("concentration"),
    )


def networks(claims: DataFrame) -> DataFrame:
    """Assign each provider to its connected component in the referral graph."""
    components = graph.connected_components(*build_referral_graph(claims))
    return components.toDF("provider_id", "network_id", "network_size")


def communities(claims: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each provider to a community of providers who mostly refer to each other."""
    assignments = graph.communities(*build_referral_graph(claims), resolution)
    return assignments.toDF("provider_id", "community_id", "community_size")


def influence(claims: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each provider's PageRank, weighted by referred claims. The scores sum to 1."""
    return graph.page_rank(*build_referral_graph(claims), damping).toDF(
        "provider_id", "influence"
    )


def build_referral_graph(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of the referral graph.

    Nodes are all billing and referring providers. Edges run from referrer to billing provider,
    are weighted by claim count, and exclude self-referrals.
    """
    referral_counts = materialize(_count_referrals(claims))
    nodes = (
        referral_counts.selectExpr(
            "explode(array(provider_id, referring_provider_id)) AS node"
        )
        .dropna()
        .distinct()
    )
    edges = referral_counts.filter("referring_provider_id != provider_id").selectExpr(
        "referring_provider_id AS source", "provider_id AS target", "claims AS weight"
    )
    return nodes, edges


def _count_referrals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("provider_id", "referring_provider_id").agg(
        F.count("*").alias("claims")
    )
