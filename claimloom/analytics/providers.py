"""Provider comparisons adjusted for specialty or service mix, and approximate member counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import aggregate_by_entity
from claimloom.operators.joins import lookup_join
from claimloom.operators.running import with_average_rank
from claimloom.quality.metrics import distinct_sketch_sql
from claimloom.workspace import materialize


def efficiency_among_peers(claims: DataFrame) -> DataFrame:
    """Rank providers by cost efficiency within their specialty. Null specialties form one group."""
    entity = catalog.build_provider_entity().only(
        ["specialty", "cost_efficiency_percentile"]
    )
    avg_costs = aggregate_by_entity(claims, entity).selectExpr(
        "provider_id",
        "main_specialty AS specialty",
        "total_allowed / claim_count AS avg_allowed",
    )
    return with_average_rank(
        materialize(avg_costs), "avg_allowed", ["specialty"]
    ).selectExpr(
        "provider_id",
        "specialty",
        "ranked AS peers",
        "avg_allowed",
        "1 - average_rank / ranked AS peer_efficiency",
    )


def adjust_for_service_mix(claims: DataFrame) -> DataFrame:
    """Compare each provider's cost and readmissions with those expected from per-service means."""
    provider_service_totals = materialize(
        claims.groupBy("provider_id", "service_code").agg(
            F.count("*").alias("claims"),
            F.sum("allowed_amount").alias("cost"),
            F.sum("readmission_30d").alias("readmissions"),
        )
    )
    service_means = provider_service_totals.groupBy("service_code").agg(
        (F.sum("cost") / F.sum("claims")).alias("mean_cost"),
        (F.sum("readmissions") / F.sum("claims")).alias("mean_readmissions"),
    )
    return (
        lookup_join(provider_service_totals, service_means, ["service_code"])
        .groupBy("provider_id")
        .agg(
            F.sum("cost").alias("observed_cost"),
            F.expr("sum(claims * mean_cost)").alias("expected_cost"),
            F.try_divide(F.sum("cost"), F.expr("sum(claims * mean_cost)")).alias(
                "cost_ratio"
            ),
            F.sum("readmissions").alias("observed_readmissions"),
            F.expr("sum(claims * mean_readmissions)").alias("expected_readmissions"),
        )
    )


def sketch_members_by_quarter(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a mergeable HLL sketch of members per provider and quarter."""
    return (
        claims.groupBy(
            "provider_id", F.trunc("service_date", "quarter").alias("service_quarter")
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.expr(distinct_sketch_sql("member_id")).alias("members_sketch"),
        )
        .withColumn("service_quarter", F.date_format("service_quarter", "yyyy-'Q'Q"))
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per provider and quarter from sketches, with an `all` rollup."""
    all_quarters = sketches.groupBy("provider_id").agg(
        F.lit("all").alias("service_quarter"),
        F.sum("claim_count").alias("claim_count"),
        F.hll_union_agg("members_sketch").alias("members_sketch"),
    )
    return (
        sketches.unionByName(all_quarters)
        .withColumn("members_estimate", F.hll_sketch_estimate("members_sketch"))
        .drop("members_sketch")
    )
