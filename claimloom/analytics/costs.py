"""Cost analytics by service, month and utilization tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import (
    build_feature_columns,
    compute_measures,
    aggregate_by_entity,
)
from claimloom.functions.clinical import service_category_sql
from claimloom.operators.joins import lookup_join
from claimloom.operators.quantiles import group_quantiles
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.workspace import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def monthly_cost_by_category(
    claims: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate volume, members, cost and denials by category and month, with an `all` rollup."""
    categorized = claims.withColumns(
        {
            "category": F.expr(service_category_sql(rules)),
            "month": F.trunc("service_date", "month"),
        }
    )
    grouped = categorized.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    )
    service_month = F.expr("coalesce(date_format(month, 'yyyy-MM'), 'all')").alias(
        "service_month"
    )
    totals = grouped.agg(
        service_month,
        F.count("*").alias("claim_count"),
        F.sum("allowed_amount").alias("total_allowed"),
        F.sum("paid_amount").alias("total_paid"),
        F.avg("denial_flag").alias("denial_rate"),
    )
    # Count distinct members separately to keep the totals out of that much larger shuffle.
    member_counts = grouped.agg(
        service_month, F.count_distinct("member_id").alias("members")
    )
    join_keys = ["category", "service_month"]
    return totals.join(member_counts, join_keys).select(
        *join_keys,
        "claim_count",
        "members",
        "total_allowed",
        "total_paid",
        "denial_rate",
    )


def lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claims by service month and months to receipt, with cumulative completion."""
    month_window = Window.partitionBy("month")
    lag = "12 * (year(received_at) - year(service_date)) + month(received_at) - month(service_date)"
    lag_totals = claims.groupBy(
        F.trunc("service_date", "month").alias("month"), F.expr(lag).alias("lag_months")
    ).agg(
        F.count("*").alias("claim_count"),
        F.sum("allowed_amount").alias("total_allowed"),
    )
    cumulative_count = F.sum("claim_count").over(month_window.orderBy("lag_months"))
    return lag_totals.select(
        F.date_format("month", "yyyy-MM").alias("service_month"),
        "lag_months",
        "claim_count",
        "total_allowed",
        (cumulative_count / F.sum("claim_count").over(month_window)).alias(
            "completion"
        ),
    )


def claims_above_quantile(claims: DataFrame, point: float = 0.9) -> DataFrame:
    """Return claims whose allowed amount exceeds the exact `point` quantile for their service."""
    claim_amounts = claims.select(
        "claim_id", "provider_id", "service_code", "allowed_amount"
    )
    thresholds = group_quantiles(claims, ["service_code"], "allowed_amount", point)
    return (
        lookup_join(claim_amounts, thresholds, ["service_code"], "inner")
        .filter("allowed_amount > below")
        .select(*claim_amounts.columns, F.col("quantile").alias("threshold"))
    )


def estimate_price_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile allowed amount for each service."""
    percentiles = F.percentile_approx(
        "allowed_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        claims.groupBy("service_code")
        .agg(F.count("*").alias("claim_count"), percentiles.alias("p"))
        .selectExpr(
            "service_code", "claim_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def profile_tiers(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize member count, cost, risk and ER use for each utilization tier."""
    entity = catalog.build_member_entity(rules).only(
        ["utilization_tier", "risk_score", "er_visit_count"]
    )
    measures = compute_measures(claims, entity)
    total_cost = F.sum("total_allowed")
    return (
        measures.groupBy(*build_feature_columns(entity.only(["utilization_tier"])))
        .agg(
            F.count("*").alias("members"),
            total_cost.alias("total_allowed"),
            total_cost.alias("cost_share"),
            F.expr("avg(risk_total / claim_count)").alias("mean_risk_score"),
            F.expr("count_if(er_claims > 0)").alias("er_members"),
        )
        .withColumn(
            "cost_share", F.try_divide("cost_share", measures.agg(total_cost).scalar())
        )
    )


def estimate_utilization_tiers(
    claims: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign member tiers using approximate quantiles, which take one pass instead of several."""
    entity = catalog.build_member_entity(rules).only(["utilization_tier"])
    totals = materialize(aggregate_by_entity(claims, entity))
    probabilities = [rules.low_tier_quantile, rules.medium_tier_quantile]
    thresholds = totals.approxQuantile(
        "total_allowed", probabilities, 1 / QUANTILE_ACCURACY
    )
    low, medium = thresholds or (0.0, 0.0)
    return totals.withColumns(
        {"member_low": F.lit(low), "member_medium": F.lit(medium)}
    ).select(
        "member_id",
        "total_allowed",
        *build_feature_columns(entity),
        F.col("member_low").alias("low_cut"),
        F.col("member_medium").alias("medium_cut"),
    )
