"""Point-in-time member features, computed without leakage from later claims."""

import calendar
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.definitions import Aggregate
from claimloom.functions import clinical
from claimloom.functions.quoting import date_literal_sql
from claimloom.operators.joins import lookup_join
from claimloom.operators.running import with_running_aggregates
from claimloom.rules import DEFAULT_RULES, Rules

# A task uses about 1 KB of memory for each (member, date) pair that it aggregates.
SUMMARIES_PER_TASK = 250_000


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from the month of `start` through the month of `end`."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in (divmod(index, 12) for index in month_indices)
    ]


def filter_claims_as_of(claims: DataFrame, as_of: date) -> DataFrame:
    """Keep claims serviced and received on or before `as_of`, for point-in-time correct features.

    Claims with a null `received_at` are filtered on the service date only.
    """
    is_received = (
        f"received_at IS NULL OR date(received_at) <= {date_literal_sql(as_of)}"
    )
    return claims.filter(
        f"service_date <= {date_literal_sql(as_of)} AND ({is_received})"
    )


def compute_member_snapshots(
    claims: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute member measures for each `as_of_date` from the claims serviced and received by then.

    Members are counted eagerly to size the partitions. One more scan covers all dates: claims that
    share a first snapshot date and the same trend periods are pre-aggregated, and only those
    partial aggregates are exploded across the snapshot dates that include them.
    """
    aggregates = catalog.build_member_entity(rules).measures_of(Aggregate)
    date_literals = [date_literal_sql(as_of) for as_of in sorted(set(dates))]
    known_date = "greatest(service_date, date(received_at))"
    first_date_cases = " ".join(
        f"WHEN known <= {as_of} THEN {i}"
        for i, as_of in enumerate(date_literals, start=1)
    )
    period_starts = [
        f"add_months({as_of}, {-periods * rules.trend_months})"
        for as_of in date_literals
        for periods in (1, 2)
    ]
    # Flooring a service date to the latest period start keeps it in the same trend periods.
    candidate_starts = ", ".join(
        f"if(service_date >= {start}, {start}, NULL)" for start in period_starts
    )

    known_claims = filter_claims_as_of(claims, max(dates))
    partial_aggregates = (
        known_claims.withColumn("known", F.expr(known_date))
        .groupBy(
            "member_id",
            F.expr(f"CASE {first_date_cases} END").alias("first_date"),
            F.expr(f"greatest({candidate_starts})").alias("service_date"),
        )
        .agg(
            *(
                F.expr(agg.partial(agg.value)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    as_of_col = F.expr(
        f"explode(slice(array({', '.join(date_literals)}), first_date, {len(date_literals)}))"
    )
    merged_cols = [
        F.expr(agg.merged(agg.in_period(name, "as_of_date"))).alias(name)
        for name, agg in aggregates.items()
    ]
    # Each member has few partial aggregates regardless of claim count. Repartition them before the
    # explode so that the final aggregation needs no shuffle.
    return (
        partial_aggregates.repartition(
            _estimate_partition_count(known_claims, len(date_literals)), "member_id"
        )
        .withColumn("as_of_date", as_of_col)
        .groupBy("as_of_date", "member_id")
        .agg(*merged_cols)
    )


def compute_point_in_time_features(
    requests: DataFrame, claims: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute utilization for each member request from the claims received before that request.

    Requests and claims are unioned into one timeline per member and evaluated with running
    aggregates, so the cost scales with the sum of their row counts rather than the product.
    """
    member_requests = (
        requests.filter("entity_type = 'member'")
        .selectExpr("request_id", "entity_id AS member_id", "requested_at AS moment")
        .distinct()
    )
    claim_events = (
        lookup_join(
            claims,
            member_requests.select("member_id").distinct(),
            ["member_id"],
            "semi",
        )
        .groupBy("member_id", F.col("received_at").alias("moment"))
        .agg(
            F.count("*").alias("claims"),
            F.count_if(F.expr(clinical.is_emergency_sql(rules))).alias("er_claims"),
            F.sum("allowed_amount").alias("allowed"),
            F.sum("risk_score").alias("risk"),
            F.max("readmission_30d").alias("readmission"),
        )
    )
    timeline = member_requests.unionByName(
        claim_events, allowMissingColumns=True
    ).withColumn("is_claim", F.col("request_id").isNull())
    return (
        with_running_aggregates(
            timeline,
            ["member_id"],
            ["moment", "is_claim", "request_id"],
            sums=["claims", "er_claims", "allowed", "risk"],
            maxima=["readmission"],
        )
        .filter("NOT is_claim")
        .selectExpr(
            "request_id",
            "member_id",
            "coalesce(running_claims, 0) AS claim_count",
            "coalesce(running_er_claims, 0) AS er_visit_count",
            "coalesce(running_allowed, 0) AS total_allowed",
            "running_risk / running_claims AS risk_score",
            "running_readmission AS readmission_flag",
        )
    )


def _estimate_partition_count(claims: DataFrame, date_count: int) -> int:
    """Enough tasks for each to hold about `SUMMARIES_PER_TASK` summaries at most.

    Spark would size them by the bytes shuffled, which do not show the repetition for every date.
    """
    member_count = claims.agg(F.approx_count_distinct("member_id")).first()[0]
    required_partitions = math.ceil(member_count * date_count / SUMMARIES_PER_TASK)
    return max(claims.sparkSession.sparkContext.defaultParallelism, required_partitions)
