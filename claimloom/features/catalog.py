"""Feature catalog: the single source of truth for wide tables, stored rows and lineage.

Features aggregate all input claims, including duplicates, denials and claims after the as-of date.
That date only determines ages and the cost trend periods; use `point_in_time` to apply a cutoff.
"""

from claimloom.features.definitions import (
    Mode,
    QuantileThreshold,
    DistinctCount,
    Entity,
    Feature,
    Measure,
    PercentileRank,
    Aggregate,
)
from claimloom.functions import clinical
from claimloom.rules import DEFAULT_RULES, Rules

_VOLUME_MEASURES = {
    "claim_count": Aggregate("sum", "1"),
    "total_allowed": Aggregate("exact_sum", "allowed_amount"),
}
_MEAN_COST = "{total_allowed} / {claim_count}"


def _count_claims_where(condition: str) -> Aggregate:
    return Aggregate("sum", f"if({condition}, 1, 0)")


def _build_min_distinct_check(
    column: str, min_count: int
) -> tuple[dict[str, Measure], str]:
    """Return the measures and SQL predicate that check for at least `min_count` distinct values."""
    if min_count != 2:
        return {column: DistinctCount(column)}, f"{{{column}}} >= {min_count}"
    # Checking min < max detects two distinct values without shuffling them. Compare 64-bit hashes,
    # since min/max on a string column would force a sort-based aggregation over all claims.
    hash_sql = f"nvl2({column}, xxhash64({column}), NULL)"
    measures = {
        f"{func}_{column}": Aggregate(func, hash_sql) for func in ("min", "max")
    }
    return measures, f"{{min_{column}}} < {{max_{column}}}"


def build_member_entity(rules: Rules = DEFAULT_RULES) -> Entity:
    """Build the member entity with its risk, cost and utilization features."""
    measures = {
        **_VOLUME_MEASURES,
        "birth_date": Aggregate("min", "member_birth_date"),
        "risk_total": Aggregate("exact_sum", "risk_score"),
        "chronic_claims": _count_claims_where(clinical.is_chronic_sql(rules)),
        "specialist_claims": _count_claims_where(clinical.is_specialist_sql(rules)),
        "er_claims": _count_claims_where(clinical.is_emergency_sql(rules)),
        "supply_days": Aggregate("sum", "days_supply"),
        "dispensed_days": Aggregate(
            "sum", f"if({clinical.IS_DISPENSING_SQL}, days_supply, 0)"
        ),
        "top_readmission": Aggregate("max", "readmission_30d"),
        "recent": Aggregate(
            "exact_sum", "allowed_amount", clinical.is_recent_sql("{as_of}", rules)
        ),
        "prior": Aggregate(
            "exact_sum", "allowed_amount", clinical.is_prior_sql("{as_of}", rules)
        ),
        "member_low": QuantileThreshold(
            "{total_allowed}", rules.low_tier_quantile, "below"
        ),
        "member_medium": QuantileThreshold(
            "{total_allowed}", rules.medium_tier_quantile, "below"
        ),
    }
    features = (
        Feature(
            "age",
            "int",
            clinical.age_sql("{birth_date}", "{as_of}"),
            "Years since the earliest birth date on the member's claims.",
        ),
        Feature(
            "risk_score", "double", "{risk_total} / {claim_count}", "Mean risk score."
        ),
        Feature(
            "chronic_condition_count",
            "bigint",
            "{chronic_claims}",
            "Claims with a chronic diagnosis; a condition counts once for each claim.",
        ),
        Feature(
            "days_supply_avg",
            "double",
            "{supply_days} / {claim_count}",
            "Days of medicine per claim, claims without any included.",
        ),
        Feature(
            "readmission_flag", "int", "{top_readmission}", "Greatest readmission flag."
        ),
        Feature("er_visit_count", "bigint", "{er_claims}", "Emergency room claims."),
        Feature(
            "specialist_usage",
            "double",
            "{specialist_claims} / {claim_count}",
            "Share of claims billed by specialists.",
        ),
        Feature(
            "cost_trend_12m",
            "double",
            "coalesce(try_divide({recent} - {prior}, {prior}), 0)",
            "Growth of cost from the prior to the recent period; 0 if either has no claims.",
        ),
        Feature(
            "medication_adherence",
            "double",
            f"least({{dispensed_days}} / {rules.adherence_days}, 1)",
            "Dispensed days of medicine as a share of a year, at most 1.",
        ),
        Feature(
            "utilization_tier",
            "string",
            "CASE WHEN {total_allowed} <= {member_low} THEN 'low' "
            "WHEN {total_allowed} <= {member_medium} THEN 'medium' ELSE 'high' END",
            "Where the member's total cost lies among all members.",
        ),
    )
    return Entity("member", "member_id", measures, features)


def build_provider_entity(rules: Rules = DEFAULT_RULES) -> Entity:
    """Build the billing provider entity with its quality, cost and referral features."""
    referrer_measures, is_diverse = _build_min_distinct_check(
        "referring_provider_id", rules.diverse_referrers
    )
    measures = {
        **_VOLUME_MEASURES,
        "quality_total": Aggregate("exact_sum", "quality_score_cms"),
        "readmissions": Aggregate("sum", "readmission_30d"),
        "adverse_events": Aggregate("sum", "adverse_event_flag"),
        "denials": Aggregate("sum", "denial_flag"),
        "main_specialty": Mode("provider_specialty"),
        "members": DistinctCount("member_id"),
        **referrer_measures,
        "cost_rank": PercentileRank(_MEAN_COST),
    }
    features = (
        Feature(
            "specialty",
            "string",
            "{main_specialty}",
            "The specialty billed most often.",
        ),
        Feature(
            "member_attribution_count", "bigint", "{members}", "Different members seen."
        ),
        Feature(
            "quality_score_cms",
            "double",
            "{quality_total} / {claim_count}",
            "Mean rating.",
        ),
        Feature(
            "readmission_rate",
            "double",
            "{readmissions} / {claim_count}",
            "Mean readmission flag.",
        ),
        Feature(
            "adverse_event_rate",
            "double",
            "{adverse_events} / {claim_count}",
            "Mean adverse event flag.",
        ),
        Feature(
            "claims_denial_rate",
            "double",
            "{denials} / {claim_count}",
            "Mean denial flag.",
        ),
        Feature(
            "cost_efficiency_percentile",
            "double",
            "1 - {cost_rank}",
            "Share of all providers with a higher mean cost; tied providers count half.",
        ),
        Feature(
            "referral_pattern",
            "string",
            f"if({is_diverse}, 'diverse', 'concentrated')",
            "Whether several providers refer to this one, itself included.",
        ),
    )
    return Entity("provider", "provider_id", measures, features)


def service_line(rules: Rules = DEFAULT_RULES) -> Entity:
    """Build the service line entity with its frequency, cost and appropriateness features."""
    measures = {
        **_VOLUME_MEASURES,
        "main_label": Mode("clinical_appropriateness"),
        "service_outlier": QuantileThreshold(
            _MEAN_COST, rules.outlier_quantile, "above"
        ),
    }
    features = (
        Feature(
            "category",
            "string",
            clinical.service_category_sql(rules).replace("{", "{{").replace("}", "}}"),
            "Kind of service, by the start of its code.",
        ),
        Feature(
            "frequency_annual",
            "bigint",
            "{claim_count}",
            "Claims over all dates given.",
        ),
        Feature("avg_cost", "double", _MEAN_COST, "Mean allowed amount."),
        Feature(
            "outlier_flag",
            "int",
            f"int({_MEAN_COST} >= {{service_outlier}})",
            "1 if the mean cost is among the highest of all services.",
        ),
        Feature(
            "clinical_appropriateness",
            "string",
            "{main_label}",
            "The label given most often.",
        ),
    )
    return Entity("service_line", "service_code", measures, features)


def build_entities(rules: Rules = DEFAULT_RULES) -> dict[str, Entity]:
    """Return all entity definitions, keyed by entity type."""
    entities = (
        build_member_entity(rules),
        build_provider_entity(rules),
        service_line(rules),
    )
    return {entity.entity_type: entity for entity in entities}
