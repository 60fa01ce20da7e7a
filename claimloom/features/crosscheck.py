"""DuckDB SQL reference implementations of `queries`, used by the tests to verify results."""

from claimloom.functions.crosscheck import (
    SERVICE_CATEGORY_EXPR,
    IS_CHRONIC,
    IS_SPECIALIST,
    decimal_sum,
    round_four_places,
)


def members_per_date_sql(dated_claims: str) -> str:
    """Return SQL for member features per `as_of_date`, given a claims relation with that column."""
    is_recent = "service_date >= as_of_date - INTERVAL 6 MONTH"
    is_prior = f"NOT ({is_recent}) AND service_date >= as_of_date - INTERVAL 12 MONTH"
    return f"""
    SELECT as_of_date, member_id, age, {round_four_places("risk")} AS risk_score, chronic_condition_count,
        {round_four_places("supply")} AS days_supply_avg, readmission_flag, er_visit_count,
        {round_four_places("specialist")} AS specialist_usage,
        {round_four_places("coalesce((recent - earlier) / nullif(earlier, 0), 0)")} AS cost_trend_12m,
        {round_four_places("least(dispensed / 365, 1)")} AS medication_adherence,
        CASE WHEN cost <= quantile_cont(cost, 0.33) OVER snapshot THEN 'low'
            WHEN cost <= quantile_cont(cost, 0.66) OVER snapshot THEN 'medium'
            ELSE 'high' END AS utilization_tier
    FROM (
        SELECT as_of_date, member_id,
            max(trunc((as_of_date - member_birth_date) / 365.25))::INTEGER AS age,
            {decimal_sum("risk_score")} / count(*) AS risk,
            count(*) FILTER ({IS_CHRONIC}) AS chronic_condition_count,
            sum(days_supply)::DOUBLE / count(*) AS supply,
            max(readmission_30d) AS readmission_flag,
            count(*) FILTER (place_of_service = 'ER') AS er_visit_count,
            count(*) FILTER ({IS_SPECIALIST}) / count(*) AS specialist,
            {decimal_sum(f"CASE WHEN {is_recent} THEN allowed_amount END")} AS recent,
            {decimal_sum(f"CASE WHEN {is_prior} THEN allowed_amount END")} AS earlier,
            sum(greatest(days_supply, 0))::DOUBLE AS dispensed,
            {decimal_sum("allowed_amount")} AS cost
        FROM {dated_claims} GROUP BY as_of_date, member_id
    ) WINDOW snapshot AS (PARTITION BY as_of_date)"""


def _members_sql(claims: str, as_of: str) -> str:
    dated_claims = f"(SELECT *, DATE '{as_of}' AS as_of_date FROM {claims})"
    return f"SELECT * EXCLUDE (as_of_date) FROM ({members_per_date_sql(dated_claims)})"


def _providers_sql(claims: str) -> str:
    avg_cost = f"{decimal_sum('allowed_amount')} / count(*)"
    avg_rank = f"rank() OVER (ORDER BY {avg_cost}) + (count(*) OVER (PARTITION BY {avg_cost}) - 1) / 2"
    return f"""
    SELECT provider_id, mode(provider_specialty ORDER BY provider_specialty) AS specialty,
        count(DISTINCT member_id) AS member_attribution_count,
        {round_four_places(decimal_sum("quality_score_cms") + " / count(*)")} AS quality_score_cms,
        {round_four_places("sum(readmission_30d)::DOUBLE / count(*)")} AS readmission_rate,
        {round_four_places("sum(adverse_event_flag)::DOUBLE / count(*)")} AS adverse_event_rate,
        {round_four_places("sum(denial_flag)::DOUBLE / count(*)")} AS claims_denial_rate,
        {round_four_places(f"1 - ({avg_rank}) / count(*) OVER ()")} AS cost_efficiency_percentile,
        if(count(DISTINCT referring_provider_id) > 1, 'diverse', 'concentrated') AS referral_pattern
    FROM {claims} GROUP BY provider_id"""


def _services_sql(claims: str) -> str:
    avg_cost = f"{decimal_sum('allowed_amount')} / count(*)"
    return f"""
    SELECT service_code, {SERVICE_CATEGORY_EXPR} AS category, count(*) AS frequency_annual,
        {round_four_places(avg_cost)} AS avg_cost,
        ({avg_cost} >= quantile_cont({avg_cost}, 0.9) OVER ())::INTEGER AS outlier_flag,
        mode(clinical_appropriateness ORDER BY clinical_appropriateness) AS clinical_appropriateness
    FROM {claims} GROUP BY service_code"""


def long_features_sql(claims: str = "claims", as_of: str = "2026-06-09") -> str:
    """Return SQL for all features in long format."""
    wide_tables = (
        ("member", "member_id", _members_sql(claims, as_of)),
        ("provider", "provider_id", _providers_sql(claims)),
        ("service_line", "service_code", _services_sql(claims)),
    )
    union_sql = " UNION ALL ".join(
        f"""SELECT {key} AS entity_id, '{entity_type}' AS entity_type, feature_name, feature_value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM ({wide_sql}))
        UNPIVOT INCLUDE NULLS (feature_value FOR feature_name IN (COLUMNS(* EXCLUDE ({key}))))"""
        for entity_type, key, wide_sql in wide_tables
    )
    return f"""
    SELECT sha256(concat_ws('|', entity_id, entity_type, feature_name, '{as_of}'))[:32]
        AS feature_id, entity_id, entity_type, feature_name,
        if(feature_value = '-0.0', '0.0', feature_value) AS feature_value, '{as_of}' AS as_of_date
    FROM ({union_sql})"""


MEMBER_FEATURES_SQL = _members_sql("claims", "2026-06-09")
PROVIDER_FEATURES_SQL = _providers_sql("claims")
SERVICE_LINE_FEATURES_SQL = _services_sql("claims")

BUILD_SELECTED_FEATURES_SQL = f"""
SELECT * FROM ({long_features_sql()})
WHERE feature_name IN ('er_visit_count', 'referral_pattern', 'frequency_annual')"""

COST_THRESHOLDS_SQL = f"""
WITH members AS (SELECT {decimal_sum("allowed_amount")} AS cost FROM claims GROUP BY member_id),
services AS (SELECT avg(allowed_amount) AS cost FROM claims GROUP BY service_code)
SELECT 'member_low' AS threshold_name, count(*) AS entities, quantile_cont(cost, 0.33) AS threshold
FROM members
UNION ALL SELECT 'member_medium', count(*), quantile_cont(cost, 0.66) FROM members
UNION ALL SELECT 'service_outlier', count(*), quantile_cont(cost, 0.9) FROM services"""

CLAIM_INDICATORS_SQL = f"""
SELECT claim_id, member_id, service_date,
    trunc((DATE '2026-06-09' - member_birth_date) / 365.25)::INTEGER AS age,
    coalesce({IS_CHRONIC}, false) AS is_chronic,
    coalesce({IS_SPECIALIST}, false) AS is_specialist,
    coalesce(place_of_service = 'ER', false) AS is_er,
    days_supply > 0 AS is_dispensing,
    CASE WHEN service_date >= DATE '2025-12-09' THEN 'recent'
        WHEN service_date >= DATE '2025-06-09' THEN 'prior' ELSE 'older' END AS cost_period,
    {SERVICE_CATEGORY_EXPR} AS category
FROM claims"""

CLAIMS_WITH_FEATURES_SQL = f"""
SELECT claim_id, member_id, provider_id, service_code, allowed_amount,
    members.risk_score AS member_risk_score, utilization_tier, claims_denial_rate, avg_cost,
    outlier_flag
FROM claims
JOIN ({MEMBER_FEATURES_SQL}) members USING (member_id)
JOIN ({PROVIDER_FEATURES_SQL}) providers USING (provider_id)
JOIN ({SERVICE_LINE_FEATURES_SQL}) services USING (service_code)"""

POINT_IN_TIME_MEMBER_FEATURES_SQL = """
SELECT request_id, entity_id AS member_id, count(claim_id) AS claim_count,
    count(*) FILTER (place_of_service = 'ER') AS er_visit_count,
    coalesce(sum(allowed_amount), 0) AS total_allowed, avg(risk_score) AS risk_score,
    max(readmission_30d) AS readmission_flag
FROM (SELECT DISTINCT * FROM feature_requests WHERE entity_type = 'member')
LEFT JOIN claims ON claims.member_id = entity_id AND received_at < requested_at
GROUP BY request_id, entity_id"""
