"""DuckDB SQL reference implementations of `queries`, used by the tests to verify results."""

from claimloom.features.crosscheck import MEMBER_FEATURES_SQL
from claimloom.functions.crosscheck import SERVICE_CATEGORY_EXPR, decimal_sum

UTILIZATION_TIER_PROFILE_SQL = f"""
SELECT utilization_tier, count(*) AS members, sum(cost) AS total_allowed,
    sum(cost) / nullif(sum(sum(cost)) OVER (), 0) AS cost_share, avg(risk) AS mean_risk_score,
    count(*) FILTER (er_visit_count > 0) AS er_members
FROM (
    SELECT member_id, sum(allowed_amount) AS cost, avg(risk_score) AS risk FROM claims GROUP BY ALL
) JOIN ({MEMBER_FEATURES_SQL}) USING (member_id) GROUP BY utilization_tier"""

SERVICE_CATEGORY_MONTHLY_COST_SQL = f"""
SELECT {SERVICE_CATEGORY_EXPR} AS category, service_month, count(*) AS claim_count,
    count(DISTINCT member_id) AS members, sum(allowed_amount) AS total_allowed,
    sum(paid_amount) AS total_paid, avg(denial_flag) AS denial_rate
FROM (SELECT *, unnest([strftime(service_date, '%Y-%m'), 'all']) AS service_month FROM claims)
GROUP BY ALL"""

CLAIM_LAG_TRIANGLE_SQL = """
SELECT service_month, lag_months, count(*) AS claim_count, sum(allowed_amount) AS total_allowed,
    max(share) AS completion
FROM (
    SELECT allowed_amount, strftime(service_date, '%Y-%m') AS service_month,
        datediff('month', service_date, received_at::DATE)::INTEGER AS lag_months,
        cume_dist() OVER (PARTITION BY service_month ORDER BY lag_months) AS share
    FROM claims
) GROUP BY ALL"""

HIGH_COST_CLAIMS_SQL = """
WITH prices AS (
    SELECT service_code, list_sort(list(allowed_amount))[9 * (count(*) - 1) // 10 + 1] AS below,
        quantile_cont(allowed_amount, 0.9) AS threshold
    FROM claims GROUP BY ALL
)
SELECT claim_id, provider_id, service_code, allowed_amount, threshold
FROM claims JOIN prices USING (service_code) WHERE allowed_amount > below"""

PROVIDER_PEER_EFFICIENCY_SQL = f"""
SELECT provider_id, specialty, count(*) OVER peer AS peers, avg_allowed,
    1 - (rank() OVER (peer ORDER BY avg_allowed) + count(*) OVER (peer ORDER BY avg_allowed))
        / 2 / peers AS peer_efficiency
FROM (
    SELECT provider_id, mode(provider_specialty ORDER BY provider_specialty) AS specialty,
        {decimal_sum("allowed_amount")} / count(*) AS avg_allowed
    FROM claims GROUP BY provider_id
) WINDOW peer AS (PARTITION BY specialty)"""

PROVIDER_SERVICE_MIX_ADJUSTMENT_SQL = """
SELECT provider_id, sum(allowed_amount) AS observed_cost, sum(usual_cost) AS expected_cost,
    observed_cost / nullif(expected_cost, 0) AS cost_ratio,
    sum(readmission_30d)::BIGINT AS observed_readmissions, sum(usual_flag) AS expected_readmissions
FROM (
    SELECT *, avg(allowed_amount) OVER code AS usual_cost,
        avg(readmission_30d) OVER code AS usual_flag
    FROM claims WINDOW code AS (PARTITION BY service_code)
) GROUP BY provider_id"""

MEMBER_PRIMARY_PROVIDER_SQL = """
SELECT member_id, provider_id, count(DISTINCT service_date) AS visit_days,
    max(service_date) AS last_visit, count(*) OVER person AS providers_seen
FROM claims GROUP BY member_id, provider_id WINDOW person AS (PARTITION BY member_id)
QUALIFY row_number() OVER (person ORDER BY visit_days DESC, last_visit DESC, provider_id) = 1"""

MEDICATION_DAYS_COVERED_SQL = """
WITH supplies AS (SELECT *, service_date - DATE '2025-06-10' AS start FROM claims),
marks AS (
    SELECT member_id, unnest(range(greatest(start, 0), least(start + days_supply, 365))) AS mark
    FROM supplies
    UNION SELECT member_id, unnest([-1, 365]) FROM claims
)
SELECT member_id, (count(*) - 2)::INTEGER AS covered_days, covered_days / 365 AS covered_share,
    max(step - 1)::INTEGER AS longest_gap
FROM (SELECT *, mark - lag(mark) OVER (PARTITION BY member_id ORDER BY mark) AS step FROM marks)
GROUP BY member_id"""

DERIVED_READMISSIONS_SQL = """
SELECT member_id, service_date,
    (service_date - lag(service_date) OVER (PARTITION BY member_id ORDER BY service_date))::INTEGER
        AS days_since_previous,
    coalesce(days_since_previous <= 30, false) AS derived_readmission,
    max(readmission_30d) > 0 AS reported_readmission
FROM claims WHERE place_of_service = 'INPATIENT' GROUP BY member_id, service_date"""

REFERRAL_CONCENTRATION_SQL = """
SELECT provider_id, count(referring_provider_id) AS referred_claims,
    count(DISTINCT referring_provider_id) AS referrers,
    mode(referring_provider_id ORDER BY referring_provider_id) AS top_referrer,
    max(alike) / nullif(referred_claims, 0) AS top_share,
    sum(alike) / nullif(referred_claims, 0) / referred_claims AS concentration
FROM (
    SELECT *,
        count(referring_provider_id) OVER (PARTITION BY provider_id, referring_provider_id) AS alike
    FROM claims
) GROUP BY provider_id"""

REFERRAL_NETWORKS_SQL = """
WITH RECURSIVE links AS (
    SELECT provider_id AS a, coalesce(referring_provider_id, provider_id) AS b FROM claims
    UNION SELECT coalesce(referring_provider_id, provider_id), provider_id FROM claims
), reached(origin, provider_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION SELECT origin, b FROM reached JOIN links ON a = provider_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT provider_id, min(origin) AS network_id FROM reached GROUP BY ALL)"""
