"""DuckDB reference SQL that the tests use to verify the results of `queries`."""

from claimloom.functions.crosscheck import IS_CHRONIC, LATEST_RUN
from claimloom.plans.crosscheck import MERGE_CLAIM_ADJUSTMENTS_SQL
from claimloom.quality.crosscheck import IS_INVALID, TYPED_CLAIM, with_null_count_sql

STREAM_INGEST_CLAIMS_SQL = f"""
SELECT submission_id, {TYPED_CLAIM} FROM (FROM submitted_claims WHERE NOT {IS_INVALID})"""

STREAM_DAILY_QUALITY_METRICS_SQL = f"""
SELECT received_at::DATE AS received_day, count(*) AS row_count,
    sum(null_cells)::BIGINT AS null_cell_count, count(*) FILTER ({IS_INVALID}) AS invalid_rows
FROM {with_null_count_sql("submitted_claims")} GROUP BY ALL"""

STREAM_DISTINCT_CLAIMS_SQL = "SELECT DISTINCT * FROM claims"

STREAM_MEMBER_FEATURES_SQL = f"""
SELECT member_id, count(*) AS claim_count, avg(risk_score) AS risk_score,
    count(*) FILTER ({IS_CHRONIC}) AS chronic_condition_count,
    count(*) FILTER (place_of_service = 'ER') AS er_visit_count,
    max(readmission_30d) AS readmission_flag,
    least(sum(greatest(days_supply, 0)) / 365, 1) AS medication_adherence,
    sum(allowed_amount) AS total_allowed
FROM claims GROUP BY member_id"""

STREAM_PROVIDER_MONTHLY_RATES_SQL = """
SELECT provider_id, strftime(service_date, '%Y-%m') AS service_month, count(*) AS claim_count,
    avg(denial_flag) AS claims_denial_rate, avg(readmission_30d) AS readmission_rate,
    avg(adverse_event_flag) AS adverse_event_rate
FROM claims GROUP BY ALL"""

STREAM_FREQUENT_ER_ALERTS_SQL = """
SELECT member_id, service_date AS alert_date,
    count(*) OVER (
        PARTITION BY member_id ORDER BY service_date RANGE INTERVAL 29 DAY PRECEDING
    )::INTEGER AS er_days
FROM (SELECT DISTINCT member_id, service_date FROM claims WHERE place_of_service = 'ER')
QUALIFY er_days >= 3"""

STREAM_SERVE_REQUESTS_SQL = f"""
SELECT DISTINCT request_id,
    CASE WHEN entity_type || entity_id || feature_name IS NULL THEN 'invalid'
        WHEN feature_id IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
    feature_id, feature_value
FROM feature_requests LEFT JOIN {LATEST_RUN} USING (entity_type, entity_id, feature_name)"""

STREAM_APPLY_ADJUSTMENTS_SQL = f"""
SELECT service_code, count(*) AS frequency_annual, mean(allowed_amount) AS avg_cost
FROM ({MERGE_CLAIM_ADJUSTMENTS_SQL}) GROUP BY ALL"""
