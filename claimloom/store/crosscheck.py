"""DuckDB SQL equivalents of `queries`, used as reference implementations in tests."""

from claimloom.functions.crosscheck import LATEST_RUN, number, whole

_NUMBER = number("feature_value")
_KEY = "entity_type, entity_id, feature_name"
_RUN_PAIRS = """(
    SELECT as_of_date AS from_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS to_date
    FROM (SELECT DISTINCT as_of_date FROM stored_features) QUALIFY to_date IS NOT NULL)"""


def _latest_feature_sql(entity_type: str, feature_name: str) -> str:
    return f"""(SELECT *, {_NUMBER} AS x FROM {LATEST_RUN}
        WHERE feature_name = '{feature_name}' AND entity_type = '{entity_type}')"""


TOP_RISK_MEMBERS_SQL = f"""
SELECT entity_id AS member_id, x AS risk_score FROM {_latest_feature_sql("member", "risk_score")}
ORDER BY x DESC NULLS LAST, entity_id LIMIT 10"""

QUALITY_LEADERS_SQL = f"""
SELECT s.feature_value AS specialty, entity_id AS provider_id, q.x AS quality_score_cms
FROM {_latest_feature_sql("provider", "specialty")} s
JOIN {_latest_feature_sql("provider", "quality_score_cms")} q USING (entity_id)"""

QUALITY_LEADERS_PER_SPECIALTY_SQL = f"""
SELECT specialty,
    row_number() OVER (PARTITION BY specialty ORDER BY -quality_score_cms, provider_id)::INTEGER
        AS leader_rank,
    provider_id, quality_score_cms
FROM ({QUALITY_LEADERS_SQL}) WHERE specialty IS NOT NULL AND quality_score_cms IS NOT NULL
QUALIFY leader_rank <= 3"""

SERVICE_OUTLIERS_SQL = f"""
SELECT entity_id AS service_code FROM {_latest_feature_sql("service_line", "outlier_flag")}
WHERE feature_value = '1'"""

FEATURES_PREVIEW_SQL = (
    f"FROM {LATEST_RUN} ORDER BY entity_type, feature_name, entity_id LIMIT 15"
)

LOOKUP_ENTITY_FEATURES_SQL = f"""
FROM {LATEST_RUN} SEMI JOIN feature_requests USING (entity_type, entity_id)"""

LOOKUP_FEATURE_SQL = f"""
SELECT entity_type, entity_id, as_of_date, feature_value, {_NUMBER} AS numeric_value
FROM stored_features WHERE feature_name = 'cost_trend_12m'"""

LOOKUP_LINEAGE_SQL = f"""
SELECT feature_id, {_KEY}, feature_value, data_source, calculation_sql, last_updated
FROM (FROM {LATEST_RUN} SEMI JOIN feature_requests USING ({_KEY}))
LEFT JOIN (SELECT DISTINCT * FROM stored_lineage) USING (feature_id)"""

POINT_IN_TIME_LOOKUP_SQL = """
SELECT request_id, as_of_date, feature_value,
    (requested_at::DATE - as_of_date::DATE)::INTEGER AS age_days
FROM feature_requests r LEFT JOIN stored_features f
    ON r.entity_type = f.entity_type AND r.entity_id = f.entity_id
    AND r.feature_name = f.feature_name AND as_of_date::DATE <= requested_at::DATE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY as_of_date DESC) = 1"""


def _stored_value_sql(feature_name: str) -> str:
    return f"any_value(feature_value) FILTER (feature_name = '{feature_name}')"


PIVOT_MEMBER_FEATURES_SQL = f"""
SELECT as_of_date, entity_id AS member_id, {whole(_stored_value_sql("age"))} AS age,
    {number(_stored_value_sql("risk_score"))} AS risk_score,
    {whole(_stored_value_sql("chronic_condition_count"), "BIGINT")} AS chronic_condition_count,
    {number(_stored_value_sql("days_supply_avg"))} AS days_supply_avg,
    {whole(_stored_value_sql("readmission_flag"))} AS readmission_flag,
    {whole(_stored_value_sql("er_visit_count"), "BIGINT")} AS er_visit_count,
    {number(_stored_value_sql("specialist_usage"))} AS specialist_usage,
    {number(_stored_value_sql("cost_trend_12m"))} AS cost_trend_12m,
    {number(_stored_value_sql("medication_adherence"))} AS medication_adherence,
    {_stored_value_sql("utilization_tier")} AS utilization_tier
FROM stored_features WHERE entity_type = 'member' GROUP BY as_of_date, entity_id"""

STORE_SQL_COHORT_SQL = f"""
SELECT entity_id AS member_id, c.x AS chronic_condition_count, a.x AS medication_adherence,
    (SELECT max(last_updated) FROM stored_lineage l
     WHERE l.feature_id IN (t.feature_id, c.feature_id, a.feature_id)) AS last_updated
FROM {_latest_feature_sql("member", "utilization_tier")} t
JOIN {_latest_feature_sql("member", "chronic_condition_count")} c USING (entity_id)
JOIN {_latest_feature_sql("member", "medication_adherence")} a USING (entity_id)
WHERE t.feature_value = 'high' AND c.x >= 1 AND a.x < 0.8"""

MEMBER_SUMMARY_SQL = """
FROM claims SELECT member_id, mean(days_supply) AS days_supply_avg,
    count(*) FILTER (place_of_service = 'ER') AS er_visit_count,
    max(readmission_30d) AS readmission_flag, mean(risk_score) AS risk_score
GROUP BY ALL"""

PROVIDER_SUMMARY_SQL = """
FROM claims SELECT provider_id, count(DISTINCT member_id) AS member_attribution_count,
    mean(quality_score_cms) AS quality_score_cms, mean(readmission_30d) AS readmission_rate,
    mean(adverse_event_flag) AS adverse_event_rate, mean(denial_flag) AS claims_denial_rate
GROUP BY ALL"""

SERVICE_SUMMARY_SQL = """
FROM claims SELECT service_code, count(*) AS frequency_annual, mean(allowed_amount) AS avg_cost
GROUP BY ALL"""

FEATURE_VERSION_HISTORY_SQL = f"""
WITH starts AS (
    FROM stored_features WINDOW w AS (PARTITION BY {_KEY} ORDER BY as_of_date)
    QUALIFY row_number() OVER w = 1 OR feature_value IS DISTINCT FROM lag(feature_value) OVER w
)
SELECT {_KEY}, (row_number() OVER v)::INTEGER AS version_number, feature_value,
    as_of_date::DATE AS valid_from, lead(as_of_date::DATE) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY {_KEY} ORDER BY as_of_date)"""

SNAPSHOT_DIFF_SQL = f"""
WITH runs AS (SELECT *, dense_rank() OVER (ORDER BY as_of_date DESC) AS age FROM stored_features)
SELECT {_KEY},
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.feature_value AS old_value, n.feature_value AS new_value
FROM (FROM runs WHERE age = 2) o FULL JOIN (FROM runs WHERE age = 1) n USING ({_KEY})
WHERE change_type <> 'changed' OR old_value IS DISTINCT FROM new_value"""

UTILIZATION_TIER_TRANSITIONS_SQL = f"""
SELECT from_date, to_date, from_tier, to_tier, count(*) AS members
FROM (
    SELECT from_date, to_date, entity_id,
        coalesce(max(feature_value) FILTER (as_of_date = from_date), 'none') AS from_tier,
        coalesce(max(feature_value) FILTER (as_of_date = to_date), 'none') AS to_tier
    FROM {_RUN_PAIRS} JOIN stored_features ON as_of_date IN (from_date, to_date)
    WHERE entity_type = 'member' AND feature_name = 'utilization_tier'
        AND feature_value IN ('low', 'medium', 'high')
    GROUP BY ALL
) GROUP BY ALL"""

FEATURE_COVERAGE_SQL = """
SELECT as_of_date, entity_type, feature_name, count(*) AS row_count
FROM stored_features GROUP BY ALL"""

VALIDATE_FEATURE_STORE_SQL = """
SELECT as_of_date, count(*) AS row_count,
    count(*) - count(feature_id || entity_id || feature_name) AS null_identifiers,
    count(*) - count(feature_value) AS null_values,
    count(*) FILTER (
        feature_id <> sha256(concat_ws('|', entity_id, entity_type, feature_name, as_of_date))[:32]
    ) AS wrong_ids,
    count(DISTINCT (entity_type, entity_id)) AS entities,
    count(DISTINCT (entity_type, entity_id)) FILTER (
        size < MAP {'member': 10, 'provider': 8, 'service_line': 5}[entity_type]
    ) AS incomplete_entities
FROM (
    SELECT *, count(*) OVER (PARTITION BY as_of_date, entity_type, entity_id) AS size
    FROM stored_features
) GROUP BY as_of_date"""

LINEAGE_RECONCILIATION_SQL = """
SELECT feature_id,
    CASE WHEN entity_id IS NULL THEN 'orphan' WHEN n IS NULL THEN 'missing' ELSE 'repeated' END
        AS problem,
    coalesce(n, 0) AS lineage_rows
FROM stored_features
FULL JOIN (SELECT feature_id, count(*) AS n FROM stored_lineage GROUP BY ALL) USING (feature_id)
WHERE entity_id IS NULL OR n IS DISTINCT FROM 1"""

FEATURE_VALUE_PROFILE_SQL = f"""
SELECT as_of_date, entity_type, feature_name, count(*) - count(feature_value) AS null_count,
    count(DISTINCT feature_value) AS distinct_count, count(x) AS numeric_count,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
FROM (SELECT *, {_NUMBER} AS x FROM stored_features) GROUP BY ALL"""

FEATURE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT entity_type, feature_name, from_date, to_date,
        count(*) FILTER (as_of_date = from_date) OVER whole AS n_previous,
        count(*) FILTER (as_of_date = to_date) OVER whole AS n_current,
        count(*) FILTER (as_of_date = from_date) OVER (whole ORDER BY x) AS previous_below,
        count(*) FILTER (as_of_date = to_date) OVER (whole ORDER BY x) AS current_below
    FROM {_RUN_PAIRS}
    JOIN (SELECT *, {_NUMBER} AS x FROM stored_features) ON as_of_date IN (from_date, to_date)
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY entity_type, feature_name, to_date)
)
SELECT entity_type, feature_name, to_date AS as_of_date, from_date AS previous_date, n_previous,
    n_current, max(abs(previous_below / n_previous - current_below / n_current)) AS distance
FROM shares WHERE n_previous > 0 AND n_current > 0 GROUP BY ALL"""

CLAIMS_WITH_STORED_FEATURES_SQL = f"""
SELECT c.member_id, service_date, claim_id, runs.* EXCLUDE (member_id)
FROM claims c ASOF LEFT JOIN (
    SELECT * REPLACE (as_of_date::DATE AS as_of_date) FROM ({PIVOT_MEMBER_FEATURES_SQL})
) runs ON c.member_id = runs.member_id AND service_date >= as_of_date"""

FEATURE_DEMAND_SQL = f"""
SELECT entity_type, feature_name, count(*) AS requests,
    count(feature_value) / count(*) AS answered_share,
    avg(age_days) FILTER (feature_value IS NOT NULL) AS mean_age_days,
    max(age_days) FILTER (feature_value IS NOT NULL) AS max_age_days
FROM (SELECT DISTINCT * FROM feature_requests) JOIN ({POINT_IN_TIME_LOOKUP_SQL}) USING (request_id)
GROUP BY entity_type, feature_name"""
