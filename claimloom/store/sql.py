"""Predefined Spark SQL queries and helpers to run SQL over the feature store or the claims."""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from claimloom.functions.parsing import parse_sql

# Temp views are session-scoped, so a query must be analyzed before another caller rebinds them.
_VIEWS_LOCK = Lock()

ADHERENCE_COHORT_SQL = """
WITH inputs AS (
    SELECT feature_id, entity_id, feature_name, feature_value
    FROM features
    WHERE as_of_date = (SELECT max(as_of_date) FROM features)
      AND entity_type = 'member'
      AND feature_name IN ('utilization_tier', 'chronic_condition_count', 'medication_adherence')
), passing AS (
    SELECT feature_id, entity_id, feature_name, as_number(feature_value) AS number
    FROM inputs
    WHERE CASE feature_name
        WHEN 'utilization_tier' THEN feature_value = 'high'
        WHEN 'chronic_condition_count' THEN as_number(feature_value) >= 1
        WHEN 'medication_adherence' THEN as_number(feature_value) < :adherence_below
    END
), cohort AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY entity_id) AS passed FROM passing)
    WHERE passed = 3
)
SELECT
    entity_id AS member_id,
    max(number) FILTER (WHERE feature_name = 'chronic_condition_count') AS chronic_condition_count,
    max(number) FILTER (WHERE feature_name = 'medication_adherence') AS medication_adherence,
    max(last_updated) AS last_updated
FROM (
    -- Unlike an outer join, an inner one can leave the lineage in place and send it the cohort.
    SELECT cohort.*, last_updated FROM cohort JOIN lineage ON cohort.feature_id = lineage.feature_id
    UNION ALL
    SELECT *, NULL FROM cohort
)
GROUP BY entity_id
"""

MEMBER_SUMMARY_SQL = """
SELECT member_id,
       avg(days_supply) AS days_supply_avg,
       count_if(place_of_service = :emergency_place) AS er_visit_count,
       max(readmission_30d) AS readmission_flag,
       avg(risk_score) AS risk_score
FROM claims GROUP BY ALL
"""

PROVIDER_SUMMARY_SQL = """
WITH patients AS (
    SELECT provider_id, member_id, count(*) AS claims, sum(quality_score_cms) AS quality,
           sum(readmission_30d) AS readmissions, sum(adverse_event_flag) AS adverse_events,
           sum(denial_flag) AS denials
    FROM claims GROUP BY ALL
)
SELECT provider_id,
       count(member_id) AS member_attribution_count,
       sum(quality) / sum(claims) AS quality_score_cms,
       sum(readmissions) / sum(claims) AS readmission_rate,
       sum(adverse_events) / sum(claims) AS adverse_event_rate,
       sum(denials) / sum(claims) AS claims_denial_rate
FROM patients GROUP BY ALL
"""

SERVICE_SUMMARY_SQL = """
SELECT service_code, count(*) AS frequency_annual, avg(allowed_amount) AS avg_cost
FROM claims GROUP BY ALL
"""


def run_sql(
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run `query` with `tables` as temporary views and `parameters` bound to its `:name` markers.

    The query may call `as_number(text)`, which parses a stored value as a double or returns null.
    Prefer it to a cast, which fails on categorical values, and to the REAL type, which is only
    32-bit in Spark. The session's existing views are restored afterwards.
    """
    spark = next(iter(tables.values())).sparkSession
    with _VIEWS_LOCK, ExitStack() as cleanup:
        for name, df in tables.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                backup_name = f"{name}_{uuid.uuid4().hex}"
                spark.sql(f"ALTER VIEW {name} RENAME TO {backup_name}")
                cleanup.callback(
                    spark.sql, f"ALTER VIEW {backup_name} RENAME TO {name}"
                )
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION as_number(text STRING) RETURNS DOUBLE "
            f"RETURN {parse_sql('text', 'double')}"
        )
        return spark.sql(query, args=dict(parameters or {}))


def query_store(
    query: str,
    features: DataFrame,
    lineage: DataFrame,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run `query` over the views `features` and `lineage`."""
    return run_sql(query, {"features": features, "lineage": lineage}, parameters)
