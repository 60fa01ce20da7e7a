"""DuckDB SQL reference implementations of `queries`, used by tests to cross-check results."""

from claimloom.features.crosscheck import long_features_sql, members_per_date_sql
from claimloom.quality.crosscheck import BAD_COLUMNS, IS_INVALID, metrics_sql

INGEST_CLAIMS_PARQUET_SQL = metrics_sql("claims")

QUARANTINE_INVALID_CLAIMS_SQL = f"""
SELECT submission_id, batch_id, claim_id, {BAD_COLUMNS} AS bad_columns
FROM submitted_claims WHERE {IS_INVALID}"""

BUILD_FEATURE_STORE_SQL = long_features_sql()

REPLACE_FEATURE_STORE_SQL = f"""
SELECT *, 1::BIGINT AS lineage_rows FROM ({long_features_sql(as_of="2026-08-31")})"""

SCHEMA_MANIFEST_SQL = f"""
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
FROM (
    SELECT 'raw_claims' AS table_name, * FROM (DESCRIBE claims)
    UNION ALL SELECT 'features', * FROM (DESCRIBE {BUILD_FEATURE_STORE_SQL})
)"""

MERGE_CLAIM_ADJUSTMENTS_SQL = """
FROM claims ANTI JOIN claim_adjustments USING (claim_id)
UNION ALL
SELECT * EXCLUDE (adjustment_id, is_void) FROM claim_adjustments
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, adjustment_id DESC) = 1
    AND NOT is_void"""

REFRESH_FEATURE_STORE_SQL = f"""
WITH adjusted AS ({MERGE_CLAIM_ADJUSTMENTS_SQL})
SELECT feature_id, entity_type, entity_id, feature_name,
    CASE WHEN o.as_of_date IS NULL THEN 'insert' WHEN n.as_of_date IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    o.feature_value AS old_value, n.feature_value AS new_value
FROM ({long_features_sql()}) o
FULL JOIN ({long_features_sql("adjusted")}) n
    USING (feature_id, entity_type, entity_id, feature_name)
WHERE change_type <> 'update' OR old_value IS DISTINCT FROM new_value"""

LATEST_CLAIM_VERSIONS_SQL = """
SELECT claim_id, received_at, allowed_amount, paid_amount, count(*) OVER claim AS row_count
FROM claims WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (
    claim ORDER BY received_at DESC, allowed_amount DESC, paid_amount DESC) = 1"""

BACKFILL_MEMBER_SNAPSHOTS_SQL = members_per_date_sql("""(
    FROM (
        SELECT last_day(range) AS as_of_date
        FROM range(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH)
    ) JOIN claims ON service_date <= as_of_date AND received_at::DATE <= as_of_date)""")

PUBLISH_ONLINE_FEATURES_SQL = """
SELECT entity_type, entity_id, feature_name, feature_id, feature_value, as_of_date
FROM stored_features
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY entity_type, entity_id, feature_name)"""

MIGRATE_FEATURE_STORE_SQL = """
SELECT old.feature_id AS old_feature_id,
    sha256(concat_ws('|', entity_id, entity_type, feature_name, as_of_date))[:32] AS feature_id,
    entity_id, entity_type, feature_name,
    if(old.feature_value IN ('nan', 'None', '<NA>'), NULL, old.feature_value) AS feature_value,
    as_of_date, data_source, calculation_sql, last_updated
FROM stored_features old LEFT JOIN stored_lineage ON old.feature_id = stored_lineage.feature_id
QUALIFY row_number() OVER (PARTITION BY old.feature_id
    ORDER BY last_updated DESC, data_source DESC, calculation_sql DESC NULLS LAST) = 1"""
