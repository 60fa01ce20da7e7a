"""DuckDB SQL reference implementations of `queries`, used to cross-check results in tests."""

from collections.abc import Sequence

from claimloom.functions.crosscheck import day, decimal_sum, number, whole
from claimloom.functions.csv_text import NULL_MARKERS
from claimloom.schema import CLAIM_COLUMNS, CLAIM_TYPES

_ID_COLUMNS = ("claim_id", "member_id", "provider_id", "service_code")
_DATE_COLUMNS = ("service_date", "member_birth_date")
_NUMERIC_COLUMNS = [
    name for name, data_type in CLAIM_TYPES.items() if data_type in ("int", "double")
]
_CAST_EXPRESSIONS = {
    name: {"string": str, "date": day, "double": number, "int": whole}[data_type](name)
    for name, data_type in CLAIM_TYPES.items()
}
_CHECKS = [
    *(("null_id", name, f"{name} IS NULL") for name in _ID_COLUMNS),
    *(
        ("invalid_date", name, f"({_CAST_EXPRESSIONS[name]}) IS NULL")
        for name in _DATE_COLUMNS
    ),
    *(
        ("non_numeric", name, f"({_CAST_EXPRESSIONS[name]}) IS NULL")
        for name in _NUMERIC_COLUMNS
    ),
    (
        "negative_amount",
        "allowed_amount",
        f"coalesce(({_CAST_EXPRESSIONS['allowed_amount']}) < 0, false)",
    ),
]
_FAILED_CHECK = " ".join(
    f"WHEN bool_or({condition}) THEN '{check}'" for check, _, condition in _CHECKS
)
_FAILED_COLUMN = " ".join(
    f"WHEN bool_or({condition}) THEN {'NULL' if name in _DATE_COLUMNS else repr(name)}"
    for _, name, condition in _CHECKS
)

IS_INVALID = f"({' OR '.join(condition for _, _, condition in _CHECKS)})"
TYPED_CLAIM = ", ".join(f"{sql} AS {name}" for name, sql in _CAST_EXPRESSIONS.items())
BAD_COLUMNS = "array_to_string(list_sort(list_distinct([{}])), ',')".format(
    ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for _, name, condition in _CHECKS
    )
)


def with_null_count_sql(table: str) -> str:
    """Return a subquery that adds a per-row null count to `table`."""
    values_sql = "list_value(UNPACK(COLUMNS(*)::VARCHAR))"
    return f"(SELECT *, len({values_sql}) - list_count({values_sql}) AS null_cells FROM {table})"


def metrics_sql(table: str) -> str:
    """Return SQL that computes the nine quality metrics for `table`."""
    distinct_counts = ", ".join(
        f"count(DISTINCT {name}) AS {name}_unique_count" for name in _ID_COLUMNS
    )
    return f"""
    SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT count(*) AS row_count, {distinct_counts},
            count(*) - count(DISTINCT [claim_id]) AS duplicate_claim_id_count,
            coalesce(sum(null_cells), 0) AS null_cell_count,
            avg({number("denial_flag::VARCHAR")}) AS denial_rate,
            avg({number("readmission_30d::VARCHAR")}) AS readmission_rate
        FROM {with_null_count_sql(table)}
    )) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))"""


def _fields(line: str) -> str:
    return f"""coalesce(list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)), [])"""


_MISSING_COLUMNS = f"list_filter({sorted(CLAIM_COLUMNS)}, lambda name: NOT list_contains(header, name))"
_HEADERS = f"(SELECT *, {_fields('header_line')} AS header FROM claim_files)"


def delivered_rows_sql(columns: Sequence[str]) -> str:
    """Return SQL that parses archived CSV lines and maps their fields to `columns` by header."""
    field_exprs = {name: f"cells[list_position(header, '{name}')]" for name in columns}
    select_list = ", ".join(
        f"CASE WHEN NOT list_contains({list(NULL_MARKERS)}, {expr}) THEN {expr} END AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""
    SELECT file_id, len(cells) > len(header) AS too_wide, {select_list}
    FROM {_HEADERS}
    JOIN (SELECT *, {_fields("line_text")} AS cells FROM claim_file_lines) USING (file_id)
    WHERE lower(file_name) LIKE '%.csv' AND line_text <> ''"""


DELIVERED_ROWS_SQL = delivered_rows_sql(CLAIM_COLUMNS)

DELIVERY_VERDICTS_SQL = f"""
WITH lines AS (
    SELECT file_id, count(*) AS line_count,
        CASE WHEN bool_or(too_wide) THEN 'too_wide' {_FAILED_CHECK} END AS bad_check,
        CASE WHEN bool_or(too_wide) THEN NULL {_FAILED_COLUMN} END AS bad_column
    FROM ({DELIVERED_ROWS_SQL}) GROUP BY file_id
), verdicts AS (
    SELECT *, CASE WHEN lower(file_name) NOT LIKE '%.csv' THEN 'unsupported_suffix'
        WHEN len({_MISSING_COLUMNS}) > 0 THEN 'missing_columns'
        WHEN line_count IS NULL THEN 'no_rows' ELSE bad_check END AS failed_check
    FROM {_HEADERS} LEFT JOIN lines USING (file_id)
)
SELECT file_id, file_name, coalesce(line_count, 0) AS row_count, failed_check IS NULL AS accepted,
    failed_check,
    if(failed_check = 'missing_columns', array_to_string({_MISSING_COLUMNS}, ','), bad_column)
        AS failed_column
FROM verdicts"""

CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT file_id, len({_MISSING_COLUMNS})::INTEGER AS missing_count,
    coalesce(array_to_string({_MISSING_COLUMNS}, ','), '') AS missing_columns
FROM {_HEADERS}"""

VALIDATE_CLAIMS_SQL = """
SELECT 1 AS check_order, 'no_rows' AS check_name, '*' AS column_name,
    (count(*) = 0)::BIGINT AS violations
FROM submitted_claims""" + "".join(
    f" UNION ALL SELECT {order}, '{check}', '{name}', count(*) FROM submitted_claims WHERE {condition}"
    for order, (check, name, condition) in enumerate(_CHECKS, start=2)
)

VALIDATE_CLAIM_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS row_count, NOT bool_or({IS_INVALID}) AS accepted,
    CASE {_FAILED_CHECK} END AS failed_check, CASE {_FAILED_COLUMN} END AS failed_column
FROM submitted_claims GROUP BY batch_id"""

QUALITY_METRICS_SQL = metrics_sql("submitted_claims")

CLAIMS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(cell) AS null_count,
        count(DISTINCT cell) AS distinct_count, mode(cell ORDER BY cell) AS top_value,
        coalesce(max(alike), 0) AS top_count, max(length(cell))::INTEGER AS max_length
    FROM (
        SELECT {name} AS cell, count({name}) OVER (PARTITION BY {name}) AS alike
        FROM submitted_claims
    )""" for name in CLAIM_COLUMNS
)

_CONSISTENCY_CHECKS = {
    "flag_not_binary": "NOT [denial_flag, readmission_30d, adverse_event_flag] <@ [0, 1]",
    "status_mismatch": """claim_status = 'DENIED' AND denial_flag = 0
        OR claim_status = 'PAID' AND denial_flag <> 0""",
    "service_before_birth": "member_birth_date > service_date",
    "service_after_receipt": "received_at::DATE < service_date",
    "paid_out_of_range": "paid_amount < 0 OR paid_amount > allowed_amount",
    "negative_supply": "days_supply < 0",
    "birth_date_conflict": """member_id IN (
        SELECT member_id FROM claims GROUP BY ALL HAVING count(DISTINCT member_birth_date) > 1)""",
}

CLAIM_CONSISTENCY_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS violations, count(DISTINCT member_id) AS members
    FROM claims WHERE {condition}"""
    for name, condition in _CONSISTENCY_CHECKS.items()
)

DUPLICATE_CLAIM_IDS_SQL = f"""
SELECT claim_id, count(*) AS row_count, count(DISTINCT row({", ".join(CLAIM_COLUMNS)})) AS versions,
    count(DISTINCT member_id) AS members, {decimal_sum("allowed_amount")} AS total_allowed,
    max(allowed_amount) AS max_allowed
FROM claims GROUP BY claim_id HAVING count(*) > 1"""

DOUBLE_BILLED_SERVICES_SQL = f"""
SELECT member_id, provider_id, service_code, service_date, count(*) AS claim_ids,
    {decimal_sum("allowed_amount")} - max(allowed_amount) AS excess_allowed
FROM (
    SELECT DISTINCT ON (member_id, provider_id, service_code, service_date, claim_id) *
    FROM claims ORDER BY allowed_amount DESC
) GROUP BY ALL HAVING count(*) > 1"""

ID_SPELLING_VARIANTS_SQL = """
WITH ids AS (
    SELECT *, upper(trim(entity_id, ' ')) AS folded
    FROM (SELECT member_id AS member, provider_id AS provider, service_code AS service_line
          FROM claims)
    UNPIVOT (entity_id FOR entity_type IN (member, provider, service_line))
)
SELECT entity_type, entity_id, usual_id, count(*) AS claim_count
FROM ids NATURAL JOIN (
    SELECT entity_type, folded, mode(entity_id ORDER BY entity_id) AS usual_id FROM ids GROUP BY ALL
) WHERE entity_id <> usual_id GROUP BY ALL"""
