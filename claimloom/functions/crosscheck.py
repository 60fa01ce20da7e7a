"""DuckDB equivalents of the shared rules, used by the `crosscheck` modules next to the queries.

Those modules provide a naive reference implementation of each query, independent of the library's
code, so that tests can compare the two. They are not used by any job.
"""

SERVICE_CATEGORY_EXPR = """CASE WHEN service_code LIKE '99%' THEN 'evaluation_management'
    WHEN service_code LIKE '8%' THEN 'laboratory' WHEN service_code LIKE '7%' THEN 'radiology'
    WHEN service_code LIKE '9%' THEN 'therapy' WHEN service_code LIKE 'J%' THEN 'pharmacy'
    ELSE 'procedure' END"""
IS_CHRONIC = "diagnosis_code[:3] IN ('E11', 'I10', 'I25', 'I50', 'J45', 'G43')"
IS_SPECIALIST = "provider_specialty IN ('Cardiology', 'Endocrinology', 'Neurology', 'Orthopedics', 'Radiology')"
LATEST_RUN = """(
    FROM stored_features WHERE as_of_date = (SELECT max(as_of_date) FROM stored_features))"""


def number(text: str) -> str:
    """Return SQL that parses `text` as a finite decimal number, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) THEN TRY_CAST(trim({text}) AS DOUBLE) END"""


def whole(text: str, integer_type: str = "INTEGER") -> str:
    """Return SQL that parses `text` as an integer, or null if invalid."""
    return f"CASE WHEN ({number(text)}) % 1 = 0 THEN TRY_CAST({number(text)} AS {integer_type}) END"


def day(text: str) -> str:
    """Return SQL that parses `text` as a date, or null if invalid."""
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({text} AS DATE), NULL)"


def decimal_sum(expr: str) -> str:
    """Return SQL for the exact decimal sum, cast to a double."""
    return f"sum(({expr})::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE"


def round_four_places(expr: str) -> str:
    """Return SQL that rounds a double to four decimal places, half to even."""
    return f"round_even(({expr})::DOUBLE * 1e4, 0) / 1e4"
