"""CSV line parsing for files that Spark's CSV reader cannot load together.

That reader applies one header to every file and does not report the field count of a line.
"""

from claimloom.functions.quoting import text_sql

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CSV_FIELD_PATTERN = ',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def split_csv_line_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a string array, which is empty for a null line.

    Fields may be enclosed in double quotes, with embedded quotes escaped by doubling. Most lines
    contain no quotes and skip the regex extraction.
    """
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = f"""if(field LIKE '"%"', {unescaped}, field)"""
    quoted_fields = f"regexp_extract_all(',' || {line}, '{_CSV_FIELD_PATTERN}', 1)"
    return (
        f"""CASE WHEN contains({line}, '"') THEN transform({quoted_fields}, field -> {unquoted}) """
        f"ELSE coalesce(split({line}, ','), array()) END"
    )


def null_if_missing_sql(field: str) -> str:
    """Return SQL that replaces `field` with null if it matches one of `NULL_MARKERS`."""
    return f"if({field} IN ({', '.join(map(text_sql, NULL_MARKERS))}), NULL, {field})"
