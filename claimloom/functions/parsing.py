"""Strict parsing of numbers and dates from strings. Invalid values become null.

Spark's casts alone are too lenient: they accept `NaN`, `30d` and `2026-06-09 tbc`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.quoting import text_sql

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"

# Supported timestamp format fields and the regex that each must match.
_TIME_FIELDS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_TIME_FIELD = re.compile(f"({'|'.join(_TIME_FIELDS)})")
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_or_null_sql(number: str) -> str:
    """Return SQL that replaces infinity and NaN (which Spark orders above infinity) with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_sql(text: str, data_type: str) -> str:
    """Return SQL that parses `text` as a `string`, `date`, `double`, `int` or `bigint`.

    Dates must be valid calendar dates in yyyy-MM-dd format. Numbers must be finite decimals; a
    sign, an exponent and surrounding spaces are allowed, and `30.0` is a valid integer.
    """
    number = f"try_cast({text} AS double)"
    match data_type:
        case "string":
            return text
        case "date":
            pattern = _ISO_DATE_PATTERN
            value = f"try_cast({text} AS date)"
        case "double":
            pattern = _DECIMAL_PATTERN
            value = finite_or_null_sql(number)
        case "int":
            pattern = _DECIMAL_PATTERN
            value = f"if({number} % 1 = 0, try_cast({number} AS int), NULL)"
        case "bigint":
            # Cast integer strings directly, since a double preserves only 53 of the 64 bits.
            fits_bigint = f"{number} % 1 = 0 AND abs({number}) < pow(2, 63)"
            fallback = f"if({fits_bigint}, bigint({number}), NULL)"
            pattern = _DECIMAL_PATTERN
            value = f"coalesce(try_cast({text} AS bigint), {fallback})"
        case _:
            raise ValueError(f"cannot parse text as {data_type}")
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN {value} END"


def parse_time_sql(text: str, formats: Sequence[str]) -> str:
    """Return SQL that strictly parses a `timestamp_ntz` using the first of `formats` that succeeds.

    A format consists of yyyy, MM and dd, optional HH, mm and ss, and separators, e.g. `MM/dd/yyyy`.
    """
    return (
        f"coalesce({', '.join(_parse_time_format_sql(text, fmt) for fmt in formats)})"
    )


def _parse_time_format_sql(text: str, fmt: str) -> str:
    fields = _TIME_FIELD.findall(fmt)
    has_unsupported_letters = re.search("[A-SU-Ya-z]", _TIME_FIELD.sub("", fmt))
    if (
        has_unsupported_letters
        or len(set(fields)) < len(fields)
        or {"yyyy", "MM", "dd"} - set(fields)
    ):
        raise ValueError(
            f"{fmt} is not a format of yyyy, MM, dd and perhaps HH, mm, ss"
        )
    pattern = "".join(
        _TIME_FIELDS.get(token, re.escape(token)) for token in _TIME_FIELD.split(fmt)
    )

    def render_iso_token(token: str) -> str:
        if token in fields:
            return f"substring({text}, {fmt.index(token) + 1}, {len(token)})"
        return text_sql("00" if token in _TIME_FIELDS else token)

    iso_expr = " || ".join(map(render_iso_token, _TIME_FIELD.split(ISO_TIME)))
    anchored_pattern = text_sql(rf"^{pattern}\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast({iso_expr} AS timestamp_ntz) END"


def parse(column: str, data_type: str) -> Column:
    """Parse a string column as `data_type`, following the rules of `parse_sql`."""
    return F.expr(parse_sql(column, data_type))
