"""Quoting and escaping of identifiers and literals in Spark SQL."""

from datetime import date


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal_sql(value: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{value.isoformat()}'"
