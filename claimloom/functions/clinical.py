"""Claim-level clinical indicators as SQL expressions. Predicates return null on null input."""

from claimloom.functions.quoting import text_sql
from claimloom.rules import Rules

IS_DISPENSING_SQL = "days_supply > 0"


def is_chronic_sql(rules: Rules) -> str:
    """Return a predicate for claims with a chronic condition diagnosis."""
    conditions = [
        f"startswith(diagnosis_code, {text_sql(prefix)})"
        for prefix in rules.chronic_prefixes
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def is_specialist_sql(rules: Rules) -> str:
    """Return a predicate for claims billed by a specialist."""
    specialties = ", ".join(map(text_sql, rules.specialist_specialties))
    return f"provider_specialty IN ({specialties})" if specialties else "false"


def is_emergency_sql(rules: Rules) -> str:
    """Return a predicate for emergency room claims."""
    return f"place_of_service = {text_sql(rules.emergency_place)}"


def is_recent_sql(as_of: str, rules: Rules) -> str:
    """Return a predicate for service dates in the recent cost trend period (no upper bound)."""
    return f"service_date >= add_months({as_of}, {-rules.trend_months})"


def is_prior_sql(as_of: str, rules: Rules) -> str:
    """Return a predicate for service dates in the prior cost trend period."""
    start = f"add_months({as_of}, {-2 * rules.trend_months})"
    return f"service_date >= {start} AND NOT {is_recent_sql(as_of, rules)}"


def age_sql(birth_date: str, as_of: str) -> str:
    """Return SQL for age in 365.25-day years, truncated toward zero. May lag a birthday by a day."""
    return f"int(datediff({as_of}, {birth_date}) / 365.25e0)"


def service_category_sql(rules: Rules) -> str:
    """Return SQL that maps the service code to its category by prefix."""
    cases = " ".join(
        f"WHEN startswith(service_code, {text_sql(prefix)}) THEN {text_sql(category)}"
        for prefix, category in rules.category_prefixes
    )
    default = text_sql(rules.other_category)
    return f"CASE {cases} ELSE {default} END" if cases else default
