"""Deterministic arithmetic that is independent of row order and partitioning."""

# A partial sum has four components, each of which is summed exactly.
_PARTIAL_SUM_FIELDS = ("hundreds", "ten_thousandths", "digits", "vast")
# Multiples of this can overflow a decimal(32, 18). Using a power of two makes the split exact.
_LARGE_VALUE_THRESHOLD = f"{2**46}D"


def exact_sum_sql(expr: str) -> str:
    """Return aggregate SQL that sums doubles exactly by their decimal representation, to 18 places.

    A plain floating-point sum depends on the order of addition, which is enough to change a rounded
    feature or break a tie. The result is the double nearest to the exact sum.
    """
    return _components_to_double_sql(*_component_sums_sql(expr))


def partial_sum_sql(expr: str) -> str:
    """Return aggregate SQL for the mergeable intermediate state of `exact_sum_sql`."""
    return _partial_sum_struct_sql(_component_sums_sql(expr))


def merge_partial_sums_sql(partial_sum: str) -> str:
    """Return aggregate SQL that merges partial sums into a single partial sum."""
    return _partial_sum_struct_sql(
        [f"sum(({partial_sum}).{field})" for field in _PARTIAL_SUM_FIELDS]
    )


def finalize_sum_sql(partial_sum: str) -> str:
    """Return SQL that converts a partial sum to a double."""
    return _components_to_double_sql(
        *(f"({partial_sum}).{field}" for field in _PARTIAL_SUM_FIELDS)
    )


def _component_sums_sql(expr: str) -> list[str]:
    # Amounts and scores rarely exceed four decimal places. Summing them as scaled integers matches
    # the decimal sum and is several times faster. Each value is split across two integers so that
    # neither sum overflows in a group of trillions of rows.
    scaled = f"rint(({expr}) * 1e4)"
    is_fixed_point = f"(abs({expr}) < 1e9 AND {scaled} / 1e4 = ({expr}))"
    fixed_point = f"bigint(if({is_fixed_point}, {scaled}, 0))"
    return [
        f"sum({fixed_point} div 1000000)",
        f"sum({fixed_point} % 1000000)",
        f"sum(CAST(({expr}) % {_LARGE_VALUE_THRESHOLD} AS decimal(32, 18))) FILTER (WHERE NOT {is_fixed_point})",
        f"sum(({expr}) - ({expr}) % {_LARGE_VALUE_THRESHOLD})",
    ]


def _partial_sum_struct_sql(sums: list[str]) -> str:
    return f"struct({', '.join(f'{expr} AS {field}' for field, expr in zip(_PARTIAL_SUM_FIELDS, sums))})"


def _components_to_double_sql(
    hundreds: str, ten_thousandths: str, decimal_part: str, large_part: str
) -> str:
    fixed_point = (
        f"CAST({hundreds} * 100BD + {ten_thousandths} * 0.0001BD AS decimal(23, 4))"
    )
    decimal_total = (
        f"{fixed_point} + coalesce(CAST({decimal_part} AS decimal(37, 18)), 0)"
    )
    return f"(double({decimal_total}) + {large_part})"


def round_four_places_sql(expr: str) -> str:
    """Return SQL that rounds a double to four decimal places: scale, round half to even, unscale.

    Spark's `round` and `bround` use the decimal representation instead, and differ on ties.
    """
    return f"rint(({expr}) * 1e4) / 1e4"


def format_value_sql(expr: str, data_type: str) -> str:
    """Return SQL for a feature's stored string: `1`, `30.0`, `0.0001`; no exponent or `-0.0`."""
    if data_type != "double":
        return f"string({expr})"
    padded = (
        f"coalesce(string(try_cast({expr} AS decimal(38, 4))), printf('%.4f', {expr}))"
    )
    return f"regexp_replace({padded}, '0{{1,3}}$', '')"
