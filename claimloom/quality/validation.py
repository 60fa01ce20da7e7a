"""Data quality checks for claims and feature rows.

Claim columns may be strings or already typed. Either way, values are cast to the target type, and
values that fail the cast are treated as null. All checks run in a single pass.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.errors import ValidationError
from claimloom.functions.parsing import finite_or_null_sql, parse_sql, parse_time_sql
from claimloom.functions.quoting import quote_identifier
from claimloom.schema import (
    CLAIM_COLUMNS,
    CLAIM_TYPES,
    DATE_COLUMNS,
    FEATURE_COLUMNS,
    ID_COLUMNS,
    NUMERIC_COLUMNS,
)


class Check(NamedTuple):
    """A column check. `broken` is the SQL violation predicate, with `{}` for the cast value."""

    name: str
    column: str
    broken: str = "{} IS NULL"


# Failures are reported in this order.
ROW_CHECKS = (
    *(Check("null_id", column) for column in ID_COLUMNS),
    *(Check("invalid_date", column) for column in DATE_COLUMNS),
    *(Check("non_numeric", column) for column in NUMERIC_COLUMNS),
    Check("negative_amount", "allowed_amount", "({} < 0) IS TRUE"),
)
NO_ROWS = "no_rows"
MISSING_COLUMNS = "missing_columns"
NULL_IDENTIFIER_SQL = "feature_id IS NULL OR entity_id IS NULL OR feature_name IS NULL"


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `ValidationError` if `df` is missing a required column (case-sensitive)."""
    if missing := tuple(sorted(set(required).difference(df.columns))):
        message = f"{table_name} lack columns: {', '.join(missing)}"
        raise ValidationError(message, MISSING_COLUMNS, missing)


def cast_claims(claims: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast claim columns to their target types, preserving other columns and column order.

    Date strings must match one of `date_formats`, or yyyy-MM-dd if none are given.
    """
    cast_exprs = _cast_columns_sql(claims)
    for name, source_type in claims.dtypes:
        if date_formats and name in DATE_COLUMNS and source_type == "string":
            cast_exprs[name] = f"date({parse_time_sql(name, date_formats)})"
    return claims.selectExpr(
        *(
            (
                f"{cast_exprs[name]} AS {name}"
                if name in cast_exprs
                else quote_identifier(name)
            )
            for name in claims.columns
        )
    )


def first_failure(claims: DataFrame) -> Column:
    """Return the `ROW_CHECKS` index of each row's first failed check, or null for a valid row."""
    cases = " ".join(
        f"WHEN {condition} THEN {i}"
        for i, condition in enumerate(_violation_conditions_sql(claims))
    )
    return F.expr(f"CASE {cases} END")


def describe_failure(check_index: Column) -> list[Column]:
    """Map a `first_failure` index to `failed_check` and `failed_column`.

    Date columns are reported as a group, so their `failed_column` is null.
    """
    columns = [
        None if check.column in DATE_COLUMNS else check.column for check in ROW_CHECKS
    ]
    return [
        F.get(F.lit([check.name for check in ROW_CHECKS]), check_index).alias(
            "failed_check"
        ),
        F.get(F.lit(columns), check_index).alias("failed_column"),
    ]


def count_violations(claims: DataFrame) -> DataFrame:
    """Count violations per check.

    Returns one row per check, in order: `check_order`, `check_name`, `column_name`, `violations`.
    """
    return claims.select(_violations(claims)).selectExpr(
        "inline(violations) AS (check_order, check_name, column_name, violations)"
    )


def check_claims(
    claims: DataFrame, metric_exprs: Iterable[Column] = (), may_be_empty: bool = False
) -> dict[str, Any]:
    """Validate claims and compute `metric_exprs` in one pass, raising on the first failed check."""
    metrics = claims.agg(_violations(claims), *metric_exprs).collect()[0].asDict()
    for _, check, column, violation_count in metrics.pop("violations"):
        if violation_count and check != NO_ROWS:
            raise ValidationError(
                f"{violation_count} claims fail {check} in {column}", check, (column,)
            )
        if violation_count and not may_be_empty:
            raise ValidationError("there are no claims", check)
    return metrics


def require_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the typed claims, or raise `ValidationError` for the first failed check."""
    check_claims(claims)
    return cast_claims(claims)


def validate_batches(claims: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Accept or reject each batch as a whole, reporting the first check that any row fails."""
    failure = F.col("failure")
    return (
        claims.groupBy(batch_column)
        .agg(
            F.count("*").alias("row_count"),
            F.min(first_failure(claims)).alias("failure"),
        )
        .select(
            batch_column,
            "row_count",
            failure.isNull().alias("accepted"),
            *describe_failure(failure),
        )
    )


def split_valid(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into typed valid rows and raw invalid rows annotated with `bad_columns`.

    Also supports streaming DataFrames.
    """
    conditions_by_column = defaultdict(list)
    for check, condition in zip(
        ROW_CHECKS, _violation_conditions_sql(claims), strict=True
    ):
        conditions_by_column[check.column].append(condition)
    bad_column_exprs = [
        F.when(F.expr(" OR ".join(conditions_by_column[name])), name)
        for name in sorted(conditions_by_column)
    ]
    flagged_df = claims.withColumn("bad_columns", F.concat_ws(",", *bad_column_exprs))
    typed_df = _with_pushdown_barrier(cast_claims(claims))
    return (
        typed_df.filter(first_failure(typed_df).isNull()),
        _with_pushdown_barrier(flagged_df).filter("bad_columns != ''"),
    )


def require_valid_features(features: DataFrame) -> None:
    """Raise `ValidationError` if `features` lacks a column, is empty or has a null identifier."""
    require_columns(features, FEATURE_COLUMNS, "features")
    row_count, null_id_count = features.selectExpr(
        "count(*)", f"count_if({NULL_IDENTIFIER_SQL})"
    ).first()
    if not row_count:
        raise ValidationError("there are no feature rows", NO_ROWS)
    if null_id_count:
        raise ValidationError(
            f"{null_id_count} feature rows have a null identifier", "null_id"
        )


def _violations(claims: DataFrame) -> Column:
    count_exprs = [f"'{NO_ROWS}', '*', if(count(*) = 0, 1L, 0L)"] + [
        f"'{check.name}', '{check.column}', count_if({condition})"
        for check, condition in zip(
            ROW_CHECKS, _violation_conditions_sql(claims), strict=True
        )
    ]
    structs_sql = ", ".join(
        f"struct({order}, {expr})" for order, expr in enumerate(count_exprs, start=1)
    )
    return F.expr(f"array({structs_sql}) AS violations")


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown with a no-op generator so filters do not duplicate the parsing."""
    return df.selectExpr("inline(array(struct(*)))")


def _violation_conditions_sql(claims: DataFrame) -> list[str]:
    cast_exprs = _cast_columns_sql(claims)
    return [check.broken.format(cast_exprs[check.column]) for check in ROW_CHECKS]


def _cast_columns_sql(claims: DataFrame) -> dict[str, str]:
    require_columns(claims, CLAIM_COLUMNS, "claims")
    source_types = dict(claims.dtypes)
    return {
        name: _cast_sql(name, source_types[name], target_type)
        for name, target_type in CLAIM_TYPES.items()
    }


def _cast_sql(column: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return finite_or_null_sql(column) if target_type == "double" else column
    if (source_type, target_type) in (
        ("timestamp", "date"),
        ("timestamp_ntz", "date"),
        ("boolean", "int"),
    ):
        return f"CAST({column} AS {target_type})"
    return parse_sql(f"string({column})", target_type)
