"""Operators for versioned records: deduplication, as-of joins and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.quoting import quote_identifier
from claimloom.operators.joins import lookup_join


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, breaking ties arbitrarily.

    Uses an aggregate rather than a window, so each task shuffles only one row per key. Values from
    tied rows are never mixed. `count_as` names an optional column for each key's input row count.
    """
    non_key_cols = [quote_identifier(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_row"),
        F.count("*").alias("_rows"),
    )
    columns = [
        name if name in keys else f"_row.{quote_identifier(name)}"
        for name in df.columns
    ]
    return latest.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the most frequent non-null value, given value counts.

    Ties resolve to the smallest value. Unlike `mode`, it keeps only one value per group in memory.
    """
    sort_key = f"named_struct('rarity', -{count_col}, 'value', {value_col})"
    return F.expr(f"min(CASE WHEN {value_col} IS NOT NULL THEN {sort_key} END).value")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    event_date_col: str,
    effective_date_col: str,
) -> DataFrame:
    """Left-join each event to the version in effect on its event date.

    Matches the version of the same key with the latest effective date on or before the event date.
    Both columns must be dates, with at most one version per key and date. Each key and date is
    resolved once, so a window holds at most two rows per calendar day regardless of event count.
    """
    version_cols = [name for name in versions.columns if name not in on]
    version_starts = versions.select(
        *on,
        F.col(effective_date_col).alias(event_date_col),
        F.struct(*version_cols).alias("_version"),
    )
    event_dates = events.select(*on, event_date_col).distinct()
    timeline = version_starts.unionByName(event_dates, allowMissingColumns=True)
    # The default range frame includes ties, so a version applies to events on its effective date.
    effective_version = F.last("_version", ignorenulls=True).over(
        Window.partitionBy(*on).orderBy(event_date_col)
    )
    matched_versions = (
        timeline.withColumn("_in_force", effective_version)
        .filter("_version IS NULL AND _in_force IS NOT NULL")
        .select(*on, event_date_col, "_in_force.*")
    )
    return lookup_join(events, matched_versions, [*on, event_date_col])


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value_col: str,
    labels: tuple[str, str, str] = ("added", "removed", "changed"),
) -> DataFrame:
    """Find the keys that were added, removed or changed in `value_col` between two tables.

    Keys must be unique in each table. Returns the keys, `change_type`, `old_value` and `new_value`.
    The value comparison is null-safe.
    """

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *keys, f"{value_col} AS {side}_value", f"true AS in_{side}"
        )

    added, removed, changed = labels
    change_type = (
        F.when(F.col("in_old").isNull(), added)
        .when(F.col("in_new").isNull(), removed)
        .when(F.expr("old_value IS DISTINCT FROM new_value"), changed)
    )
    return (
        prepare_side(old, "old")
        .join(prepare_side(new, "new"), list(keys), "full")
        .select(*keys, change_type.alias("change_type"), "old_value", "new_value")
        .filter("change_type IS NOT NULL")
    )
