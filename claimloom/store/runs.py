"""Helpers for selecting and pairing feature runs, each identified by its as-of date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_dates(features: DataFrame) -> list[str]:
    """Collect the distinct as-of dates, oldest first. There is at most one per calendar day."""
    return sorted(
        row.as_of_date for row in features.select("as_of_date").distinct().collect()
    )


def select_run(features: DataFrame, as_of: str | None) -> DataFrame:
    """Return one run's rows, or no rows for None. The filter is pushed down to the file scan."""
    return features.filter(F.col("as_of_date") == F.lit(as_of))


def select_latest_run(features: DataFrame) -> DataFrame:
    """Return the rows with the latest as-of date."""
    return select_run(features, max(run_dates(features), default=None))


def explode_run_pairs(df: DataFrame, dates: list[str]) -> DataFrame:
    """Emit each row once per pair of consecutive `dates` that includes its run (at most two).

    Adds `from_date`, `to_date` and `is_later`, which is true when the row's run is `to_date`.
    """
    # Small enough to broadcast: at most two rows per as-of date.
    run_pairs = (
        df.sparkSession.range(1, max(len(dates), 1), numPartitions=1)
        .withColumn("dates", F.lit(dates).cast("array<string>"))
        .selectExpr("dates[id - 1] AS from_date", "dates[id] AS to_date")
        .selectExpr(
            "*", "stack(2, from_date, false, to_date, true) AS (as_of_date, is_later)"
        )
    )
    return df.join(F.broadcast(run_pairs), "as_of_date").drop("as_of_date")
