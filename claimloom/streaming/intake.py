"""Streaming claim ingestion: validation, data quality monitoring and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.quality.metrics import count_null_cells
from claimloom.quality.validation import first_failure, split_valid
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import KeyedTable
from claimloom.streaming.runtime import EventLog, Schedule


def start_ingest(
    submissions: DataFrame, landing: Location, quarantine: Location, schedule: Schedule
) -> list[StreamingQuery]:
    """Start queries that append valid, typed submissions to `landing` and the rest to `quarantine`.

    Spark's file sink commits each row exactly once.
    """

    def start_parquet_sink(
        df: DataFrame, location: Location, name: str
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", str(location))
        return schedule.start(df.sparkSession, writer, name)

    valid_df, invalid_df = split_valid(submissions)
    return [
        start_parquet_sink(valid_df, landing, "landing"),
        start_parquet_sink(invalid_df, quarantine, "quarantine"),
    ]


def daily_quality_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return the table of row, null cell and invalid row counts per received date."""
    return KeyedTable(spark, location, ["received_day"], ["row_count"])


def start_daily_quality(
    submissions: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that upserts data quality metrics into a `daily_quality_table`."""
    metrics = submissions.groupBy(
        F.col("received_at").cast("date").alias("received_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(count_null_cells(submissions)).alias("null_cell_count"),
        F.count(first_failure(submissions)).alias("invalid_rows"),
    )
    return schedule.for_each_batch(metrics, "daily_quality", table.upsert)


def distinct_claims_log(spark: SparkSession, location: Location) -> EventLog:
    """Return the log of deduplicated claims.

    Only exact duplicates are dropped. Rows differing in any column, such as restatements, are kept.
    """
    return EventLog(spark, location, [*CLAIM_COLUMNS, "received_at"], "received_at")


def start_deduplication(
    claims: DataFrame, log: EventLog, schedule: Schedule
) -> StreamingQuery:
    """Start a query that appends each new claim to a `distinct_claims_log`."""
    return schedule.for_each_batch(
        claims, "distinct_claims", lambda df: log.add(df.distinct())
    )
