"""Convenience wrappers that run the streaming jobs on a data directory.

Each streams all available data from an input table, writes to a new scratch directory, and returns
the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources.tables import table_path
from claimloom.streaming import jobs
from claimloom.streaming.runtime import Schedule
from claimloom.workspace import scratch_folder


def stream_ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid submissions, quarantine the rest, and return the ingested claims."""
    claims = _run_available_now(
        spark, jobs.ingest, table_path(data_dir, "submitted_claims")
    )
    return claims.select("submission_id", *CLAIM_COLUMNS)


def stream_daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null cells and invalid rows in each day's submissions."""
    return _run_available_now(
        spark, jobs.daily_quality, table_path(data_dir, "submitted_claims")
    )


def stream_distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims with exact duplicates removed."""
    return _run_available_now(spark, jobs.deduplicate, table_path(data_dir, "claims"))


def stream_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute utilization features per member."""
    return _run_available_now(
        spark, jobs.member_features, table_path(data_dir, "claims")
    )


def stream_provider_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial, readmission and adverse event rates per provider and service month."""
    return _run_available_now(
        spark, jobs.provider_rates, table_path(data_dir, "claims")
    )


def stream_frequent_er_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for members with at least three ER visit days in a 30-day window."""
    return _run_available_now(
        spark, jobs.emergency_alerts, table_path(data_dir, "claims")
    )


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve feature requests from the latest run and return the response log."""
    source = table_path(data_dir, "feature_requests")
    log = _run_available_now(
        spark, jobs.serve, source, table_path(data_dir, "stored_features")
    )
    return log.select("request_id", "outcome", "feature_id", "feature_value")


def stream_apply_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and average cost per service after applying the adjustments stream."""
    source = table_path(data_dir, "claim_adjustments")
    base = table_path(data_dir, "claims")
    return _run_available_now(spark, jobs.apply_adjustments, source, base)


def _run_available_now(
    spark: SparkSession, job: jobs.StreamJob, source: str, base: str | None = None
) -> DataFrame:
    scratch_dir = scratch_folder(spark, "stream")
    locations = jobs.StreamLocations(source, f"{scratch_dir}/output", base)
    return job(spark, locations, Schedule(f"{scratch_dir}/checkpoint"))
