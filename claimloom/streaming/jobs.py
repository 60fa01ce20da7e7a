"""End-to-end streaming jobs that read from a source location and write to a target location.

Each runs until its schedule ends or one of its queries fails, and returns its output table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimloom import schema
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import Table
from claimloom.store.runs import select_latest_run
from claimloom.store.storage import FeatureStore
from claimloom.streaming import features, intake
from claimloom.streaming.adjustments import ServiceLedger, start_adjustments
from claimloom.streaming.runtime import Schedule, await_all
from claimloom.streaming.serving import response_log, start_serving


class StreamLocations(NamedTuple):
    """A job's source and target locations, plus the base table that some jobs require."""

    source: Location
    target: Location
    base: Location | None = None

    def require_base(self) -> Location:
        """Return the base location, or raise `ValueError` if it is not set."""
        if self.base is None:
            raise ValueError("this job needs a base location")
        return self.base


def ingest(spark: SparkSession, at: StreamLocations, schedule: Schedule) -> DataFrame:
    """Split submissions into the `claims` and `quarantine` tables, and return `claims`."""
    submissions = schedule.read(spark, at.source, schema.SUBMISSIONS_SCHEMA)
    landing_path = f"{at.target}/claims"
    quarantine_path = f"{at.target}/quarantine"
    await_all(
        *intake.start_ingest(submissions, landing_path, quarantine_path, schedule)
    )
    return spark.read.parquet(landing_path)


def daily_quality(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Maintain daily data quality metrics for submissions."""
    submissions = schedule.read(spark, at.source, schema.SUBMISSIONS_SCHEMA)
    table = intake.daily_quality_table(spark, at.target)
    await_all(intake.start_daily_quality(submissions, table, schedule))
    return table.read()


def deduplicate(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Drop exact duplicates from the claims stream."""
    claims = schedule.read(spark, at.source, schema.CLAIMS_SCHEMA)
    log = intake.distinct_claims_log(spark, at.target)
    await_all(intake.start_deduplication(claims, log, schedule))
    return log.read()


def member_features(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Maintain utilization features per member."""
    claims = schedule.read(spark, at.source, schema.CLAIMS_SCHEMA)
    table = features.member_table(spark, at.target)
    await_all(features.start_member_features(claims, table, schedule))
    return table.read()


def provider_rates(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Maintain monthly rates per provider."""
    claims = schedule.read(spark, at.source, schema.CLAIMS_SCHEMA)
    table = features.provider_month_table(spark, at.target)
    await_all(features.start_provider_rates(claims, table, schedule))
    return table.read()


def emergency_alerts(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Maintain alerts for frequent ER visits."""
    claims = schedule.read(spark, at.source, schema.CLAIMS_SCHEMA)
    table = features.alert_table(spark, at.target)
    await_all(features.start_emergency_alerts(claims, table, schedule))
    return table.read()


def serve(spark: SparkSession, at: StreamLocations, schedule: Schedule) -> DataFrame:
    """Serve requests from the base location: a feature store or a Parquet archive of its runs."""
    requests = schedule.read(spark, at.source, schema.REQUESTS_SCHEMA)
    store = FeatureStore(spark, at.require_base())
    log = response_log(spark, at.target)

    def load_latest_features() -> DataFrame:
        if store.exists():
            return store.current().features
        return select_latest_run(Table(spark, store.location).read())

    await_all(start_serving(requests, load_latest_features, log, schedule))
    return log.read()


def apply_adjustments(
    spark: SparkSession, at: StreamLocations, schedule: Schedule
) -> DataFrame:
    """Maintain service frequency and cost, initialized from the claims at the base location."""
    adjustments = schedule.read(spark, at.source, schema.ADJUSTMENTS_SCHEMA)
    ledger = ServiceLedger(Table(spark, at.require_base()).read(), at.target)
    await_all(start_adjustments(adjustments, ledger, schedule))
    return ledger.read()


StreamJob = Callable[[SparkSession, StreamLocations, Schedule], DataFrame]

STREAM_JOBS: dict[str, StreamJob] = {
    "ingest": ingest,
    "daily-quality": daily_quality,
    "deduplicate": deduplicate,
    "member-features": member_features,
    "provider-rates": provider_rates,
    "emergency-alerts": emergency_alerts,
    "serve": serve,
    "adjustments": apply_adjustments,
}
