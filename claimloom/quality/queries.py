"""Convenience wrappers for running validation and quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.quality import profiles
from claimloom.quality.deliveries import check_headers, validate_deliveries
from claimloom.quality.metrics import estimate_distinct_ids, measure_quality
from claimloom.quality.validation import count_violations, validate_batches
from claimloom.sources.deliveries import Deliveries
from claimloom.sources.tables import load_table


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required claim columns missing from each archived file's header."""
    return check_headers(load_table(spark, data_dir, "claim_files"))


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion of the archived files and return each file's status and failure reason."""
    deliveries = Deliveries.from_tables(
        load_table(spark, data_dir, "claim_files"),
        load_table(spark, data_dir, "claim_file_lines"),
    )
    return validate_deliveries(deliveries.parts, deliveries.rows())


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted claims that violate each validation rule."""
    return count_violations(load_table(spark, data_dir, "submitted_claims"))


def validate_claim_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted batch's validation status and first failed check, if any."""
    return validate_batches(load_table(spark, data_dir, "submitted_claims"))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine quality metrics for the submitted claims, before validation."""
    return measure_quality(load_table(spark, data_dir, "submitted_claims"))


def approx_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast approximate distinct counts of claims, members, providers and service codes."""
    return estimate_distinct_ids(load_table(spark, data_dir, "claims"))


def claims_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each submitted column: null count, distinct count, mode and maximum length."""
    return profiles.profile_columns(load_table(spark, data_dir, "submitted_claims"))


def claim_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consistency violations in the ingested claims that validation does not catch."""
    return profiles.count_contradictions(load_table(spark, data_dir, "claims"))


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim IDs with multiple rows, whether exact duplicates or restatements."""
    return profiles.repeated_claims(load_table(spark, data_dir, "claims"))


def double_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under more than one claim ID."""
    return profiles.repeated_services(load_table(spark, data_dir, "claims"))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or spacing variants that split one member, provider or service across IDs."""
    return profiles.misspelt_ids(load_table(spark, data_dir, "claims"))
