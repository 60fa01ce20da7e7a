"""Convenience wrappers for running the batch jobs against a data directory.

Each writes to a new scratch directory, then reads back and returns its output. To persist results
after the application exits, call the underlying job with explicit output locations.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.features.compute import compute_long_features
from claimloom.features.point_in_time import month_ends
from claimloom.plans.backfill import backfill_snapshots
from claimloom.plans.build import build_store, refresh_store
from claimloom.plans.corrections import (
    apply_adjustments,
    keep_latest_versions,
    merge_adjustments,
)
from claimloom.plans.ingest import ingest_claims, ingest_with_quarantine
from claimloom.plans.migrate import migrate_store, read_migrated_rows
from claimloom.plans.publish import SECRET_CONFIG_KEY, export_deidentified, publish_runs
from claimloom.schema import CLAIMS_SOURCE
from claimloom.sources.reports import read_manifest, read_metrics, write_manifest
from claimloom.sources.tables import Snapshots, Table, load_table, table_path
from claimloom.store.storage import FeatureStore
from claimloom.workspace import scratch_folder, scratch_scope


def ingest_claims_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest a Parquet delivery and return its quality metrics."""
    base_dir = scratch_folder(spark, "ingest")
    ingest_claims(
        spark,
        table_path(data_dir, "claims"),
        f"{base_dir}/claims",
        f"{base_dir}/outputs",
    )
    return read_metrics(spark, f"{base_dir}/outputs")


def quarantine_invalid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid submissions and return the quarantined rows with their invalid columns."""
    base_dir = scratch_folder(spark, "quarantine")
    submissions = load_table(spark, data_dir, "submitted_claims")
    _, quarantine = ingest_with_quarantine(
        submissions, f"{base_dir}/claims", f"{base_dir}/quarantine"
    )
    return quarantine.select("submission_id", "batch_id", "claim_id", "bad_columns")


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the claims and return its features table."""
    base_dir = scratch_folder(spark, "build")
    claims_path = table_path(data_dir, "claims")
    return build_store(
        spark, claims_path, f"{base_dir}/store", f"{base_dir}/outputs"
    ).features


def build_feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the claims and return its lineage table."""
    store_dir = scratch_folder(spark, "store")
    return build_store(spark, table_path(data_dir, "claims"), store_dir).lineage


def schema_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the schema manifest (one row per column) without building the store."""
    output_dir = scratch_folder(spark, "manifest")
    claims = load_table(spark, data_dir, "claims")
    # All feature selections share a schema, and this one can be planned without scanning claims.
    features = compute_long_features(claims, selection={"member": ["age"]})
    write_manifest(spark, output_dir, {"features": features, CLAIMS_SOURCE: claims})
    return read_manifest(spark, output_dir)


def replace_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a rebuild interrupted between the feature and lineage writes.

    Returns the final features, each with its lineage row count.
    """
    claims_path = table_path(data_dir, "claims")
    store = FeatureStore(spark, scratch_folder(spark, "store"))
    initial_as_of = date(2026, 5, 31)
    rebuild_as_of = date(2026, 8, 31)
    build_store(spark, claims_path, store.location, as_of=initial_as_of)
    with scratch_scope():
        store.draft().write_features(
            compute_long_features(spark.read.parquet(claims_path), rebuild_as_of)
        )
    build_store(spark, claims_path, store.location, as_of=rebuild_as_of)

    version = store.current()
    lineage_counts = version.lineage.groupBy("feature_id").agg(
        F.count("*").alias("lineage_rows")
    )
    return version.features.join(lineage_counts, "feature_id", "left").fillna(
        {"lineage_rows": 0}
    )


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store, refresh it with adjusted claims, and return the changed feature rows."""
    store_dir = scratch_folder(spark, "store")
    build_store(spark, table_path(data_dir, "claims"), store_dir)
    with scratch_scope():
        landing_table = Table(spark, scratch_folder(spark, "claims"))
        adjustments = load_table(spark, data_dir, "claim_adjustments")
        landing_table.replace(
            apply_adjustments(load_table(spark, data_dir, "claims"), adjustments)
        )
        return refresh_store(spark, landing_table.location, store_dir).changes


def migrate_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate archived runs to a new store and return its features with old IDs and lineage."""
    source_paths = (
        table_path(data_dir, name) for name in ("stored_features", "stored_lineage")
    )
    return read_migrated_rows(
        migrate_store(spark, *source_paths, scratch_folder(spark, "store"))
    )


def merge_claim_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the adjustments into a copy of the claims table and return the result."""
    landing = scratch_folder(spark, "merge")
    Table(spark, landing).replace(load_table(spark, data_dir, "claims"))
    return merge_adjustments(load_table(spark, data_dir, "claim_adjustments"), landing)


def latest_claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each claim and return its timestamp, amounts and row count."""
    claims = load_table(spark, data_dir, "claims")
    latest = keep_latest_versions(claims, scratch_folder(spark, "latest"))
    return latest.select(
        "claim_id", "received_at", "allowed_amount", "paid_amount", "row_count"
    )


def backfill_member_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return twelve month-end snapshots of the member features."""
    location = scratch_folder(spark, "snapshots")
    dates = month_ends(date(2025, 6, 30), date(2026, 5, 31))
    backfill_snapshots(load_table(spark, data_dir, "claims"), location, dates)
    return Snapshots(spark, location).read()


def publish_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every archived run into an empty serving table and return that table."""
    features = load_table(spark, data_dir, "stored_features")
    return publish_runs(features, scratch_folder(spark, "serving"))


def deidentify_claims(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Export and return claims with IDs tokenized and dates generalized to years.

    Fails unless a secret is passed in or set in the session config.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, "")
    claims = load_table(spark, data_dir, "claims")
    return export_deidentified(claims, scratch_folder(spark, "export"), secret)
