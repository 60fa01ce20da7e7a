"""Jobs that validate incoming claims and write them to the landing table as typed Parquet.

They differ in rejection granularity: an invalid row rejects the whole delivery, its file, or only
that row. Dates are parsed as yyyy-MM-dd, or with the first matching `date_formats` entry if given.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import ValidationError
from claimloom.functions.parsing import ISO_TIME, parse_time_sql
from claimloom.operators.joins import Lookup, size_stats, lookup_join
from claimloom.quality.deliveries import check_headers, validate_deliveries
from claimloom.quality.metrics import quality_metrics, row_totals
from claimloom.quality.validation import (
    check_claims,
    validate_batches,
    split_valid,
    cast_claims,
)
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources.claims import resolve_claims_format, read_claims
from claimloom.sources.deliveries import Deliveries, column_names
from claimloom.sources.filesystem import Location, qualify_path
from claimloom.sources.reports import write_metrics
from claimloom.sources.tables import Table, replace_atomically
from claimloom.workspace import (
    run_concurrently,
    scratch_scope,
    materialize,
    materialize_and_aggregate,
)

REJECTED_FILES = "rejected_files"
REJECTED_DELIVERIES = "rejected_deliveries"

# Metadata columns that record each row's source. File columns with conflicting names are renamed.
_SOURCE_METADATA_COLUMNS = ("file_id", "too_wide", "submission_id", "batch_id")


class _ValidationResult(NamedTuple):
    """Typed rows from accepted deliveries, and the first failure of each rejected delivery."""

    accepted: DataFrame
    rejections: DataFrame


@scratch_scope()
def ingest_claims(
    spark: SparkSession,
    source: Location,
    landing: Location,
    outputs: Location,
    file_format: str | None = None,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest one CSV or Parquet delivery, write its quality metrics, and return the landing table.

    Nothing is written if any check fails. A Parquet delivery that is already at the landing
    location is not rewritten.
    """
    in_place = qualify_path(spark, source) == qualify_path(spark, landing)
    if in_place and resolve_claims_format(source, file_format) != "parquet":
        raise ValidationError(
            "only Parquet can be landed in place", "unsupported_suffix"
        )
    claims = cast_claims(
        read_claims(spark, source, file_format, multiline), date_formats
    )
    totals = check_claims(claims, row_totals(claims))
    landed_claims = (
        claims if in_place else Table(spark, landing).replace(claims, plain=True)
    )
    write_metrics(spark, outputs, quality_metrics(landed_claims, **totals))
    return landed_claims


@scratch_scope()
def ingest_files(
    spark: SparkSession,
    source: Location | Deliveries,
    landing: Location,
    outputs: Location,
    date_formats: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Ingest the valid CSV files in a directory and return the claims with their `file_id`.

    Writes quality metrics and the `rejected_files` table (the first failure per rejected file) to
    `outputs`. Extra columns, if kept, are matched by exact name and are null where a file lacks
    them. They remain strings, except `received_at`, which is parsed as yyyy-MM-dd HH:mm:ss (null
    if parsing fails).
    """
    result = _validate_files(spark, source, date_formats, keep_extra_columns)
    return _write_to_landing(result, landing, outputs, REJECTED_FILES)


@scratch_scope()
def consolidate_deliveries(
    spark: SparkSession,
    files: Location | Deliveries,
    submissions: Location,
    landing: Location,
    outputs: Location,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest CSV files and Parquet submission batches into one claims table and return it.

    Each file and each `batch_id` is accepted or rejected as a whole. Rows keep their `file_id`, or
    their `submission_id` and `batch_id`, and all extra columns as in `ingest_files`. Writes quality
    metrics and the `rejected_deliveries` table to `outputs`.
    """
    submitted_claims = Table(spark, submissions).read()
    steps = [
        lambda: _validate_files(
            spark, files, date_formats, True, beside=submitted_claims.columns
        ),
        lambda: _validate_batches(submitted_claims, date_formats),
    ]
    combined_dfs = (
        files_df.unionByName(batches_df, allowMissingColumns=True)
        for files_df, batches_df in zip(*run_concurrently(spark, steps))
    )
    return _write_to_landing(
        _ValidationResult(*combined_dfs), landing, outputs, REJECTED_DELIVERIES
    )


def ingest_with_quarantine(
    submissions: DataFrame, landing: Location, quarantine: Location
) -> tuple[DataFrame, DataFrame]:
    """Ingest valid rows, quarantine invalid rows with failure reasons, and return both tables."""
    spark = submissions.sparkSession
    valid, invalid = split_valid(submissions)
    landing_table = Table(spark, landing)
    quarantine_table = Table(spark, quarantine)
    replace_atomically({landing_table: valid, quarantine_table: invalid})
    return landing_table.read(), quarantine_table.read()


def _validate_files(
    spark: SparkSession,
    source: Location | Deliveries,
    date_formats: Sequence[str],
    keep_extra_columns: bool,
    beside: Sequence[str] = (),
) -> _ValidationResult:
    """Validate CSV files. `beside` lists the columns of data to be unioned with the result."""
    deliveries = (
        source
        if isinstance(source, Deliveries)
        else Deliveries.from_files(spark, source)
    )
    headers = list(CLAIM_COLUMNS)
    if keep_extra_columns:
        valid_header_files = check_headers(deliveries.parts).filter("missing_count = 0")
        headers += deliveries.header_names(valid_header_files)
    column_map = column_names(
        headers,
        _SOURCE_METADATA_COLUMNS,
        keep=set(beside).difference(_SOURCE_METADATA_COLUMNS),
    )
    # Materialize so the expensive parsing step runs once. Unparseable values are null from here on.
    rows = materialize(cast_claims(deliveries.rows(column_map), date_formats))
    file_results = validate_deliveries(deliveries.parts, rows)
    file_results, size = materialize_and_aggregate(
        file_results, size_stats(file_results.select("file_id"))
    )

    valid_file_ids = file_results.filter("accepted").select("file_id")
    accepted = Lookup(valid_file_ids, ["file_id"], size).join(
        rows.drop("too_wide"), "semi"
    )
    if keep_extra_columns:
        unused_headers = set(column_map).difference(
            CLAIM_COLUMNS, deliveries.header_names(valid_file_ids)
        )
        accepted = accepted.drop(*(column_map[header] for header in unused_headers))
    if "received_at" in accepted.columns:
        received_at = F.expr(parse_time_sql("received_at", [ISO_TIME]))
        accepted = accepted.withColumn("received_at", received_at)
    return _ValidationResult(
        accepted, file_results.filter("NOT accepted").drop("accepted")
    )


def _validate_batches(
    submissions: DataFrame, date_formats: Sequence[str]
) -> _ValidationResult:
    rows = materialize(cast_claims(submissions, date_formats))
    rejections = materialize(
        validate_batches(rows).filter("NOT accepted").drop("accepted")
    )
    # Wrap the join key in a struct to make the join null-safe.
    batch_key = F.struct("batch_id").alias("_batch")
    accepted = lookup_join(
        rows.select("*", batch_key), rejections.select(batch_key), ["_batch"], "anti"
    )
    return _ValidationResult(accepted.drop("_batch"), rejections)


def _write_to_landing(
    result: _ValidationResult, landing: Location, outputs: Location, report_name: str
) -> DataFrame:
    spark = result.accepted.sparkSession

    def write_claims() -> DataFrame:
        observation = Observation()
        observed_claims = result.accepted.observe(
            observation, *row_totals(result.accepted)
        )
        landed_claims = Table(spark, landing).replace(observed_claims, plain=True)
        write_metrics(spark, outputs, quality_metrics(landed_claims, **observation.get))
        return landed_claims

    def write_rejections() -> DataFrame:
        return Table(spark, f"{outputs}/{report_name}").replace(
            result.rejections, plain=True
        )

    return run_concurrently(spark, [write_claims, write_rejections])[0]
