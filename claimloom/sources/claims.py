"""Read one claims delivery: a CSV or Parquet file, or a directory of files with the same schema."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from claimloom.errors import ValidationError
from claimloom.functions.csv_text import split_csv_line_sql
from claimloom.sources.deliveries import Deliveries, column_names
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import Table

FORMAT_BY_SUFFIX = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}


def resolve_claims_format(location: Location, file_format: str | None = None) -> str:
    """Return `csv` or `parquet`, from `file_format` if set or the suffix (case-insensitive)."""
    resolved_format = file_format or FORMAT_BY_SUFFIX.get(
        PurePosixPath(location).suffix.lower()
    )
    if resolved_format not in FORMAT_BY_SUFFIX.values():
        suffixes = ", ".join(FORMAT_BY_SUFFIX)
        raise ValidationError(
            f"{location} is not one of {suffixes}", "unsupported_suffix"
        )
    return resolved_format


def read_claims(
    spark: SparkSession,
    location: Location,
    file_format: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read all columns of a delivery, unvalidated. CSV values stay strings, keeping leading zeros.

    CSV is parsed by `Deliveries.rows` and rejected if a line has more fields than the header.
    Set `multiline` if quoted fields contain line breaks; each file is then read by a single task.
    """
    if resolve_claims_format(location, file_format) == "parquet":
        return Table(spark, location).read()
    return _read_csv(spark, location, multiline)


def _read_csv(spark: SparkSession, location: Location, multiline: bool) -> DataFrame:
    delivery = Deliveries.from_files(spark, location, single=True, multiline=multiline)
    non_empty_parts_df = delivery.parts.filter("size > 0")
    headers = (
        non_empty_parts_df.selectExpr(split_csv_line_sql("header_line"))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValidationError(
            f"the parts of {location} have different headers", "mixed_headers"
        )
    column_mapping = column_names(headers[0][0] if headers else [])
    parsed_df = delivery.rows(
        {header: f"field_{i}" for i, header in enumerate(column_mapping)}
    )
    if not parsed_df.filter("too_wide").isEmpty():
        raise ValidationError(
            f"{location} has lines with more fields than its header", "too_wide"
        )
    return parsed_df.drop("file_id", "too_wide").toDF(*column_mapping.values())
