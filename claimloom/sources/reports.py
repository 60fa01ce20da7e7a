"""Read and write the data quality metrics and schema manifest produced by each load."""

import csv
import io
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location

METRICS_FILE = "data_quality_metrics.csv"
MANIFEST_FILE = "feature_store_schema.json"


def write_metrics(
    spark: SparkSession, output_dir: Location, metrics: Mapping[str, float | None]
) -> None:
    """Write metrics as one CSV file with the header `metric,value`."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [("metric", "value"), *metrics.items()]
    )
    filesystem.write_text(spark, f"{output_dir}/{METRICS_FILE}", buffer.getvalue())


def read_metrics(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the metrics file as a DataFrame."""
    return spark.read.csv(
        f"{output_dir}/{METRICS_FILE}", "metric string, value double", header=True
    )


def write_manifest(
    spark: SparkSession, output_dir: Location, tables: Mapping[str, DataFrame]
) -> None:
    """Write the schemas of `tables` as one JSON object: `{table: {column: type}}`."""
    manifest = {name: dict(df.dtypes) for name, df in tables.items()}
    filesystem.write_text(
        spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(manifest, indent=2)
    )


def read_manifest(spark: SparkSession, output_dir: Location) -> DataFrame:
    """Read the manifest as a DataFrame with one row per table column."""
    tables_sql = "from_json(value, 'map<string, map<string, string>>')"
    return (
        spark.read.text(f"{output_dir}/{MANIFEST_FILE}", wholetext=True)
        .selectExpr(f"explode({tables_sql}) AS (table_name, columns)")
        .selectExpr("table_name", "explode(columns) AS (column_name, data_type)")
    )
