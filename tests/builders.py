"""Builders for small test tables. All people, providers and claims are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimloom import schema

DEFAULT_CLAIM = {
    "claim_id": "c1",
    "member_id": "m1",
    "provider_id": "p1",
    "service_code": "99001",
    "service_date": date(2026, 1, 15),
    "member_birth_date": date(1980, 1, 1),
    "provider_specialty": "Lab",
    "allowed_amount": 100.0,
    "paid_amount": 0.0,
    "days_supply": 0,
    "place_of_service": "OFFICE",
    "diagnosis_code": "Z00",
    "procedure_code": "X",
    "claim_status": "PAID",
    "denial_flag": 0,
    "readmission_30d": 0,
    "adverse_event_flag": 0,
    "referring_provider_id": None,
    "quality_score_cms": 4.0,
    "risk_score": 1.0,
    "clinical_appropriateness": "appropriate",
    "received_at": datetime(2026, 1, 20, 12),
}
FEATURES_SCHEMA = ", ".join(f"{name} string" for name in schema.FEATURE_COLUMNS)
LINEAGE_SCHEMA = ", ".join(f"{name} string" for name in schema.LINEAGE_COLUMNS)
HEADER = ",".join(schema.CLAIM_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Mapping | tuple], columns: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema, such as `id int, name string`."""
    fields = [column.split() for column in columns.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        (
            dict(zip(arrow_schema.names, row, strict=True))
            if isinstance(row, tuple)
            else row
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], columns: str
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def claim(**changes) -> dict:
    """Return the default landed claim with the given field overrides."""
    return {**DEFAULT_CLAIM, **changes}


def make_claims_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of landed claims."""
    return make_df(spark, rows, schema.CLAIMS_SCHEMA)


def make_adjustment(adjustment_id: int, is_void: bool = False, **changes) -> dict:
    """Build an adjustment from the default claim with the given field overrides."""
    return claim(adjustment_id=adjustment_id, is_void=is_void, **changes)


def stringify_claim(row: Mapping) -> dict:
    """Return a copy of the row with its claim columns cast to strings, preserving nulls."""
    string_values = {
        name: None if row[name] is None else str(row[name])
        for name in schema.CLAIM_COLUMNS
    }
    return {**row, **string_values}


def make_submission(submission_id: int = 1, batch_id: int = 1, **changes) -> dict:
    """Build a submission from the default claim with the given field overrides."""
    return stringify_claim(
        claim(submission_id=submission_id, batch_id=batch_id, **changes)
    )


def submissions(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of submitted claims."""
    return make_df(spark, rows, schema.SUBMISSIONS_SCHEMA)


def make_csv_line(columns: Iterable[str] = schema.CLAIM_COLUMNS, **changes) -> str:
    """Format the default claim as a CSV line. Overrides are inserted verbatim, without escaping."""
    row = claim(**changes)
    return ",".join("" if row.get(name) is None else str(row[name]) for name in columns)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
