"""File-level validation of deliveries. Each file is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.csv_text import split_csv_line_sql
from claimloom.quality.validation import (
    MISSING_COLUMNS,
    NO_ROWS,
    describe_failure,
    first_failure,
)
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources.deliveries import is_csv


def check_headers(files: DataFrame) -> DataFrame:
    """Return the count and names of the claim columns missing from each file's `header_line`."""
    return files.select("file_id", _missing_columns().alias("missing")).selectExpr(
        "file_id",
        "size(missing) AS missing_count",
        "array_join(missing, ',') AS missing_columns",
    )


def validate_deliveries(parts: DataFrame, rows: DataFrame) -> DataFrame:
    """Validate each delivery, given the `parts` and `rows` of a `Deliveries` instance.

    Returns one row per delivery with `file_id`, `file_name`, `row_count`, `accepted`, and the first
    failure as `failed_check` and `failed_column`. The file name is checked first, then the header,
    the row count and width, and the field values.
    """
    header_summary = parts.groupBy("file_id", "file_name").agg(
        F.max(F.array_join(_missing_columns(), ",")).alias("missing")
    )
    row_summary = rows.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.max("too_wide").alias("too_wide"),
        F.min(first_failure(rows)).alias("bad_row"),
    )

    def build_failure(check: str, column: Column | None = None) -> Column:
        failed_column = F.lit(column).cast("string")
        return F.struct(
            F.lit(check).alias("failed_check"), failed_column.alias("failed_column")
        )

    failure_expr = (
        F.when(~is_csv(F.col("file_name")), build_failure("unsupported_suffix"))
        .when(F.col("missing") != "", build_failure(MISSING_COLUMNS, F.col("missing")))
        .when(F.col("row_count").isNull(), build_failure(NO_ROWS))
        .when(F.col("too_wide"), build_failure("too_wide"))
        .when(
            F.col("bad_row").isNotNull(), F.struct(*describe_failure(F.col("bad_row")))
        )
    )
    return (
        header_summary.join(row_summary, "file_id", "left")
        .withColumn("failure", failure_expr)
        .selectExpr(
            "file_id",
            "file_name",
            "coalesce(row_count, 0) AS row_count",
            "failure IS NULL AS accepted",
            "failure.*",
        )
    )


def _missing_columns() -> Column:
    return F.array_except(
        F.lit(sorted(CLAIM_COLUMNS)), F.expr(split_csv_line_sql("header_line"))
    )
