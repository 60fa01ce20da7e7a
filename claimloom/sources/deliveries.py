"""Parse delivered CSV files using each file's own header.

Each header is resolved once to the positions of the requested columns, which are attached to the
file's lines. One job can therefore read any mix of layouts, and no task needs a whole file.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import ValidationError
from claimloom.functions.csv_text import split_csv_line_sql, null_if_missing_sql
from claimloom.operators.joins import lookup_join
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources import filesystem, inbox
from claimloom.sources.filesystem import Location
from claimloom.workspace import materialize_and_aggregate

# Headers with more distinct column names than this are treated as malformed.
MAX_COLUMNS = 2000


def is_csv(file_name: Column) -> Column:
    """Return whether a file name ends in `.csv` (case-insensitive)."""
    return F.lower(file_name).endswith(inbox.CSV_SUFFIX)


@dataclass(frozen=True)
class Deliveries:
    """Text files with a header line. A large delivery may consist of several part files.

    `parts` has one row per physical file: `part_id`, the `file_id` and `file_name` of its delivery,
    `header_line`, `size` and `is_csv`. `with_lines` takes rows with a `part_id` and `size` and
    expands them to one row per non-empty line after the header, added as `line_text`.
    """

    parts: DataFrame
    with_lines: Callable[[DataFrame], DataFrame]

    @classmethod
    def from_tables(cls, files_df: DataFrame, lines_df: DataFrame) -> Self:
        """Load deliveries from archive tables with one row per file and one row per data line."""
        parts_df = files_df.selectExpr(
            "file_id AS part_id",
            "file_id",
            "file_name",
            "header_line",
            "bigint(NULL) AS size",
        )
        non_empty_lines_df = lines_df.selectExpr(
            "file_id AS part_id", "line_text"
        ).filter("line_text != ''")
        return cls(
            parts_df.withColumn("is_csv", is_csv(F.col("file_name"))),
            partial(lookup_join, non_empty_lines_df, on=["part_id"], how="inner"),
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        location: Location,
        single: bool = False,
        multiline: bool = False,
    ) -> Self:
        """Discover the deliveries under a directory, using their relative paths as IDs.

        If `single` is set, treat the location as one CSV delivery regardless of its name.
        """
        listing_df = inbox.list_parts(spark, location, single, multiline)
        flagged_df = listing_df.withColumn(
            "is_csv", is_csv(F.col("file_name")) | F.lit(single)
        )
        parts_df, total_bytes = materialize_and_aggregate(flagged_df, F.sum("size"))
        root = filesystem.qualify_path(spark, location)
        return cls(
            parts_df, partial(inbox.read_lines, root, total_bytes or 0, multiline)
        )

    def header_names(self, file_ids_df: DataFrame | None = None) -> list[str]:
        """Return distinct header names ordered by position, optionally limited to `file_ids_df`."""
        parts_df = (
            self.parts
            if file_ids_df is None
            else self.parts.join(file_ids_df, "file_id", "semi")
        )
        names_df = parts_df.filter("is_csv").selectExpr(
            f"posexplode({split_csv_line_sql('header_line')})"
        )
        name_positions = (
            names_df.groupBy("col").agg(F.min("pos").alias("pos")).take(MAX_COLUMNS + 1)
        )
        if len(name_positions) > MAX_COLUMNS:
            raise ValidationError(
                f"the headers name over {MAX_COLUMNS} columns", "too_wide"
            )
        return [
            name for _, name in sorted((row.pos, row.col) for row in name_positions)
        ]

    def rows(
        self, columns: Iterable[str] | Mapping[str, str] = CLAIM_COLUMNS
    ) -> DataFrame:
        """Parse each non-empty CSV line into `file_id`, `too_wide` and the string `columns`.

        Fields are matched by exact header name, using the first of any duplicates; pass a mapping
        to rename them. A value is null if the header lacks the column, the line has too few fields,
        or the field is a null marker. `too_wide` flags lines with more fields than their header.
        """
        column_mapping = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        names_col = F.col("names")
        layouts_df = (
            self.parts.filter("is_csv")
            .withColumn("names", F.expr(split_csv_line_sql("header_line")))
            .select(
                "part_id",
                "size",
                "file_id",
                F.size(names_col).alias("width"),
                F.transform(
                    F.lit(list(column_mapping)).cast("array<string>"),
                    lambda name: F.array_position(names_col, name).cast("int") - 1,
                ).alias("positions"),
            )
        )
        field_exprs = [
            null_if_missing_sql(f"get(fields, positions[{i}])")
            for i in range(len(column_mapping))
        ]
        # A single lambda splits each line once and keeps the generated code small enough to compile.
        projection_sql = (
            f"fields -> struct({', '.join(['size(fields) > width', *field_exprs])})"
        )
        return (
            self.with_lines(layouts_df)
            .selectExpr(
                "file_id",
                f"inline(transform(array({split_csv_line_sql('line_text')}), {projection_sql}))",
            )
            .toDF("file_id", "too_wide", *column_mapping.values())
        )


def column_names(
    headers: Iterable[str],
    reserved_names: Iterable[str] = (),
    keep: Collection[str] = (),
) -> dict[str, str]:
    """Map each header name to a unique column name, appending underscores on collision.

    Spark column names are case-insensitive. When headers differ only by case, one listed in `keep`
    retains its name; otherwise the lowercase variant takes precedence.
    """
    used_names = {name.lower() for name in ("", *reserved_names, *keep)}
    column_mapping = {header: header for header in headers}
    for header in sorted(column_mapping.keys() - keep, reverse=True):
        while column_mapping[header].lower() in used_names:
            column_mapping[header] += "_"
        used_names.add(column_mapping[header].lower())
    return column_mapping
