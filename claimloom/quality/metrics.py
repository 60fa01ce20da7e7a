"""Table-level data quality metrics for raw or validated claims."""

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.parsing import finite_or_null_sql, parse
from claimloom.functions.quoting import quote_identifier
from claimloom.schema import ID_COLUMNS

# 2^14 registers give a standard error of 0.8% with a 16 KB sketch.
SKETCH_PRECISION = 14
# A large scan produces too many sketches for one task, so pre-merge them into this many buckets.
SKETCH_MERGE_BUCKETS = 256

_RATES = {"denial_rate": "denial_flag", "readmission_rate": "readmission_30d"}


def count_null_cells(df: DataFrame) -> Column:
    """Return an expression that counts the null or NaN values in each row."""
    conditions = []
    for name, data_type in df.dtypes:
        conditions.append(f"{quote_identifier(name)} IS NULL")
        if data_type in ("float", "double"):
            conditions.append(f"isnan({quote_identifier(name)})")
    return F.expr(" + ".join(f"int({condition})" for condition in conditions))


def measure_quality(claims: DataFrame) -> DataFrame:
    """Return nine (`metric`, `value`) rows: row, distinct, duplicate and null counts, and rates."""
    metrics = quality_metrics(claims)
    columns = {
        "metric": list(metrics),
        "value": pa.array(metrics.values(), pa.float64()),
    }
    return claims.sparkSession.createDataFrame(pa.table(columns))


def row_totals(claims: DataFrame) -> list[Column]:
    """Return aggregates that can be computed during any claims scan for `quality_metrics`."""
    dtypes = dict(claims.dtypes)

    def average_flag(flag: str) -> Column:
        is_string = dtypes[flag] == "string"
        return F.avg(
            parse(flag, "double")
            if is_string
            else F.expr(finite_or_null_sql(f"double({flag})"))
        )

    return [
        F.count("*").alias("rows"),
        F.count("claim_id").alias("identified"),
        F.sum(count_null_cells(claims)).alias("null_cells"),
        *(average_flag(flag).alias(rate) for rate, flag in _RATES.items()),
    ]


def quality_metrics(
    claims: DataFrame, **stats: float | None
) -> dict[str, float | None]:
    """Return the nine quality metrics by name, computing only the aggregates missing from `stats`.

    `stats` may hold precomputed `row_totals` and distinct counts keyed by ID column name.
    """
    # Each distinct count scans only its own column. In a single aggregation they would share a hash
    # table with five times the rows, which takes nearly twice as long.
    agg_groups = [
        [F.count_distinct(name).alias(name)] for name in ID_COLUMNS if name not in stats
    ]
    if "rows" not in stats:
        agg_groups.append(row_totals(claims))
    if agg_groups:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        for row in reduce(
            union_by_name, [claims.agg(*exprs) for exprs in agg_groups]
        ).collect():
            stats |= {
                name: value for name, value in row.asDict().items() if value is not None
            }
    # Null claim IDs count as one distinct value, so those rows are duplicates of each other.
    distinct_claim_count = stats["claim_id"] + (stats["identified"] < stats["rows"])
    metrics = {
        "row_count": stats["rows"],
        **{f"{name}_unique_count": stats[name] for name in ID_COLUMNS},
        "duplicate_claim_id_count": stats["rows"] - distinct_claim_count,
        "null_cell_count": stats.get("null_cells") or 0,
        **{rate: stats.get(rate) for rate in _RATES},
    }
    return {
        name: None if value is None else float(value) for name, value in metrics.items()
    }


def estimate_distinct_ids(claims: DataFrame) -> DataFrame:
    """Estimate the four distinct ID counts in a single scan, without shuffling the IDs.

    Returns `metric` and `estimate` columns.
    """
    sketches = (
        claims.select(
            *ID_COLUMNS, (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("merger")
        )
        .groupBy("merger")
        .agg(*(F.expr(distinct_sketch_sql(name)).alias(name) for name in ID_COLUMNS))
    )
    estimates = {
        f"{name}_unique_count": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ID_COLUMNS
    }
    return _unpivot_metrics(sketches, estimates, "estimate", "bigint")


def distinct_sketch_sql(column: str) -> str:
    """Return a SQL aggregate that builds a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    hash_sql = f"CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END"
    return f"hll_sketch_agg({hash_sql}, {SKETCH_PRECISION})"


def _unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, str], value_column: str, data_type: str
) -> DataFrame:
    wide_df = df.selectExpr(
        *(f"{data_type}({sql}) AS {name}" for name, sql in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metric", value_column)
