"""Data profiling reports for investigating the quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.functions.quoting import quote_identifier
from claimloom.operators.joins import lookup_join
from claimloom.operators.versions import most_frequent
from claimloom.schema import CLAIM_COLUMNS
from claimloom.workspace import materialize

# Row-level consistency checks, as SQL conditions that are true on a violation.
ROW_CONSISTENCY_CHECKS = {
    "flag_not_binary": (
        "denial_flag NOT IN (0, 1) OR readmission_30d NOT IN (0, 1) "
        "OR adverse_event_flag NOT IN (0, 1)"
    ),
    "status_mismatch": "claim_status = if(denial_flag = 0, 'DENIED', 'PAID')",
    "service_before_birth": "service_date < member_birth_date",
    "service_after_receipt": "service_date > date(received_at)",
    "paid_out_of_range": "paid_amount NOT BETWEEN 0 AND allowed_amount",
    "negative_supply": "days_supply < 0",
}


def profile_columns(
    table: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Profile each column as a string: null count, distinct count, mode and maximum length."""
    string_casts = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    value_counts = (
        table.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .agg(F.count("*").alias("cells"))
    )
    # Placeholder rows keep every column in the report when the table is empty.
    placeholders = table.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position", "string(NULL) AS value", "0L AS cells"
    )
    return (
        value_counts.unionByName(placeholders)
        .groupBy(F.get(F.lit(list(columns)), F.col("position")).alias("column_name"))
        .agg(
            F.expr("sum(if(value IS NULL, cells, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
            most_frequent("value", "cells").alias("top_value"),
            F.expr("max(if(value IS NULL, 0, cells))").alias("top_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def count_contradictions(claims: DataFrame) -> DataFrame:
    """Count the rows and members that fail each consistency check not enforced by validation."""
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in ROW_CONSISTENCY_CHECKS.items()
    }
    count_exprs["birth_date_conflict"] = (
        "if(min(member_birth_date) < max(member_birth_date), count(*), 0)"
    )
    violations_by_member = claims.groupBy("member_id").agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    report_sql = ", ".join(
        f"struct('{name}', coalesce(sum({name}), 0), count_if({name} > 0))"
        for name in count_exprs
    )
    return violations_by_member.selectExpr(f"array({report_sql}) AS report").selectExpr(
        "inline(report) AS (check_name, violations, members)"
    )


def repeated_claims(claims: DataFrame) -> DataFrame:
    """Return duplicate claim IDs with their row, version and member counts and allowed amounts.

    `versions` is 1 for exact duplicates.
    """
    # Find the duplicate IDs first so that full rows are compared only for that small subset.
    duplicate_ids = (
        claims.groupBy("claim_id").count().filter("count > 1").select("claim_id")
    )
    versions = (
        lookup_join(claims.select(*CLAIM_COLUMNS), duplicate_ids, ["claim_id"], "semi")
        .groupBy(*CLAIM_COLUMNS)
        .agg(F.count("*").alias("copies"), F.sum("allowed_amount").alias("cost"))
    )
    return versions.groupBy("claim_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.count_distinct("member_id").alias("members"),
        F.sum("cost").alias("total_allowed"),
        F.max("allowed_amount").alias("max_allowed"),
    )


def repeated_services(claims: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs, which duplicate ID checks cannot detect.

    A service is keyed by member, provider, code and date. Each claim ID counts once, at its maximum
    allowed amount; `excess_allowed` is the total excluding the most expensive claim.
    """
    service_key = ["member_id", "provider_id", "service_code", "service_date"]
    return (
        claims.groupBy(*service_key, "claim_id")
        .agg(F.max("allowed_amount").alias("price"))
        .groupBy(service_key)
        .agg(
            F.count("*").alias("claim_ids"),
            (F.sum("price") - F.max("price")).alias("excess_allowed"),
        )
        .filter("claim_ids > 1")
    )


def misspelt_ids(claims: DataFrame) -> DataFrame:
    """Find entity IDs that differ from a more frequent ID only by case or surrounding spaces.

    IDs are matched exactly, so each variant is treated as a separate entity and its claims are
    missing from the features of the `usual_id`.
    """
    map_entries = ", ".join(
        f"'{name}', {entity.key}" for name, entity in catalog.build_entities().items()
    )
    id_variants = materialize(
        claims.selectExpr(f"explode(map({map_entries})) AS (entity_type, entity_id)")
        .groupBy("entity_type", "entity_id")
        .agg(F.count("*").alias("claim_count"))
        .withColumn("folded", F.upper(F.trim("entity_id")))
    )
    canonical_ids = (
        id_variants.groupBy("entity_type", "folded")
        .agg(
            most_frequent("entity_id", "claim_count").alias("usual_id"),
            F.count("*").alias("forms"),
        )
        .filter("forms > 1")
    )
    return (
        lookup_join(id_variants, canonical_ids, ["entity_type", "folded"], "inner")
        .filter("entity_id != usual_id")
        .select("entity_type", "entity_id", "usual_id", "claim_count")
    )
