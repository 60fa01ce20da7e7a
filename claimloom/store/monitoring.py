"""Audits of stored runs: completeness, lineage, usage, value ranges and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.errors import ValidationError
from claimloom.features import catalog
from claimloom.functions.identifiers import feature_id
from claimloom.functions.parsing import parse
from claimloom.operators.running import with_running_aggregates
from claimloom.quality.validation import NO_ROWS, NULL_IDENTIFIER_SQL, require_columns
from claimloom.schema import ENTITY_KEY, FEATURE_COLUMNS
from claimloom.store.lookups import get_point_in_time_values
from claimloom.store.runs import explode_run_pairs, run_dates

_RUN_FEATURE_KEY = ("as_of_date", "entity_type", "feature_name")


def coverage(features: DataFrame) -> DataFrame:
    """Count rows per feature and run."""
    return features.groupBy(*_RUN_FEATURE_KEY).agg(F.count("*").alias("row_count"))


def audit_runs(features: DataFrame) -> DataFrame:
    """Count nulls, mismatched feature IDs and incomplete entities per run."""
    require_columns(features, FEATURE_COLUMNS, "features")
    if features.isEmpty():
        raise ValidationError("there are no feature rows", NO_ROWS)

    counts = {
        "row_count": F.count("*"),
        "null_identifiers": F.count_if(F.expr(NULL_IDENTIFIER_SQL)),
        "null_values": F.count_if(F.col("feature_value").isNull()),
        "wrong_ids": F.count_if(F.col("feature_id") != feature_id()),
    }
    expected_sql = " ".join(
        f"WHEN '{entity_type}' THEN {len(entity.features)}"
        for entity_type, entity in catalog.build_entities().items()
    )
    return (
        features.groupBy("as_of_date", *ENTITY_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn(
            "is_incomplete", F.expr(f"row_count < CASE entity_type {expected_sql} END")
        )
        .groupBy("as_of_date")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("*").alias("entities"),
            F.count_if("is_incomplete").alias("incomplete_entities"),
        )
    )


def reconcile_lineage(features: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return the feature IDs whose lineage is `missing`, `repeated` or an `orphan`.

    Aggregating over a union takes one shuffle and avoids the key skew of a join.
    """
    ids = features.selectExpr("feature_id", "true AS is_feature").unionByName(
        lineage.selectExpr("feature_id", "false AS is_feature")
    )
    problem_sql = (
        "CASE WHEN NOT is_stored THEN 'orphan' WHEN lineage_rows = 0 THEN 'missing' "
        "WHEN lineage_rows > 1 THEN 'repeated' END"
    )
    return (
        ids.groupBy("feature_id")
        .agg(
            F.bool_or("is_feature").alias("is_stored"),
            F.count_if(~F.col("is_feature")).alias("lineage_rows"),
        )
        .selectExpr("feature_id", f"{problem_sql} AS problem", "lineage_rows")
        .filter("problem IS NOT NULL")
    )


def summarize_demand(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the request count, answered share and value age for each requested feature.

    A request counts as answered if its point-in-time lookup returns a non-null value.
    """
    age = F.when(F.col("feature_value").isNotNull(), F.col("age_days"))
    return (
        get_point_in_time_values(features, requests)
        .groupBy("entity_type", "feature_name")
        .agg(
            F.count("*").alias("requests"),
            (F.count(age) / F.count("*")).alias("answered_share"),
            F.avg(age).alias("mean_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def profile_values(features: DataFrame) -> DataFrame:
    """Compute null counts, distinct counts and numeric statistics per feature and run."""
    return (
        features.withColumn("number", parse("feature_value", "double"))
        .groupBy(*_RUN_FEATURE_KEY)
        .agg(
            F.count_if(F.col("feature_value").isNull()).alias("null_count"),
            F.count_distinct("feature_value").alias("distinct_count"),
            F.count("number").alias("numeric_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean_value"),
            F.stddev_pop("number").alias("stddev_value"),
        )
    )


def drift(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's exact Kolmogorov-Smirnov distance from the previous run."""
    group_keys = ["entity_type", "feature_name", "to_date", "from_date"]
    value_counts = (
        features.groupBy(
            *_RUN_FEATURE_KEY, parse("feature_value", "double").alias("number")
        )
        .agg(F.count("*").alias("entities"))
        .filter("number IS NOT NULL")
    )
    pair_counts = explode_run_pairs(value_counts, run_dates(features)).selectExpr(
        *group_keys,
        "number",
        "if(is_later, 0, entities) AS previous",
        "if(is_later, entities, 0) AS current",
    )
    cdf_diff_sql = (
        "abs(running_previous / overall_previous - running_current / overall_current)"
    )
    return (
        with_running_aggregates(
            pair_counts, group_keys, ["number"], sums=["previous", "current"]
        )
        .filter("overall_previous > 0 AND overall_current > 0")
        .groupBy(*group_keys)
        .agg(
            F.max("overall_previous").alias("n_previous"),
            F.max("overall_current").alias("n_current"),
            F.max(F.expr(cdf_diff_sql)).alias("distance"),
        )
        .withColumnsRenamed({"to_date": "as_of_date", "from_date": "previous_date"})
    )
