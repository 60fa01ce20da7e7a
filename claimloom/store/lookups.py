"""Feature lookups by entity, feature name and request.

Requests are passed as DataFrames, since there may be as many requests as entities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features.definitions import Entity
from claimloom.functions.parsing import parse, parse_sql
from claimloom.functions.quoting import text_sql
from claimloom.operators.joins import Lookup, lookup_join
from claimloom.operators.versions import as_of_join
from claimloom.schema import ENTITY_KEY, FEATURE_COLUMNS, FEATURE_KEY, LINEAGE_COLUMNS
from claimloom.workspace import materialize


def get_entity_features(
    features: DataFrame, entity_type: str, entity_id: str
) -> DataFrame:
    """Return all feature rows for one entity."""
    return features.filter(
        (F.col("entity_type") == entity_type) & (F.col("entity_id") == entity_id)
    )


def get_features_for_entities(features: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the feature rows for `entities`, using a semi join on entity type and ID."""
    return _filter_requested_features(features, entities, ENTITY_KEY)


def get_feature_values(features: DataFrame, feature_name: str) -> DataFrame:
    """Return a feature for all entities and runs, as a string and, where parseable, a number."""
    return features.filter(F.col("feature_name") == feature_name).select(
        *ENTITY_KEY,
        "as_of_date",
        "feature_value",
        parse("feature_value", "double").alias("numeric_value"),
    )


def to_wide(features: DataFrame, entity: Entity) -> DataFrame:
    """Pivot to one typed row per run and entity. Missing or unparseable values become null."""
    columns = [
        F.expr(
            f"max(CASE WHEN feature_name = {text_sql(feature.name)} "
            f"THEN {parse_sql('feature_value', feature.data_type)} END) AS {feature.name}"
        )
        for feature in entity.features
    ]
    return (
        features.filter(F.col("entity_type") == entity.entity_type)
        .groupBy("as_of_date", F.col("entity_id").alias(entity.key))
        .agg(*columns)
    )


def get_feature_lineage(lineage: DataFrame, feature_id: str) -> DataFrame:
    """Return the lineage rows for one feature ID."""
    return lineage.filter(F.col("feature_id") == feature_id)


def trace_lineage(
    features: DataFrame, lineage: DataFrame, requests: DataFrame
) -> DataFrame:
    """Left join the requested feature rows to their deduplicated lineage rows."""
    feature_cols = ["feature_id", *FEATURE_KEY, "feature_value"]
    lookup = Lookup(
        _filter_requested_features(features, requests, FEATURE_KEY).select(
            *feature_cols
        ),
        ["feature_id"],
    )
    # Only lineage can have duplicate IDs, so it is the side the join may split to handle skew.
    matched = materialize(
        lookup.join(lineage.select(*LINEAGE_COLUMNS), "inner").distinct()
    )
    unmatched = lookup.rows.join(
        matched.select("feature_id").distinct(), "feature_id", "anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def get_point_in_time_values(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest value on or before each request's date, with its age in days."""
    request_keys = requests.selectExpr(
        "request_id", *FEATURE_KEY, "date(requested_at) AS day"
    ).distinct()
    versions = _filter_requested_features(features, requests, FEATURE_KEY).selectExpr(
        *FEATURE_KEY, "as_of_date", "feature_value", "date(as_of_date) AS since"
    )
    return as_of_join(request_keys, versions, FEATURE_KEY, "day", "since").select(
        "request_id",
        *FEATURE_KEY,
        "as_of_date",
        "feature_value",
        F.datediff("day", "since").alias("age_days"),
    )


def with_point_in_time_features(
    events: DataFrame, features: DataFrame, entity: Entity, date_col: str
) -> DataFrame:
    """Join each event to the typed features of its entity's latest run on or before `date_col`.

    This prevents data leakage: a model sees only the values it would have been served at the time.
    Features are null for events before the entity's first run.
    """
    runs = to_wide(features, entity).withColumn(
        "as_of_date", F.col("as_of_date").cast("date")
    )
    return as_of_join(events, runs, [entity.key], date_col, "as_of_date")


def serve_requests(run: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request in one run, adding `outcome` (hit, miss or invalid) and any match."""
    matched = _filter_requested_features(run, requests, FEATURE_KEY).drop("as_of_date")
    has_null_key = " OR ".join(f"{name} IS NULL" for name in FEATURE_KEY)
    outcome = F.expr(
        f"CASE WHEN {has_null_key} THEN 'invalid' WHEN feature_id IS NULL THEN 'miss' ELSE 'hit' END"
    )
    return lookup_join(requests, matched, FEATURE_KEY).select(
        *requests.columns, outcome.alias("outcome"), "feature_id", "feature_value"
    )


def _filter_requested_features(
    features: DataFrame, requests: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Return the requested feature rows, deduplicating request keys first to avoid join skew."""
    request_keys = requests.select(*join_keys).distinct()
    return features.join(request_keys, list(join_keys), "semi").select(*FEATURE_COLUMNS)
