"""Tables that explain feature values: descriptions, contributing claims and thresholds."""

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimloom.features import catalog
from claimloom.features.compute import (
    compute_quantile_thresholds,
    aggregate_by_entity,
    compute_wide_features,
)
from claimloom.features.definitions import Entity
from claimloom.functions import clinical
from claimloom.functions.quoting import date_literal_sql
from claimloom.operators.joins import Lookup
from claimloom.operators.quantiles import Quantile
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.schema import ID_COLUMNS
from claimloom.workspace import run_concurrently, scratch_scope, materialize


def describe_features(spark: SparkSession) -> DataFrame:
    """Return the catalog as a DataFrame with each feature's data type and description."""
    rows = [
        {
            "entity_type": entity_type,
            "feature_name": feature.name,
            "data_type": feature.data_type,
            "description": feature.description,
        }
        for entity_type, entity in catalog.build_entities().items()
        for feature in entity.features
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def add_claim_indicators(
    claims: DataFrame, as_of: date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each claim with the indicators used by the member and service line features."""
    as_of_sql = date_literal_sql(as_of)
    indicators = {
        "is_chronic": clinical.is_chronic_sql(rules),
        "is_specialist": clinical.is_specialist_sql(rules),
        "is_er": clinical.is_emergency_sql(rules),
        "is_dispensing": clinical.IS_DISPENSING_SQL,
    }
    return claims.selectExpr(
        "claim_id",
        "member_id",
        "service_date",
        f"{clinical.age_sql('member_birth_date', as_of_sql)} AS age",
        *(f"({condition}) IS TRUE AS {name}" for name, condition in indicators.items()),
        f"CASE WHEN {clinical.is_recent_sql(as_of_sql, rules)} THEN 'recent' "
        f"WHEN {clinical.is_prior_sql(as_of_sql, rules)} THEN 'prior' ELSE 'older' END AS cost_period",
        f"{clinical.service_category_sql(rules)} AS category",
    )


def enrich_claims(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join each claim to the main features of its member, provider and service line."""
    entities = (
        catalog.build_member_entity(rules).only(["risk_score", "utilization_tier"]),
        catalog.build_provider_entity(rules).only(["claims_denial_rate"]),
        catalog.service_line(rules).only(["avg_cost", "outlier_flag"]),
    )

    def build_lookup(entity: Entity) -> Lookup:
        return Lookup(compute_wide_features(claims, entity), [entity.key])

    enriched_df = base_df = claims.select(*ID_COLUMNS, "allowed_amount")
    for lookup in run_concurrently(
        claims.sparkSession, [partial(build_lookup, e) for e in entities]
    ):
        enriched_df = lookup.join(enriched_df, keys_from=claims)
    feature_names = [feature.name for entity in entities for feature in entity.features]
    return enriched_df.select(*base_df.columns, *feature_names).withColumnRenamed(
        "risk_score", "member_risk_score"
    )


@scratch_scope()
def cost_cut_points(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the upper cost bounds of the member tiers and the lower bound for service outliers."""
    spark = claims.sparkSession
    entities = (
        catalog.build_member_entity(rules).only(["utilization_tier"]),
        catalog.service_line(rules).only(["outlier_flag"]),
    )

    def compute_entity_thresholds(entity: Entity) -> dict[str, Quantile]:
        return compute_quantile_thresholds(
            materialize(aggregate_by_entity(claims, entity)), entity
        )

    rows = [
        {
            "threshold_name": name,
            "entities": quantile.population,
            "threshold": quantile.value,
        }
        for thresholds in run_concurrently(
            spark, [partial(compute_entity_thresholds, entity) for entity in entities]
        )
        for name, quantile in thresholds.items()
    ]
    schema = "threshold_name string, entities bigint, threshold double"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)
