"""Compute features from validated claims, as typed wide tables or in the store's long format.

Claims are first aggregated to one row of measures per entity. Every aggregation is partial with a
fixed-size buffer, so a skewed key with a third of all claims costs no more than any other.
Quantiles and ranks are then computed from that summary alone.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.definitions import (
    Mode,
    QuantileThreshold,
    DistinctCount,
    Entity,
    PercentileRank,
    Aggregate,
)
from claimloom.functions.identifiers import feature_id
from claimloom.functions.numeric import format_value_sql
from claimloom.functions.quoting import date_literal_sql
from claimloom.operators.quantiles import Quantile, exact_quantiles
from claimloom.operators.running import with_average_rank
from claimloom.operators.versions import most_frequent
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.schema import FEATURE_COLUMNS
from claimloom.workspace import run_concurrently, materialize


def aggregate_by_entity(
    claims: DataFrame, entity: Entity, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per entity with the measures that depend only on its own claims."""
    aggregates = entity.measures_of(Aggregate)
    summaries = []
    for name, mode in entity.measures_of(Mode).items():
        # Compute the aggregates in the same pass as the first mode's counts to save a scan.
        value_counts = claims.groupBy(entity.key, mode.column).agg(
            F.count("*").alias("_rows"),
            *_build_aggregate_columns(Aggregate.partial, aggregates, as_of),
        )
        merged_cols = [
            F.expr(agg.merged(agg_name)).alias(agg_name)
            for agg_name, agg in aggregates.items()
        ]
        mode_col = most_frequent(mode.column, "_rows").alias(name)
        summaries.append(value_counts.groupBy(entity.key).agg(mode_col, *merged_cols))
        aggregates = {}
    if aggregates:
        summaries.append(
            claims.groupBy(entity.key).agg(
                *_build_aggregate_columns(Aggregate.over, aggregates, as_of)
            )
        )
    # Compute distinct counts separately to avoid shuffling all aggregates with each distinct value.
    if distinct := entity.measures_of(DistinctCount):
        counts = [
            F.count_distinct(measure.column).alias(name)
            for name, measure in distinct.items()
        ]
        summaries.append(claims.groupBy(entity.key).agg(*counts))
    if not summaries:
        return claims.select(entity.key).distinct()
    return reduce(lambda left, right: left.join(right, entity.key, "left"), summaries)


def compute_quantile_thresholds(
    summary: DataFrame, entity: Entity
) -> dict[str, Quantile]:
    """Compute the exact quantile for each of the entity's thresholds from a materialized summary."""
    thresholds = entity.measures_of(QuantileThreshold)
    quantiles = {}
    for formula in dict.fromkeys(threshold.of for threshold in thresholds.values()):
        probabilities = {
            name: threshold.point
            for name, threshold in thresholds.items()
            if threshold.of == formula
        }
        values = summary.selectExpr(f"{entity.over_columns(formula)} AS value")
        quantiles.update(
            zip(
                probabilities,
                exact_quantiles(values, "value", [*probabilities.values()]),
                strict=True,
            )
        )
    return quantiles


def add_population_measures(summary: DataFrame, entity: Entity) -> DataFrame:
    """Add quantile thresholds and ranks, which depend on all entities, to a materialized summary."""
    threshold_cols = {
        name: F.lit(getattr(quantile, entity.measures[name].side)).cast("double")
        for name, quantile in compute_quantile_thresholds(summary, entity).items()
    }
    for name, rank in entity.measures_of(PercentileRank).items():
        rank_input = summary.withColumn("_value", F.expr(entity.over_columns(rank.of)))
        summary = with_average_rank(rank_input, "_value").selectExpr(
            *summary.columns, f"average_rank / ranked AS {name}"
        )
    return summary.withColumns(threshold_cols)


def compute_measures(
    claims: DataFrame, entity: Entity, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per entity with all of its measures, unrounded."""
    summary = aggregate_by_entity(claims, entity, as_of)
    if not entity.measures_of(QuantileThreshold | PercentileRank):
        return summary
    return add_population_measures(materialize(summary), entity)


def build_feature_columns(entity: Entity, as_of: date = DEFAULT_AS_OF) -> list[Column]:
    """Build the column expressions that derive the entity's features from its measures."""
    return [
        F.expr(entity.over_columns(feature.published, as_of)).alias(feature.name)
        for feature in entity.features
    ]


def compute_wide_features(
    claims: DataFrame, entity: Entity, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a wide table with one row per entity and one typed column per feature."""
    return compute_measures(claims, entity, as_of).select(
        entity.key, *build_feature_columns(entity, as_of)
    )


def unpivot_features(
    wide_df: DataFrame, entity: Entity, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Unpivot to the store's long format: one row per entity and feature, with string values."""
    string_exprs = [
        f"{format_value_sql(feature.name, feature.data_type)} AS {feature.name}"
        for feature in entity.features
    ]
    metadata_cols = {
        "entity_type": F.lit(entity.entity_type),
        "as_of_date": F.lit(as_of.isoformat()),
    }
    return (
        wide_df.selectExpr(f"{entity.key} AS entity_id", *string_exprs)
        .unpivot("entity_id", None, "feature_name", "feature_value")
        .withColumns(metadata_cols)
        .withColumn("feature_id", feature_id())
        .select(*FEATURE_COLUMNS)
    )


def compute_long_features(
    claims: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    selection: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Compute all features, or a `selection` of feature names by entity type, in long format.

    Only the data and measures that the selection requires are read and computed.
    """
    entities = catalog.build_entities(rules)
    if selection is not None:
        if unknown := sorted(set(selection).difference(entities)):
            raise ValueError(f"unknown entity types: {', '.join(unknown)}")
        entities = {
            entity_type: entities[entity_type].only(names)
            for entity_type, names in selection.items()
            if names
        }
        if not entities:
            raise ValueError("the selection names no feature")

    def compute_entity_features(entity: Entity) -> DataFrame:
        return unpivot_features(
            compute_wide_features(claims, entity, as_of), entity, as_of
        )

    steps = [partial(compute_entity_features, entity) for entity in entities.values()]
    return reduce(DataFrame.unionByName, run_concurrently(claims.sparkSession, steps))


def _build_aggregate_columns(
    build_sql: Callable[[Aggregate, str], str],
    aggregates: Mapping[str, Aggregate],
    as_of: date,
) -> list[Column]:
    return [
        F.expr(build_sql(agg, agg.in_period(agg.value, date_literal_sql(as_of)))).alias(
            name
        )
        for name, agg in aggregates.items()
    ]
