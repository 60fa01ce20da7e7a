"""Row-level lineage: the data source, calculation SQL and run timestamp of every feature row."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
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
from claimloom.functions.quoting import date_literal_sql, text_sql
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.schema import CLAIMS_SOURCE


def calculation_sql(entity: Entity, as_of: date = DEFAULT_AS_OF) -> dict[str, str]:
    """Return a Spark SQL query per feature that reproduces its values from the claims.

    The queries are intended as documentation or for auditing an extract. They express quantiles and
    ranks as plain window functions, which the feature build itself avoids.
    """
    substitutions = {"as_of": date_literal_sql(as_of)}
    for name, measure in entity.measures.items():
        match measure:
            case Aggregate("exact_sum", value):
                amount = measure.in_period(value, substitutions["as_of"])
                substitutions[name] = f"double(sum(CAST({amount} AS DECIMAL(38, 18))))"
            case Aggregate(_, value):
                substitutions[name] = measure.over(
                    measure.in_period(value, substitutions["as_of"])
                )
            case Mode(column):
                substitutions[name] = f"mode({column}, true)"
            case DistinctCount(column):
                substitutions[name] = f"count(DISTINCT {column})"
            case QuantileThreshold(formula, probability):
                substitutions[name] = (
                    f"percentile({formula.format_map(substitutions)}, {probability}) OVER ()"
                )
            case PercentileRank(formula):
                window = f"OVER (ORDER BY {formula.format_map(substitutions)})"
                substitutions[name] = (
                    f"(rank() {window} + count(*) {window}) / 2 / count(*) OVER ()"
                )
    return {
        feature.name: (
            f"SELECT {entity.key}, {feature.published.format_map(substitutions)} AS {feature.name} "
            f"FROM {CLAIMS_SOURCE} GROUP BY {entity.key}"
        )
        for feature in entity.features
    }


def build_lineage(
    features: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return one lineage row per feature row, timestamped with `run_time` (default: now).

    Rows are sorted within partitions, so a lookup by ID reads only one page per written partition.
    """
    map_entries = ", ".join(
        f"{text_sql(f'{entity_type}.{name}')}, {text_sql(sql)}"
        for entity_type, entity in catalog.build_entities(rules).items()
        for name, sql in calculation_sql(entity, as_of).items()
    )
    timestamp = (
        (run_time or datetime.now(UTC))
        .astimezone(UTC)
        .isoformat(timespec="microseconds")
    )
    return features.sortWithinPartitions("feature_id").select(
        "feature_id",
        F.lit(CLAIMS_SOURCE).alias("data_source"),
        F.expr(f"map({map_entries})[entity_type || '.' || feature_name]").alias(
            "calculation_sql"
        ),
        F.lit(timestamp).alias("last_updated"),
    )
