"""Dataclasses for declaring entities, measures and features.

A feature is a SQL formula that references its entity's measures as `{measure}` placeholders and the
as-of date as `{as_of}`. `compute` evaluates the measures, and `lineage` renders them as plain SQL.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from string import Formatter
from typing import Literal, Self

from claimloom.functions.numeric import (
    exact_sum_sql,
    finalize_sum_sql,
    round_four_places_sql,
    merge_partial_sums_sql,
    partial_sum_sql,
)
from claimloom.functions.quoting import date_literal_sql
from claimloom.rules import DEFAULT_AS_OF


@dataclass(frozen=True)
class Aggregate:
    """An aggregate of `value` over an entity's claims that supports partial aggregation.

    `period` is an optional filter condition on `service_date` and `{as_of}`.
    """

    function: Literal["sum", "exact_sum", "min", "max"]
    value: str
    period: str | None = None

    def over(self, expr: str) -> str:
        """Return SQL that applies this measure's aggregate function to `expr`."""
        return (
            exact_sum_sql(expr)
            if self.function == "exact_sum"
            else f"{self.function}({expr})"
        )

    def partial(self, expr: str) -> str:
        """Return SQL for a lossless partial aggregate over a subset of an entity's claims."""
        return (
            partial_sum_sql(expr) if self.function == "exact_sum" else self.over(expr)
        )

    def merged(self, partial_expr: str) -> str:
        """Return SQL that merges partial aggregates into the final result."""
        if self.function == "exact_sum":
            return finalize_sum_sql(merge_partial_sums_sql(partial_expr))
        return self.over(partial_expr)

    def in_period(self, expr: str, as_of: str) -> str:
        """Return SQL that evaluates to `expr` within this measure's period and null outside it."""
        if self.period is None:
            return expr
        return f"CASE WHEN {self.period.format(as_of=as_of)} THEN {expr} END"


@dataclass(frozen=True)
class Mode:
    """The most frequent non-null value of a claim column; ties resolve to the smallest value."""

    column: str


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values of a claim column."""

    column: str


@dataclass(frozen=True)
class QuantileThreshold:
    """A quantile of the formula `of` across all entities, used as a threshold for that formula.

    `side` is `below` for `<=` comparisons and `above` for `>=` comparisons.
    """

    of: str
    point: float
    side: Literal["below", "above"]


@dataclass(frozen=True)
class PercentileRank:
    """An entity's ascending rank by the formula `of` (ties averaged) divided by the entity count."""

    of: str


Measure = Aggregate | Mode | DistinctCount | QuantileThreshold | PercentileRank


@dataclass(frozen=True)
class Feature:
    """A feature definition that produces one published value per entity."""

    name: str
    data_type: Literal["string", "int", "bigint", "double"]
    formula: str
    description: str

    @property
    def published(self) -> str:
        """The formula for the published value, with doubles rounded to four decimal places."""
        return (
            round_four_places_sql(self.formula)
            if self.data_type == "double"
            else self.formula
        )


@dataclass(frozen=True)
class Entity:
    """An entity type with its measures and features, keyed by the claim column `key`."""

    entity_type: str
    key: str
    measures: Mapping[str, Measure]
    features: tuple[Feature, ...]

    def only(self, names: Collection[str], keep: Collection[str] = ()) -> Self:
        """Return a copy with only the named features, their measures and the measures in `keep`."""
        if unknown := sorted(
            set(names).difference(feature.name for feature in self.features)
        ):
            raise ValueError(
                f"unknown {self.entity_type} features: {', '.join(unknown)}"
            )
        features = tuple(feature for feature in self.features if feature.name in names)
        required = set(keep).union(
            *(_extract_placeholders(feature.formula) for feature in features)
        )
        for name, measure in self.measures_of(
            QuantileThreshold | PercentileRank
        ).items():
            if name in required:
                required |= _extract_placeholders(measure.of)
        measures = {
            name: measure for name, measure in self.measures.items() if name in required
        }
        return replace(self, measures=measures, features=features)

    def over_columns(self, formula: str, as_of: date = DEFAULT_AS_OF) -> str:
        """Render a formula as SQL against a table with one column per measure."""
        return formula.format(
            as_of=date_literal_sql(as_of), **{name: name for name in self.measures}
        )

    def measures_of(self, measure_type: type) -> dict[str, Measure]:
        """Return the measures of the given type, keyed by name."""
        return {
            name: measure
            for name, measure in self.measures.items()
            if isinstance(measure, measure_type)
        }


def _extract_placeholders(formula: str) -> set[str]:
    return {
        field_name for _, field_name, _, _ in Formatter().parse(formula) if field_name
    }
