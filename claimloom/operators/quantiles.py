"""Exact, linearly interpolated quantiles.

Spark's `percentile` buffers all distinct values of a group in one task's memory. These operators
use histograms to avoid that.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.operators.running import with_running_aggregates

# Bins per factor of e in the initial log-scale histogram.
LOG_BINS = 64
GROUP_LOG_BINS = 16
# Sub-bins per bin in each refinement pass.
SUB_BINS = 1024


@dataclass(frozen=True)
class Quantile:
    """A quantile, represented by the two population values that it lies between.

    For any `x` in the population, `x <= below` means it is at most the quantile and `x >= above`
    means it is at least the quantile. These comparisons avoid interpolation error.
    """

    population: int
    below: float | None = None
    above: float | None = None
    weight: float = 0.0

    @property
    def value(self) -> float | None:
        """The interpolated quantile; None for an empty population."""
        return (
            self.below + (self.above - self.below) * self.weight
            if self.population
            else None
        )


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[Quantile]:
    """Compute exact quantiles of a column of finite numbers by iterative histogram refinement.

    Each pass splits the bins containing a target rank into `SUB_BINS` sub-bins. Only bin statistics
    are shuffled, and billions of values take three or four passes. Materialize `df` first if it is
    expensive to compute.
    """
    values = df.select(F.col(column).cast("double").alias("x"))
    bins = _histogram(values, _log_bin(LOG_BINS))
    population_size = sum(bin_.size for bin_ in bins)
    if not population_size:
        return [Quantile(0) for _ in probabilities]

    positions = [
        _fraction(probability) * (population_size - 1) for probability in probabilities
    ]
    ranks = {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    while True:
        rank_locations = {rank: _locate_rank(bins, rank) for rank in ranks}
        unresolved_bins = sorted(
            {bin_ for bin_, value in rank_locations.values() if value is None}
        )
        if not unresolved_bins:
            break
        refined_bins = _histogram(values, _sub_bin(unresolved_bins))
        bins = sorted(
            [bin_ for bin_ in bins if bin_ not in unresolved_bins] + refined_bins
        )

    value_by_rank = {rank: value for rank, (_, value) in rank_locations.items()}
    return [
        Quantile(
            population_size,
            value_by_rank[math.floor(pos)],
            value_by_rank[math.ceil(pos)],
            float(pos % 1),
        )
        for pos in positions
    ]


def group_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, probability: float
) -> DataFrame:
    """Compute one quantile per group, returned as `below`, `above` and `quantile`.

    Supports any number of groups. A per-group histogram finds the one or two bins containing the
    target position, and only their values are ranked. Groups with a null key are excluded.
    """
    fraction = _fraction(probability)
    # Scale the position to an integer to avoid floating-point error.
    scaled_position = f"(population - 1) * {fraction.numerator}"
    lower_rank = f"{scaled_position} DIV {fraction.denominator}"
    upper_rank = (
        f"({scaled_position} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )
    contains_position = f"through > {lower_rank} AND through - count <= {upper_rank}"

    values = df.select(*group_by, F.col(column).alias("x")).dropna()
    values = values.withColumn("bin", _log_bin(GROUP_LOG_BINS))
    group_window = Window.partitionBy(*group_by)
    target_bins = (
        values.groupBy(*group_by, "bin")
        .count()
        .withColumn("through", F.sum("count").over(group_window.orderBy("bin")))
        .withColumn("population", F.sum("count").over(group_window))
        .filter(contains_position)
        .selectExpr(*group_by, "bin", "population", "through - count AS skipped")
    )
    candidate_counts = (
        lookup_join(values, target_bins, [*group_by, "bin"], "inner")
        .groupBy(*target_bins.columns, "x")
        .count()
    )
    return (
        with_running_aggregates(
            candidate_counts, [*group_by, "bin"], ["x"], sums=["count"]
        )
        .withColumn("through", F.expr("skipped + running_count"))
        .filter(contains_position)
        .groupBy(*group_by)
        .agg(
            F.min("x").alias("below"),
            F.max("x").alias("above"),
            F.expr(
                f"max({scaled_position} % {fraction.denominator}) / {fraction.denominator}"
            ).alias("weight"),
        )
        .withColumn("quantile", F.expr("below + (above - below) * weight"))
        .drop("weight")
    )


def _fraction(probability: float) -> Fraction:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not at {probability}")
    return Fraction(probability).limit_denominator(1_000_000)


def _log_bin(resolution: int) -> Column:
    """Return a low-cardinality, log-scale bin ID that is monotonic in `x` and needs no bounds."""
    return F.expr(f"floor(signum(x) * log1p(abs(x)) * {resolution})")


def _histogram(values: DataFrame, bin_id: Column) -> list[_Bin]:
    binned = values.withColumn("bin", bin_id).filter("bin IS NOT NULL")
    bins = binned.groupBy("bin").agg(F.min("x"), F.max("x"), F.count("*")).drop("bin")
    return sorted(_Bin(*row) for row in bins.collect())


def _sub_bin(bins: Sequence[_Bin]) -> Column:
    """Return a sub-bin ID for values in `bins`. A bin's min and max always get different IDs."""
    cases = " ".join(
        f"WHEN x BETWEEN {low!r}D AND {high!r}D THEN {index * (SUB_BINS + 1)} "
        f"+ floor((x - {low!r}D) / {high - low!r}D * {SUB_BINS})"
        for index, (low, high, _) in enumerate(bins)
    )
    return F.expr(f"CASE {cases} END")


def _locate_rank(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, float | None]:
    """Return the bin containing the zero-based `rank`, and the value if its bounds determine it."""
    for bin_ in bins:
        if rank < bin_.size:
            break
        rank -= bin_.size
    if rank == 0 or bin_.low == bin_.high:
        return bin_, bin_.low
    return bin_, bin_.high if rank == bin_.size - 1 else None
