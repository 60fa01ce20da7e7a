"""Linear models, fitted on all rows by MLlib and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.workspace import scratch_scope, materialize_and_aggregate

# A small L2 penalty keeps the fit stable with constant or collinear features.
RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    grid_step: float | None = None,
) -> LinearModel:
    """Fit a logistic regression on a boolean label. With no examples, the model predicts 0.5.

    If `grid_step` is set, features are quantized to multiples of it and identical examples collapse
    into one weighted row. Every example still contributes, but the cost of each solver iteration
    depends only on the number of distinct rows.
    """
    if grid_step is None:
        weighted = examples.withColumn("count", F.lit(1))
    else:
        quantized = [
            (F.rint(F.col(name) / grid_step) * grid_step).alias(name)
            for name in feature_cols
        ]
        weighted = examples.groupBy(*quantized, label_col).count()
    estimator = LogisticRegression(family="binomial", regParam=RIDGE, weightCol="count")
    return _fit(
        estimator,
        weighted.select(*feature_cols, label_col, "count"),
        feature_cols,
        label_col,
    )


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a ridge regression in a single pass. With no examples, the model predicts 0."""
    estimator = LinearRegression(solver="normal", regParam=RIDGE)
    return _fit(
        estimator, examples.select(*feature_cols, label_col), feature_cols, label_col
    )


@scratch_scope()
def _fit(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    materialized, row_count = materialize_and_aggregate(examples, F.count("*"))
    if not row_count:
        return LinearModel(0.0, {})
    assembled = {
        "features": array_to_vector(F.array(*feature_cols).cast("array<double>")),
        "label": F.col(label_col).cast("double"),
    }
    model = estimator.fit(materialized.withColumns(assembled))
    weights = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(model.intercept, weights)
