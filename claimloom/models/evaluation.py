"""Model evaluation metrics, computed exactly over all scored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.running import with_running_aggregates, with_average_rank
from claimloom.workspace import materialize


def evaluate_probabilities(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row: `scored_rows`, `mean_predicted`, `mean_actual` and ROC AUC (`ranking_score`).

    AUC is the probability that a positive row scores higher than a negative one, with ties counted
    as half. It is null unless both classes are present.
    """
    counts_by_score = scored.groupBy(F.col(probability_col).alias("score")).agg(
        F.count_if(label_col).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).cast("double").alias("misses"),
    )
    concordant_pairs = "sum(hits * (running_misses - misses / 2))"
    return with_running_aggregates(
        counts_by_score, [], ["score"], sums=["misses"]
    ).selectExpr(
        "bigint(coalesce(sum(hits + misses), 0)) AS scored_rows",
        "sum(score * (hits + misses)) / sum(hits + misses) AS mean_predicted",
        "sum(hits) / sum(hits + misses) AS mean_actual",
        f"try_divide({concordant_pairs}, sum(hits) * sum(misses)) AS ranking_score",
    )


def evaluate_amounts(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Evaluate predicted amounts, using Spearman's correlation as `ranking_score`.

    The columns match `evaluate_probabilities`. The correlation is null if either input is constant.
    """
    ranked = scored.select(label_col, prediction_col).toDF("actual", "predicted")
    for name in ("actual", "predicted"):
        ranked = with_average_rank(materialize(ranked), name).drop("ranked")
        ranked = ranked.withColumnRenamed("average_rank", f"{name}_rank")
    stddev_product = "stddev_pop(actual_rank) * stddev_pop(predicted_rank)"
    return ranked.selectExpr(
        "count(*) AS scored_rows",
        "avg(predicted) AS mean_predicted",
        "avg(actual) AS mean_actual",
        f"try_divide(covar_pop(actual_rank, predicted_rank), {stddev_product}) AS ranking_score",
    )
