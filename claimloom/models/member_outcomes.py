"""Forecast each member's readmission risk and cost in the months after a cutoff.

To avoid data leakage, forecasts use only data from before the cutoff. Training labels come from the
last horizon before the cutoff, and training features from the history before that horizon. Scoring
then uses the history up to the cutoff.
"""

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions import clinical
from claimloom.functions.quoting import date_literal_sql
from claimloom.models.linear import fit_least_squares, fit_logistic
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.workspace import scratch_scope, materialize

HORIZON_MONTHS = 6
# A fixed lookback window keeps counts comparable between training and scoring.
LOOKBACK_MONTHS = 12


def score_readmissions(
    claims: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the readmission `probability` and outcome for each member seen before `cutoff`."""
    training, scoring, feature_cols = _build_datasets(claims, cutoff, rules)
    model = fit_logistic(training, feature_cols, "readmitted")
    return scoring.select(
        "member_id", "readmitted", model.probability().alias("probability")
    )


@scratch_scope()
def forecast_costs(
    claims: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `predicted_cost` and `actual_cost` for each member seen before `cutoff`.

    The model is fitted on log costs so that a few very large claims don't dominate. Predictions are
    then calibrated to match the total cost of the training period.
    """
    training, scoring, feature_cols = _build_datasets(claims, cutoff, rules)
    training = materialize(training.withColumn("log_actual", F.log1p("actual_cost")))
    model = fit_least_squares(training, feature_cols, "log_actual")
    raw_prediction = F.expm1(F.greatest(model.score(), F.lit(0.0)))
    scale = (
        training.select(
            F.try_divide(F.sum("actual_cost"), F.sum(raw_prediction))
        ).first()[0]
        or 1.0
    )
    capped_prediction = F.least(raw_prediction * scale, F.lit(sys.float_info.max))
    return scoring.select(
        "member_id", "actual_cost", capped_prediction.alias("predicted_cost")
    )


def _build_datasets(
    claims: DataFrame, cutoff: date, rules: Rules
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the training set, the scoring set and the feature column names."""
    cutoff_sql = date_literal_sql(cutoff)
    history = claims.filter(f"service_date < {cutoff_sql}")
    training = _build_member_snapshot(
        history, f"add_months({cutoff_sql}, {-HORIZON_MONTHS})", rules
    )
    return (
        training,
        _build_member_snapshot(claims, cutoff_sql, rules),
        list(_features_sql(cutoff_sql, rules)),
    )


def _build_member_snapshot(
    claims: DataFrame, as_of_sql: str, rules: Rules
) -> DataFrame:
    """Build point-in-time features and horizon labels per member seen before `as_of_sql`."""
    in_horizon = f"service_date >= {as_of_sql} AND service_date < add_months({as_of_sql}, {HORIZON_MONTHS})"
    columns = {
        "is_known": f"min(service_date) < {as_of_sql}",
        "readmitted": f"bool_or({in_horizon} AND readmission_30d > 0)",
        "actual_cost": f"sum(if({in_horizon}, allowed_amount, 0))",
        **_features_sql(as_of_sql, rules),
    }
    return (
        claims.groupBy("member_id")
        .agg(*(F.expr(sql).alias(name) for name, sql in columns.items()))
        .filter("is_known")
    )


def _features_sql(as_of_sql: str, rules: Rules) -> dict[str, str]:
    in_history = f"service_date < {as_of_sql}"
    in_lookback = (
        f"{in_history} AND service_date >= add_months({as_of_sql}, {-LOOKBACK_MONTHS})"
    )

    def log_count_sql(condition: str) -> str:
        return f"log1p(count_if({in_lookback} AND {condition}))"

    return {
        "age": clinical.age_sql(
            f"min(member_birth_date) FILTER (WHERE {in_history})", as_of_sql
        ),
        "log_risk": f"log1p(greatest(avg(risk_score) FILTER (WHERE {in_history}), 0))",
        "log_claims": log_count_sql("true"),
        "log_er_claims": log_count_sql(clinical.is_emergency_sql(rules)),
        "log_chronic_claims": log_count_sql(clinical.is_chronic_sql(rules)),
        "log_specialist_claims": log_count_sql(clinical.is_specialist_sql(rules)),
        "log_readmissions": log_count_sql("readmission_30d > 0"),
        "log_cost": f"log1p(sum(if({in_lookback}, allowed_amount, 0)))",
    }
