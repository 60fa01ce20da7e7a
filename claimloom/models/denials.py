"""Predict a claim's denial probability from features available at submission time."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.models.linear import fit_logistic
from claimloom.operators.joins import Lookup
from claimloom.workspace import run_concurrently

# Grouping keys for the historical denial rate features.
HISTORY_GROUP_KEYS = {
    "provider_history": ("provider_id",),
    "service_history": ("service_code",),
    "setting_history": ("place_of_service", "clinical_appropriateness"),
}
CLAIM_FEATURES = {
    "log_price": "log1p(allowed_amount)",
    "is_referred": "double(referring_provider_id IS NOT NULL)",
}
NUM_FOLDS = 4
# Features are on a log scale, where differences below this step barely affect the probability.
FEATURE_GRID_STEP = 0.2
# Weight of the prior, in claims, when smoothing a group's rate toward the overall rate.
PRIOR_CLAIMS = 20


def score_denials(
    claims: DataFrame, cutoff: date, grid_step: float | None = FEATURE_GRID_STEP
) -> DataFrame:
    """Train on claims with a service date before `cutoff` and predict a `probability` for the rest.

    Denial rates use out-of-fold target encoding. Otherwise a training claim's label would leak
    into its features, and the model would overfit to the rates of small providers.

    Training features are quantized to multiples of `grid_step`, so similar claims collapse into one
    weighted row. Pass None to fit exact values, at the cost of a full scan per solver iteration.
    """
    examples = claims.select(
        "claim_id",
        "service_date",
        F.expr("denial_flag > 0").alias("denied"),
        F.pmod(F.hash("claim_id"), F.lit(NUM_FOLDS)).alias("fold"),
        *(F.expr(sql).alias(name) for name, sql in CLAIM_FEATURES.items()),
        *(
            F.xxhash64(*columns).alias(f"{name}_key")
            for name, columns in HISTORY_GROUP_KEYS.items()
        ),
    )
    training = examples.filter(F.col("service_date") < cutoff).drop(
        "claim_id", "service_date"
    )
    scoring = examples.filter(F.col("service_date") >= cutoff).withColumn(
        "fold", F.lit(NUM_FOLDS)
    )
    base_rate = training.selectExpr("(count_if(denied) + 1) / (count(*) + 2)").first()[
        0
    ]
    tasks = [
        partial(_log_odds_by_fold, training, name, base_rate)
        for name in HISTORY_GROUP_KEYS
    ]
    history_lookups = run_concurrently(claims.sparkSession, tasks)

    def with_history_features(df: DataFrame) -> DataFrame:
        joined = df
        for lookup in history_lookups:
            joined = lookup.join(joined, keys_from=df)
        prior_log_odds = _log_odds_sql("0", "0", base_rate)
        return joined.withColumns(
            {
                name: F.expr(f"coalesce({name}[fold], {prior_log_odds})")
                for name in HISTORY_GROUP_KEYS
            }
        )

    model = fit_logistic(
        with_history_features(training),
        [*HISTORY_GROUP_KEYS, *CLAIM_FEATURES],
        "denied",
        grid_step,
    )
    return with_history_features(scoring).select(
        "claim_id", "service_date", "denied", model.probability().alias("probability")
    )


def _log_odds_by_fold(past: DataFrame, name: str, base_rate: float) -> Lookup:
    """Build a lookup of denial log-odds per group: one per held-out fold, then one over all folds."""
    fold_log_odds = [
        _log_odds_sql(
            f"count_if(denied AND fold != {fold})",
            f"count_if(fold != {fold})",
            base_rate,
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    encodings = past.groupBy(f"{name}_key").agg(
        F.expr(f"array({', '.join(fold_log_odds)})").alias(name)
    )
    return Lookup(encodings, [f"{name}_key"])


def _log_odds_sql(denied: str, claims: str, base_rate: float) -> str:
    prior_denied = PRIOR_CLAIMS * base_rate
    prior_paid = PRIOR_CLAIMS * (1 - base_rate)
    return (
        f"ln(({denied} + {prior_denied!r}D) / ({claims} - {denied} + {prior_paid!r}D))"
    )
