"""Entry points that train and score each model on a data directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.models.anomalies import rank_unusual_providers
from claimloom.models.denials import score_denials
from claimloom.models.evaluation import evaluate_amounts, evaluate_probabilities
from claimloom.models.member_outcomes import forecast_costs, score_readmissions
from claimloom.models.segments import cluster_members
from claimloom.sources.tables import load_table

DENIAL_CUTOFF = date(2026, 1, 1)
# Six months before the default as-of date, so that the outcomes are known.
MEMBER_CUTOFF = date(2025, 12, 9)


def predict_claim_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict denial probabilities for claims on or after the cutoff, training on earlier ones."""
    return score_denials(load_table(spark, data_dir, "claims"), DENIAL_CUTOFF)


def predict_member_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's readmission probability for the six months after the cutoff."""
    return score_readmissions(load_table(spark, data_dir, "claims"), MEMBER_CUTOFF)


def forecast_member_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each member's cost for the six months after the cutoff."""
    return forecast_costs(load_table(spark, data_dir, "claims"), MEMBER_CUTOFF)


def model_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ranking and calibration of the three models on post-cutoff outcomes."""
    results = {
        "claim_denial": evaluate_probabilities(
            predict_claim_denial(spark, data_dir), "denied", "probability"
        ),
        "member_readmission": evaluate_probabilities(
            predict_member_readmission(spark, data_dir), "readmitted", "probability"
        ),
        "member_cost": evaluate_amounts(
            forecast_member_cost(spark, data_dir), "actual_cost", "predicted_cost"
        ),
    }
    metric_dfs = [
        result.select(F.lit(name).alias("model"), "*")
        for name, result in results.items()
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments by age, risk and utilization."""
    return cluster_members(load_table(spark, data_dir, "claims"))


def provider_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by how anomalous their billing is for their specialty."""
    return rank_unusual_providers(load_table(spark, data_dir, "claims"))
