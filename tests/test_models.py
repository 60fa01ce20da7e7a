"""Tests for model holdout accuracy, data leakage and degenerate input."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimloom.models import queries
from claimloom.models.anomalies import rank_unusual_providers
from claimloom.models.denials import score_denials
from claimloom.models.evaluation import evaluate_amounts, evaluate_probabilities
from claimloom.models.member_outcomes import forecast_costs, score_readmissions
from claimloom.models.segments import cluster_members
from claimloom.sources.tables import load_table, table_path
from tests.builders import claim, make_claims_df, make_df
from tests.comparison import assert_rows_equal

CUTOFF = date(2025, 12, 9)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_denial_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = queries.predict_claim_denial(spark, sample_dir).toPandas()
    holdout_df = load_table(spark, sample_dir, "claims").where(
        "service_date >= '2026-01-01'"
    )
    assert len(scored_pdf) == holdout_df.count()
    assert compute_roc_auc(scored_pdf.denied, scored_pdf.probability) >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.denied.mean(), rel=0.2
    )


def test_readmission_model_meets_auc_threshold(spark, sample_dir):
    scored_pdf = queries.predict_member_readmission(spark, sample_dir).toPandas()
    assert scored_pdf.member_id.is_unique
    assert compute_roc_auc(scored_pdf.readmitted, scored_pdf.probability) >= 0.7


def test_cost_forecast_correlates_with_actual_costs(spark, sample_dir):
    forecast_pdf = (
        queries.forecast_member_cost(spark, sample_dir)
        .toPandas()
        .set_index("member_id")
    )
    assert (
        forecast_pdf.predicted_cost.rank().corr(forecast_pdf.actual_cost.rank()) >= 0.4
    )

    claims_pdf = pd.read_parquet(table_path(sample_dir, "claims"))
    holdout_pdf = claims_pdf[claims_pdf.service_date.between(CUTOFF, date(2026, 6, 8))]
    known_member_ids = claims_pdf[claims_pdf.service_date < CUTOFF].member_id.unique()
    actual_costs = (
        holdout_pdf.groupby("member_id")
        .allowed_amount.sum()
        .reindex(known_member_ids, fill_value=0)
    )
    assert forecast_pdf.actual_cost.to_dict() == pytest.approx(actual_costs.to_dict())


@pytest.mark.usefixtures("as_if_large")
def test_evaluation_matches_pandas_on_tied_scores(spark):
    rng = Random(2)
    rows = [(rng.randrange(20) / 20, rng.randrange(5)) for _ in range(300)]
    pdf = pd.DataFrame(rows, columns=["score", "amount"])
    scored_df = make_df(spark, rows, "score double, amount double").selectExpr(
        "*", "amount > 2 hit"
    )
    labels = pdf.amount > 2
    common_metrics = (300, pdf.score.mean())
    assert_rows_equal(
        evaluate_probabilities(scored_df, "hit", "score"),
        [(*common_metrics, labels.mean(), compute_roc_auc(labels, pdf.score))],
    )
    assert_rows_equal(
        evaluate_amounts(scored_df, "amount", "score"),
        [
            (
                *common_metrics,
                pdf.amount.mean(),
                pdf.score.rank().corr(pdf.amount.rank()),
            )
        ],
    )


def test_backtests_cover_all_three_models(spark, odd_dir, empty_dir):
    results = queries.model_backtests(spark, odd_dir).collect()
    assert [row.model for row in results] == [
        "claim_denial",
        "member_readmission",
        "member_cost",
    ]
    assert all(row.scored_rows > 0 and -1 <= row.ranking_score <= 1 for row in results)
    empty_input_results = queries.model_backtests(spark, empty_dir)
    assert_rows_equal(empty_input_results.drop("model"), [(0, None, None, None)] * 3)


def test_denial_scores_have_no_target_leakage(spark, odd_dir):
    claims_df = load_table(spark, odd_dir, "claims")
    overrides = {"denial_flag": 1, "claim_status": "DENIED", "paid_amount": 0.0}
    is_scored = F.col("service_date") >= CUTOFF
    modified_df = claims_df.withColumns(
        {
            name: F.when(is_scored, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert_rows_equal(
        *(score_denials(df, CUTOFF).drop("denied") for df in (claims_df, modified_df))
    )


@pytest.mark.parametrize("model", [score_readmissions, forecast_costs])
def test_member_forecasts_use_only_claims_before_cutoff(spark, odd_dir, model):
    claims_df = load_table(spark, odd_dir, "claims")
    history_df = claims_df.where(F.col("service_date") < CUTOFF)
    label_columns = ("readmitted", "actual_cost")
    assert_rows_equal(
        *(model(df, CUTOFF).drop(*label_columns) for df in (claims_df, history_df))
    )


@pytest.mark.parametrize("model", [score_denials, score_readmissions, forecast_costs])
@pytest.mark.parametrize(
    "first_day", [date(2025, 1, 1), date(2025, 12, 1), date(2026, 1, 1)]
)
def test_scores_are_finite_with_little_or_no_history(spark, model, first_day):
    unseen_claim = claim(
        provider_id="new", service_code="new", place_of_service=None, risk_score=-3.0
    )
    claims_df = make_claims_df(spark, claim(service_date=first_day), unseen_claim)
    scores = [row[-1] for row in model(claims_df, CUTOFF).collect()]
    assert all(0 <= score < float("inf") for score in scores)


def test_segments_are_compact(spark, sample_dir):
    claims_pdf = pd.read_parquet(table_path(sample_dir, "claims"))
    claims_pdf["days_lived"] = [
        (date(2026, 6, 9) - birth_date).days
        for birth_date in claims_pdf.member_birth_date
    ]
    by_member = claims_pdf.assign(is_er=claims_pdf.place_of_service == "ER").groupby(
        "member_id"
    )
    features_pdf = pd.DataFrame(
        {
            "age": np.trunc(by_member.days_lived.max() / 365.25),
            "risk": by_member.risk_score.mean(),
            "claims": np.log1p(by_member.size()),
            "emergencies": np.log1p(by_member.is_er.sum()),
            "cost": np.log1p(by_member.allowed_amount.sum()),
        }
    )
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    segments = (
        queries.segment_members(spark, sample_dir)
        .toPandas()
        .set_index("member_id")
        .segment
    )
    segments = segments[features_pdf.index].to_numpy()
    centroids = features_pdf.groupby(segments).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert np.choose(segments, squared_distances.T).sum() <= 0.5 * features_pdf.size


@pytest.mark.parametrize("members", [0, 1, 7])
def test_identical_members_share_a_segment(spark, members):
    rows = [claim(member_id=f"m{n}") for n in range(members)]
    assert_rows_equal(
        cluster_members(make_claims_df(spark, *rows)),
        [(f"m{n}", 0) for n in range(members)],
    )


def test_clustering_handles_fewer_distinct_points_than_segments(spark):
    rows = [
        claim(member_id="a"),
        claim(member_id="b"),
        claim(member_id="c", allowed_amount=1.0),
    ]
    assert_rows_equal(
        cluster_members(make_claims_df(spark, *rows)), [("a", 1), ("b", 1), ("c", 0)]
    )


def test_injected_billing_anomalies_rank_highest_for_audit(spark):
    rng = Random(3)

    def make_provider_claims(
        provider_id,
        num_claims=80,
        specialty="Lab",
        price=100,
        denial_rate=0.1,
        self_referral_rate=0.0,
    ):
        return [
            claim(
                provider_id=provider_id,
                provider_specialty=specialty,
                service_code=specialty or "other",
                allowed_amount=price * rng.uniform(0.7, 1.3),
                denial_flag=int(rng.random() < denial_rate),
                referring_provider_id=(
                    provider_id
                    if rng.random() < self_referral_rate
                    else rng.choice("wxyz")
                ),
            )
            for _ in range(num_claims)
        ]

    # Synthetic providers. High prices and denial rates are normal for the Surgery peer group.
    claims_by_provider = [
        *(make_provider_claims(f"lab{n}") for n in range(15)),
        *(
            make_provider_claims(
                f"surgeon{n}", specialty="Surgery", price=9000, denial_rate=0.5
            )
            for n in range(9)
        ),
        make_provider_claims("tiny", num_claims=1, denial_rate=1.0),
        make_provider_claims("unlabelled", specialty=None),
        make_provider_claims("dear", price=400),
        make_provider_claims("denied", denial_rate=0.5),
        make_provider_claims("self-referrer", self_referral_rate=0.5),
    ]
    claims_df = make_claims_df(
        spark, *(row for rows in claims_by_provider for row in rows)
    )
    ranked = rank_unusual_providers(claims_df).orderBy("audit_rank").collect()
    assert [row.audit_rank for row in ranked] == list(
        range(1, len(claims_by_provider) + 1)
    )
    assert {row.provider_id: row.main_signal for row in ranked[:3]} == {
        "dear": "price_level",
        "denied": "denial_rate",
        "self-referrer": "self_referral_rate",
    }
