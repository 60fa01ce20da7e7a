"""Rank providers for audit by how far they deviate from peers in the same specialty."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.analytics.referrals import referrer_dependence
from claimloom.features.compute import aggregate_by_entity
from claimloom.features.definitions import Mode, Entity, Aggregate
from claimloom.functions.numeric import round_four_places_sql
from claimloom.operators.joins import lookup_join
from claimloom.operators.running import with_running_aggregates
from claimloom.workspace import materialize


class Signal(NamedTuple):
    """A metric averaged over claims, for which high values are anomalous.

    `basis` is the sample size in claims, and `noise` is the per-claim standard deviation.
    `least_spread` is a floor on the between-provider standard deviation, so some variation is
    tolerated even when all peers have the same value.
    """

    sql: str
    basis: str
    noise: float
    least_spread: float


SIGNALS = {
    # Log price relative to the baseline for the service and place, which controls for service mix.
    "price_level": Signal(
        "try_divide(markup, priced_claims)", "priced_claims", 0.5, 0.1
    ),
    "denial_rate": Signal("denied / claim_count", "claim_count", 0.4, 0.03),
    "self_referral_rate": Signal(
        "self_referred / claim_count", "claim_count", 0.4, 0.15
    ),
    "top_referrer_share": Signal("top_share", "referred_claims", 0.5, 0.2),
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def rank_unusual_providers(claims: DataFrame) -> DataFrame:
    """Return each provider's signals, their z-scores, an `anomaly_score` and an `audit_rank`.

    The baseline for each specialty uses the median and quartiles, which are robust to outliers.
    The variance includes the provider's own sampling error, so two denials out of three don't
    outrank two hundred out of a thousand. The score is the L2 norm of the positive z-scores, and
    `main_signal` is the signal with the highest z-score.
    """
    profiles = materialize(
        _build_provider_profiles(claims).withColumn("peer_group", F.struct("specialty"))
    )
    peer_stats = profiles.groupBy("peer_group").agg(
        F.count("*").alias("peers"),
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_usual")
            for name in SIGNALS
        ),
    )
    z_scores = lookup_join(profiles, peer_stats, ["peer_group"]).selectExpr(
        "provider_id",
        "specialty",
        "peers",
        "claim_count",
        *SIGNALS,
        *(
            f"{_z_score_sql(name, signal)} AS {name}_z"
            for name, signal in SIGNALS.items()
        ),
    )
    l2_norm = (
        f"sqrt({' + '.join(f'pow(greatest({name}_z, 0), 2)' for name in SIGNALS)})"
    )
    signal_structs = ", ".join(
        f"named_struct('z', {name}_z, 'name', '{name}')" for name in SIGNALS
    )
    scored = z_scores.selectExpr(
        "*",
        f"{round_four_places_sql(l2_norm)} AS anomaly_score",
        f"CASE WHEN {l2_norm} > 0 THEN greatest({signal_structs}).name END AS main_signal",
    )
    rank_input = scored.selectExpr("*", "-anomaly_score AS normality", "1 AS providers")
    return with_running_aggregates(
        rank_input, [], ["normality", "provider_id"], sums=["providers"]
    ).select(F.col("running_providers").alias("audit_rank"), *scored.columns)


def _build_provider_profiles(claims: DataFrame) -> DataFrame:
    # ln(0) is null, so zero prices are excluded from the price aggregates.
    priced = claims.withColumn("log_price", F.ln("allowed_amount")).fillna(
        {"place_of_service": ""}
    )
    join_keys = ["service_code", "place_of_service"]
    baseline_prices = priced.groupBy(join_keys).agg(
        F.avg("log_price").alias("usual_log_price")
    )
    measures = {
        "specialty": Mode("provider_specialty"),
        "claim_count": Aggregate("sum", "1"),
        "priced_claims": Aggregate("sum", "int(allowed_amount > 0)"),
        "markup": Aggregate("sum", "log_price - usual_log_price"),
        "denied": Aggregate("sum", "int(denial_flag > 0)"),
        "self_referred": Aggregate("sum", "int(referring_provider_id <=> provider_id)"),
    }
    provider = Entity("provider", "provider_id", measures, features=())
    totals = aggregate_by_entity(
        lookup_join(priced, baseline_prices, join_keys), provider
    )
    return totals.join(referrer_dependence(claims), "provider_id").selectExpr(
        "provider_id",
        "specialty",
        "claim_count",
        "priced_claims",
        "referred_claims",
        *(f"{signal.sql} AS {name}" for name, signal in SIGNALS.items()),
    )


def _z_score_sql(name: str, signal: Signal) -> str:
    quartiles = f"{name}_usual"
    robust_stddev = f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}D, {signal.least_spread}D)"
    sampling_variance = f"try_divide({signal.noise**2}D, {signal.basis})"
    return f"coalesce(({name} - {quartiles}[1]) / sqrt(pow({robust_stddev}, 2) + {sampling_variance}), 0)"
