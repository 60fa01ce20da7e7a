"""Member segmentation by age, risk and utilization."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import aggregate_by_entity
from claimloom.functions.clinical import age_sql
from claimloom.functions.quoting import date_literal_sql
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.workspace import materialize_and_aggregate

# K-means has converged once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_members(
    claims: DataFrame,
    num_segments: int = 5,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Assign each member a `segment` by k-means on standardized features, lowest cost first."""
    feature_exprs = {
        "log_cost": "log1p(total_allowed)",
        "log_claims": "log1p(claim_count)",
        "log_er_claims": "log1p(er_claims)",
        "risk": "risk_total / claim_count",
        "age": age_sql("birth_date", date_literal_sql(as_of)),
    }
    features = aggregate_by_entity(
        claims, catalog.build_member_entity(rules), as_of
    ).selectExpr(
        "member_id",
        *(f"double({sql}) AS {name}" for name, sql in feature_exprs.items()),
    )
    moments = F.array(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_exprs)
    )
    # Seeded initialization picks centroids by row position, so sort to make runs reproducible.
    features, stats = materialize_and_aggregate(
        features.sortWithinPartitions("member_id"), moments
    )
    if not any(stddev for _, stddev in stats):
        return features.selectExpr("member_id", "0 AS segment")

    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_exprs, stats, strict=True)
    ]
    vectors = features.select(
        "member_id", array_to_vector(F.array(*standardized)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=100, solver="row"
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        "member_id", F.get(segment_ids, F.col("prediction")).alias("segment")
    )
