"""Standard reports on a single feature run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.parsing import parse
from claimloom.schema import FEATURE_COLUMNS


def highest_risk_members(run: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` members by risk score, breaking ties by ascending ID."""
    scores = _select_feature(run, "member", "member_id", "risk_score", "double")
    return scores.orderBy(F.desc_nulls_last("risk_score"), "member_id").limit(count)


def providers_by_quality(run: DataFrame) -> DataFrame:
    """Return all providers and their specialties, by descending quality score."""
    return _get_provider_scores(run).orderBy(
        F.desc_nulls_last("quality_score_cms"), "provider_id"
    )


def best_providers_per_specialty(run: DataFrame, count: int = 3) -> DataFrame:
    """Return the top providers by quality score per specialty, breaking ties by ascending ID."""
    window = Window.partitionBy("specialty").orderBy(
        F.desc("quality_score_cms"), "provider_id"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives an entire specialty.
    return (
        _get_provider_scores(run)
        .filter("specialty IS NOT NULL AND quality_score_cms IS NOT NULL")
        .withColumn("leader_rank", F.row_number().over(window))
        .filter(F.col("leader_rank") <= count)
        .select("specialty", "leader_rank", "provider_id", "quality_score_cms")
    )


def outlier_services(run: DataFrame) -> DataFrame:
    """Return the service codes flagged as high-cost outliers."""
    flags = _select_feature(
        run, "service_line", "service_code", "outlier_flag", "string"
    )
    return flags.filter(F.col("outlier_flag") == "1").select("service_code")


def standard_reports(run: DataFrame) -> DataFrame:
    """Union the risk, quality and outlier reports, keyed by `report` and `entity_id`."""
    members = highest_risk_members(run).selectExpr(
        "'top_risk_members' AS report",
        "member_id AS entity_id",
        "string(NULL) AS specialty",
        "risk_score AS score",
    )
    providers = _get_provider_scores(run).selectExpr(
        "'quality_leaders' AS report",
        "provider_id AS entity_id",
        "specialty",
        "quality_score_cms AS score",
    )
    services = outlier_services(run).selectExpr(
        "'service_outliers' AS report", "service_code AS entity_id"
    )
    return members.unionByName(providers).unionByName(
        services, allowMissingColumns=True
    )


def first_rows(run: DataFrame, count: int = 15) -> DataFrame:
    """Return the first `count` rows in a deterministic order."""
    sorted_df = run.select(*FEATURE_COLUMNS).orderBy(
        "entity_type", "feature_name", "entity_id"
    )
    return sorted_df.limit(count)


def sample_lineage(lineage: DataFrame, count: int = 5) -> DataFrame:
    """Return `count` arbitrary lineage rows, omitting the lengthy calculation SQL."""
    return lineage.select("feature_id", "data_source", "last_updated").limit(count)


def _get_provider_scores(run: DataFrame) -> DataFrame:
    specialties = _select_feature(run, "provider", "provider_id", "specialty", "string")
    scores = _select_feature(
        run, "provider", "provider_id", "quality_score_cms", "double"
    )
    return specialties.join(scores, "provider_id").select(
        "specialty", "provider_id", "quality_score_cms"
    )


def _select_feature(
    run: DataFrame, entity_type: str, key_col: str, name: str, data_type: str
) -> DataFrame:
    df = run.filter(
        (F.col("entity_type") == entity_type) & (F.col("feature_name") == name)
    )
    return df.select(
        F.col("entity_id").alias(key_col), parse("feature_value", data_type).alias(name)
    )
