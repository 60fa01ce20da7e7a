"""Change history of feature values across stored runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.versions import diff_by_key
from claimloom.schema import FEATURE_KEY
from claimloom.store.runs import explode_run_pairs, run_dates, select_run

TIERS = ["low", "medium", "high"]
NO_TIER = "none"


def value_versions(features: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of feature values, with `valid_from` and `valid_to` dates.

    Each window partition has at most one row per run. A row missing from a run does not close its
    version.
    """
    window = Window.partitionBy(*FEATURE_KEY).orderBy("as_of_date")
    # Wrap in a struct to distinguish a null value from a missing previous row.
    value = F.struct("feature_value")
    return (
        features.withColumn("is_new", ~value.eqNullSafe(F.lag(value).over(window)))
        .filter("is_new")
        .select(
            *FEATURE_KEY,
            F.row_number().over(window).alias("version_number"),
            "feature_value",
            F.col("as_of_date").cast("date").alias("valid_from"),
            F.lead("as_of_date").over(window).cast("date").alias("valid_to"),
        )
    )


def latest_changes(features: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between the last two runs."""
    *_, old_date, new_date = [None, None, *run_dates(features)]
    return diff_by_key(
        select_run(features, old_date),
        select_run(features, new_date),
        FEATURE_KEY,
        "feature_value",
    )


def tier_transitions(features: DataFrame) -> DataFrame:
    """Count members by utilization tier transition between consecutive runs.

    Entries and exits are counted as transitions from and to `NO_TIER`.
    """
    tiers = (
        features.filter("entity_type = 'member' AND feature_name = 'utilization_tier'")
        .filter(F.col("feature_value").isin(TIERS))
        .withColumn(
            "level", F.array_position(F.lit(TIERS), F.col("feature_value")).cast("int")
        )
    )
    labels = F.lit([NO_TIER, *TIERS])
    return (
        explode_run_pairs(tiers, run_dates(features))
        .groupBy("from_date", "to_date", "entity_id")
        .agg(
            F.get(labels, F.expr("max(if(is_later, 0, level))")).alias("from_tier"),
            F.get(labels, F.expr("max(if(is_later, level, 0))")).alias("to_tier"),
        )
        .groupBy("from_date", "to_date", "from_tier", "to_tier")
        .agg(F.count("*").alias("members"))
    )
