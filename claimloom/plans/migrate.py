"""Job that migrates runs from a legacy feature store to a new one and cleans up their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.identifiers import feature_id
from claimloom.operators.joins import lookup_join
from claimloom.quality.validation import require_columns, require_valid_features
from claimloom.schema import FEATURE_COLUMNS, FEATURE_KEY, LINEAGE_COLUMNS
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import Table
from claimloom.store.storage import FeatureStore, StoreVersion
from claimloom.workspace import run_concurrently, scratch_scope, materialize

# Strings that DataFrame libraries produce for missing values when casting a column to string.
NULL_STRINGS = ("nan", "None", "<NA>")

ID_MAP_COLUMNS = ("old_feature_id", "feature_id", *FEATURE_KEY, "as_of_date")
QUARANTINE_COLUMNS = (*LINEAGE_COLUMNS, "reason")

# For each feature row, deduplication keeps the lineage row that sorts highest by these columns.
_LINEAGE_DEDUP_ORDER = ("last_updated", "data_source", "calculation_sql")


@scratch_scope()
def migrate_store(
    spark: SparkSession, old_features: Location, old_lineage: Location, store: Location
) -> StoreVersion:
    """Replace `store` with all legacy feature rows, recomputing IDs and deduplicating lineage.

    Values in `NULL_STRINGS` become null. The new version also includes an `id_map` table and a
    `set_aside_lineage` table holding each quarantined lineage row and its `reason`: `orphan`,
    `copy` or `superseded`. All four tables are committed atomically. Source tables are unchanged.
    """
    features, lineage = (
        Table(spark, path).read() for path in (old_features, old_lineage)
    )
    require_valid_features(features)
    require_columns(lineage, LINEAGE_COLUMNS, "lineage rows")
    Table(spark, store).require_versioned()

    value = F.col("feature_value")
    cleaned = features.withColumnRenamed("feature_id", "old_feature_id").withColumns(
        {
            "feature_id": feature_id(),
            "feature_value": F.when(~value.isin(*NULL_STRINGS), value),
        }
    )
    target = FeatureStore(spark, store)
    draft = target.draft()
    steps = [
        lambda: draft.write_features(cleaned.select(*FEATURE_COLUMNS)),
        lambda: cleaned.select(*ID_MAP_COLUMNS).write.parquet(f"{draft.folder}/id_map"),
        lambda: _migrate_lineage(
            lineage, cleaned.select("old_feature_id", "feature_id"), draft
        ),
    ]
    run_concurrently(spark, steps)
    target.versions.commit(draft.folder)
    return draft


def read_migrated_rows(version: StoreVersion) -> DataFrame:
    """Return each migrated feature row with its old ID and lineage columns (null if missing)."""
    id_map = version.read("id_map", ID_MAP_COLUMNS)
    lineage = version.read("lineage", ("old_feature_id", *LINEAGE_COLUMNS[1:]))
    join_key = F.struct(*FEATURE_KEY, "as_of_date").alias("row")
    return (
        version.features.select("*", join_key)
        .join(id_map.select("old_feature_id", join_key), "row")
        .select("old_feature_id", *FEATURE_COLUMNS)
        .join(lineage, "old_feature_id", "left")
    )


def _migrate_lineage(
    lineage: DataFrame, id_map: DataFrame, draft: StoreVersion
) -> None:
    entry = F.struct(*_LINEAGE_DEDUP_ORDER).alias("entry")
    entries = lineage.select(F.col("feature_id").alias("old_feature_id"), entry)
    latest_entries = entries.groupBy("old_feature_id").agg(
        F.max("entry").alias("entry")
    )
    remapped = latest_entries.join(id_map, "old_feature_id").select("*", "entry.*")
    draft.write_lineage(
        remapped.select(*LINEAGE_COLUMNS, "old_feature_id").sortWithinPartitions(
            "feature_id"
        )
    )

    retained = draft.read("lineage", ("old_feature_id", *_LINEAGE_DEDUP_ORDER)).select(
        "old_feature_id", entry
    )
    retained_lookup = retained.withColumnRenamed("entry", "kept")
    rejected = lookup_join(
        materialize(entries.exceptAll(retained)), retained_lookup, ["old_feature_id"]
    )
    reason_sql = "if(kept IS NULL, 'orphan', if(kept = entry, 'copy', 'superseded'))"
    quarantined = rejected.selectExpr(
        "old_feature_id AS feature_id", "entry.*", f"{reason_sql} AS reason"
    )
    quarantined.select(*QUARANTINE_COLUMNS).write.parquet(
        f"{draft.folder}/set_aside_lineage"
    )
