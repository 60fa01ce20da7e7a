"""Feature store persistence: `features` and `lineage` tables, committed together atomically."""

import json
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.features.lineage import build_lineage
from claimloom.functions.quoting import text_sql
from claimloom.operators.joins import Lookup
from claimloom.operators.versions import diff_by_key
from claimloom.quality.validation import require_valid_features
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.schema import FEATURE_COLUMNS, FEATURE_KEY, LINEAGE_COLUMNS
from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import VersionLog
from claimloom.workspace import run_concurrently, scratch_scope

CHANGE_COLUMNS = ("feature_id", *FEATURE_KEY, "change_type", "old_value", "new_value")

_RECIPE = "recipe.json"


@dataclass(frozen=True)
class StoreVersion:
    """The tables of a single store version. Immutable once committed."""

    spark: SparkSession
    folder: str

    @property
    def features(self) -> DataFrame:
        """The features table, with one row per entity and feature."""
        return self.read("features", FEATURE_COLUMNS)

    @property
    def lineage(self) -> DataFrame:
        """The lineage table, with one row per feature row."""
        return self.read("lineage", LINEAGE_COLUMNS)

    @property
    def changes(self) -> DataFrame:
        """The rows changed since the previous version. Only exists for versions from an update."""
        return self.read("changes", CHANGE_COLUMNS)

    def write_features(self, features: DataFrame) -> None:
        """Write features so lookups by type, name and id can prune partitions and Parquet pages."""
        sorted_df = features.sortWithinPartitions(
            "entity_type", "feature_name", "entity_id"
        )
        sorted_df.write.partitionBy("entity_type").parquet(f"{self.folder}/features")

    def write_lineage(self, lineage: DataFrame) -> None:
        """Write the lineage rows."""
        lineage.write.parquet(f"{self.folder}/lineage")

    def write_changes(self, changes: DataFrame) -> None:
        """Write the change log."""
        changes.write.parquet(f"{self.folder}/changes")

    def write_recipe(self, as_of: date, rules: Rules) -> None:
        """Write the build config: the as-of date and rules used to compute the features."""
        config = {"as_of_date": as_of.isoformat(), "rules": asdict(rules)}
        filesystem.write_text(
            self.spark, f"{self.folder}/{_RECIPE}", json.dumps(config, indent=2)
        )

    def recipe(self) -> tuple[date, Rules]:
        """Return the as-of date and rules used to build this version."""
        if not filesystem.exists(self.spark, f"{self.folder}/{_RECIPE}"):
            raise FileNotFoundError(f"{self.folder} was not built from claims")
        config = json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/{_RECIPE}")
        )
        return date.fromisoformat(config["as_of_date"]), Rules.from_mapping(
            config["rules"]
        )

    def read(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        """Read `columns` as strings from a table in this version."""
        schema = ", ".join(f"{name} string" for name in columns)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{table}")
            .select(*columns)
        )


class FeatureStore:
    """A versioned feature store. An interrupted write leaves the previous version in place."""

    def __init__(
        self, spark: SparkSession, location: Location, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.location = location
        self.rules = rules
        self.versions = VersionLog(spark, location)

    def exists(self) -> bool:
        """Return whether the store has a current committed version."""
        return bool(self.versions.live())

    def current(self) -> StoreVersion:
        """Return the latest committed version."""
        if not (live_paths := self.versions.live()):
            raise FileNotFoundError(
                f"no feature store has been built at {self.location}"
            )
        return StoreVersion(self.spark, live_paths[-1])

    def draft(self) -> StoreVersion:
        """Create an empty version that is invisible to readers until committed."""
        return StoreVersion(self.spark, self.versions.begin())

    def replace(
        self, features: DataFrame, as_of: date, run_time: datetime | None = None
    ) -> StoreVersion:
        """Validate `features` and overwrite the store with them, rebuilding the lineage."""
        require_valid_features(features)
        draft = self.draft()
        draft.write_features(features)
        # Build lineage from the written rows to guarantee a one-to-one match with them.
        draft.write_lineage(build_lineage(draft.features, as_of, self.rules, run_time))
        draft.write_recipe(as_of, self.rules)
        self.versions.commit(draft.folder)
        return draft

    def withdraw(self) -> None:
        """Leave the store without a current version. Files of earlier versions are retained."""
        self.versions.commit()

    @scratch_scope()
    def update(
        self, features: DataFrame, as_of: date, run_time: datetime | None = None
    ) -> StoreVersion:
        """Insert, update and delete stored rows to match `features`, and write a change log.

        Unchanged rows keep their lineage, so `last_updated` reflects when a value last changed.
        """
        require_valid_features(features)
        current, draft = self.current(), self.draft()
        draft.write_changes(
            diff_by_key(
                current.features,
                features,
                ["feature_id", *FEATURE_KEY],
                "feature_value",
                labels=("insert", "delete", "update"),
            )
        )
        changed_ids = Lookup(draft.changes.select("feature_id"), ["feature_id"])
        upserts = draft.changes.filter("change_type != 'delete'").selectExpr(
            "feature_id",
            *FEATURE_KEY,
            "new_value AS feature_value",
            f"{text_sql(as_of.isoformat())} AS as_of_date",
        )
        new_features = changed_ids.join(current.features, "anti").unionByName(upserts)
        new_lineage = changed_ids.join(current.lineage, "anti").unionByName(
            build_lineage(upserts, as_of, self.rules, run_time)
        )
        run_concurrently(
            self.spark,
            [
                lambda: draft.write_features(new_features),
                lambda: draft.write_lineage(new_lineage),
            ],
        )
        draft.write_recipe(as_of, self.rules)
        self.versions.commit(draft.folder)
        return draft


class FeatureHistory:
    """One feature store per as-of date under a location, so each run is written in isolation."""

    def __init__(
        self, spark: SparkSession, location: Location, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.location = location
        self.rules = rules

    def run(self, as_of: date | str) -> FeatureStore:
        """Return the feature store for an as-of date."""
        return FeatureStore(self.spark, f"{self.location}/{as_of}", self.rules)

    @property
    def features(self) -> DataFrame:
        """The feature rows of all committed runs."""
        return self._read("features", FEATURE_COLUMNS)

    @property
    def lineage(self) -> DataFrame:
        """The lineage of all committed runs, with one row per feature row."""
        return self._read("lineage", LINEAGE_COLUMNS)

    def _read(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        stores = map(self.run, filesystem.list_names(self.spark, self.location))
        dfs = [
            store.current().read(table, columns) for store in stores if store.exists()
        ]
        empty_df = self.spark.range(0).selectExpr(
            *(f"string(NULL) AS {name}" for name in columns)
        )
        return reduce(DataFrame.union, dfs, empty_df)
