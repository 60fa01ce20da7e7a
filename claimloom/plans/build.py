"""Jobs that build and refresh the feature store from the claims landing table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import compute_long_features
from claimloom.features.point_in_time import filter_claims_as_of
from claimloom.plans.ingest import consolidate_deliveries, ingest_files
from claimloom.quality.metrics import quality_metrics, row_totals
from claimloom.quality.validation import check_claims, require_valid_claims, cast_claims
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.schema import CLAIMS_SOURCE
from claimloom.sources.deliveries import Deliveries
from claimloom.sources.filesystem import Location
from claimloom.sources.reports import write_manifest, write_metrics
from claimloom.sources.tables import Table
from claimloom.store.reports import standard_reports
from claimloom.store.storage import FeatureHistory, FeatureStore, StoreVersion
from claimloom.workspace import run_concurrently, scratch_scope


@scratch_scope()
def build_store(
    spark: SparkSession,
    landing_path: Location,
    store_path: Location,
    output_path: Location | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> StoreVersion:
    """Compute all features and overwrite the store with the features and their lineage.

    If `output_path` is given, the schema manifest and quality metrics are written there. Nothing is
    written if the claims or the feature rows fail validation.
    """
    claims = cast_claims(Table(spark, landing_path).read())
    totals = check_claims(claims, row_totals(claims) if output_path else ())

    def write_features() -> StoreVersion:
        return FeatureStore(spark, store_path, rules).replace(
            compute_long_features(claims, as_of, rules), as_of
        )

    if output_path is None:
        return write_features()
    version, claim_id_count = run_concurrently(
        spark, [write_features, claims.select("claim_id").distinct().count]
    )
    precomputed_metrics = {
        **totals,
        **_entity_counts(version, rules),
        "claim_id": claim_id_count,
    }
    write_manifest(
        spark, output_path, {"features": version.features, CLAIMS_SOURCE: claims}
    )
    write_metrics(spark, output_path, quality_metrics(claims, **precomputed_metrics))
    return version


@scratch_scope()
def refresh_store(
    spark: SparkSession, landing_path: Location, store_path: Location
) -> StoreVersion:
    """Refresh an existing store after claim adjustments; the result's `changes` holds the diff.

    Reuses the as-of date and rules of the original build. Tiers, ranks and outlier flags can change
    even for entities with no adjusted claims, so all entities are recomputed. Selecting only the
    affected entities' claims would also require a full table scan.
    """
    as_of, rules = FeatureStore(spark, store_path).current().recipe()
    claims = require_valid_claims(Table(spark, landing_path).read())
    return FeatureStore(spark, store_path, rules).update(
        compute_long_features(claims, as_of, rules), as_of
    )


def build_history(
    spark: SparkSession,
    landing_path: Location,
    history_path: Location,
    dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> FeatureHistory:
    """Build or rebuild the feature run for each date from the claims known as of that date.

    Runs for other dates are unchanged. A date with no known claims has no rows.
    """
    history = FeatureHistory(spark, history_path, rules)
    claims = cast_claims(Table(spark, landing_path).read())
    first_known_expr = F.expr("min(greatest(service_date, date(received_at))) AS day")
    first_known_date = (
        check_claims(claims, [first_known_expr], may_be_empty=True)["day"] or date.max
    )

    @scratch_scope()
    def build_run(as_of: date) -> None:
        if as_of < first_known_date:
            history.run(as_of).withdraw()
        else:
            history.run(as_of).replace(
                compute_long_features(filter_claims_as_of(claims, as_of), as_of, rules),
                as_of,
            )

    run_concurrently(spark, [partial(build_run, as_of) for as_of in set(dates)])
    return history


def history_from_deliveries(
    spark: SparkSession,
    files: Location | Deliveries,
    submissions_path: Location,
    base_path: Location,
    dates: Sequence[date],
    date_formats: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> FeatureHistory:
    """Consolidate all deliveries and build a feature run for each date.

    Writes `claims`, `history` and `outputs` under `base_path`.
    """
    landing_path, history_path, output_path = (
        f"{base_path}/{name}" for name in ("claims", "history", "outputs")
    )
    consolidate_deliveries(
        spark, files, submissions_path, landing_path, output_path, date_formats
    )
    return build_history(spark, landing_path, history_path, dates, rules)


def run_from_files(
    spark: SparkSession,
    source: Location | Deliveries,
    base_path: Location,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest delivered CSV files, build the store, and return its standard reports.

    Writes `claims`, `store` and `outputs` under `base_path`. If no file is valid, fails without
    creating a store.
    """
    landing_path, store_path, output_path = (
        f"{base_path}/{name}" for name in ("claims", "store", "outputs")
    )
    ingest_files(spark, source, landing_path, output_path)
    return standard_reports(
        build_store(spark, landing_path, store_path, output_path, as_of, rules).features
    )


def _entity_counts(version: StoreVersion, rules: Rules) -> dict[str, int]:
    """Return entity counts keyed by ID column, derived from the stored feature row counts."""
    row_counts = dict(version.features.groupBy("entity_type").count().collect())
    entities = catalog.build_entities(rules).items()
    return {
        entity.key: row_counts[entity_type] // len(entity.features)
        for entity_type, entity in entities
    }
