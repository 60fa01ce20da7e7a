"""Job that backfills historical snapshots of the member features."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.features import catalog
from claimloom.features.compute import add_population_measures, build_feature_columns
from claimloom.features.point_in_time import compute_member_snapshots
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import Snapshots
from claimloom.workspace import run_concurrently, scratch_scope, materialize


@scratch_scope()
def backfill_snapshots(
    claims: DataFrame,
    location: Location,
    dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
    rewrite: bool = False,
) -> list[date]:
    """Write point-in-time member features for each date and return the dates written.

    The features are stored as `Snapshots` at `location`. Dates completed by an earlier run are
    skipped unless `rewrite` is set.
    """
    spark = claims.sparkSession
    snapshots = Snapshots(spark, location)
    pending_dates = [
        as_of
        for as_of in sorted(set(dates))
        if rewrite or not snapshots.table(as_of).exists()
    ]
    if not pending_dates:
        return []

    member_entity = catalog.build_member_entity(rules)
    summaries = materialize(
        compute_member_snapshots(claims, pending_dates, rules),
        partition_by=["as_of_date"],
    )

    def write_snapshot(as_of: date) -> None:
        measures = add_population_measures(
            summaries.filter(F.col("as_of_date") == as_of), member_entity
        )
        snapshot = measures.select(
            "as_of_date",
            member_entity.key,
            *build_feature_columns(member_entity, as_of)
        )
        snapshots.table(as_of).replace(snapshot)

    run_concurrently(spark, [partial(write_snapshot, as_of) for as_of in pending_dates])
    return pending_dates
