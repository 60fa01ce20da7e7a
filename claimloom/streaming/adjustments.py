"""Incrementally update service frequency and cost as claim corrections and voids arrive."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.numeric import (
    finalize_sum_sql,
    merge_partial_sums_sql,
    partial_sum_sql,
)
from claimloom.operators.joins import Lookup, lookup_join
from claimloom.plans.corrections import ADJUSTMENT_ORDER
from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import COMPACT_AFTER, VersionLog
from claimloom.streaming.runtime import Schedule

CLAIMS_PER_BUCKET = 10_000_000

# The ordering columns come first, so a newer decision compares greater as a struct.
_DECISION_COLUMNS = (*ADJUSTMENT_ORDER, "is_void", "service_code", "allowed_amount")


class BaseClaims:
    """A snapshot of a ledger's initial claims, hash-bucketed for lookups by claim id.

    `claims` is copied only the first time a location is used. An adjustment therefore always
    retracts exactly what was originally added, even if the landed claims change later.
    """

    def __init__(self, claims: DataFrame, location: Location, claims_per_part: int):
        self.spark = claims.sparkSession
        df = claims.select("claim_id", "service_code", "allowed_amount")
        self.schema = df.schema
        versions = VersionLog(self.spark, location)
        if not versions.live():
            with versions.writing() as path:
                self._copy(df, path, df.count() // claims_per_part + 1)
        (self.folder,) = versions.live()
        self.parts = int(filesystem.read_text(self.spark, f"{self.folder}/parts"))

    def totals(self) -> DataFrame:
        """Return the claim count and total cost per service."""
        return self.spark.read.parquet(f"{self.folder}/totals")

    def with_ids(self, claim_ids: DataFrame) -> DataFrame:
        """Look up claims by distinct `claim_ids`, reading only the buckets they hash to."""
        buckets = claim_ids.select(_hash_bucket(self.parts)).distinct().collect()
        existing_names = filesystem.list_names(self.spark, f"{self.folder}/claims")
        bucket_names = {f"part={row.part}" for row in buckets}.intersection(
            existing_names
        )
        paths = [f"{self.folder}/claims/{name}" for name in bucket_names]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return lookup_join(df, claim_ids, ["claim_id"], "semi")

    def _copy(self, df: DataFrame, path: str, num_buckets: int) -> None:
        bucketed_df = df.select("*", _hash_bucket(num_buckets)).hint(
            "rebalance", "part"
        )
        sorted_df = bucketed_df.sortWithinPartitions("part", "claim_id")
        sorted_df.write.partitionBy("part").parquet(f"{path}/claims")
        snapshot = self.spark.read.schema(self.schema).parquet(f"{path}/claims")
        _to_ledger_entries(snapshot, 1).write.parquet(f"{path}/totals")
        filesystem.write_text(self.spark, f"{path}/parts", str(num_buckets))


class ServiceLedger:
    """Claim counts and costs per service, initialized from `claims` and updated by adjustments.

    Each version atomically commits the totals and the decisions that produced them. Updates are
    idempotent: an adjustment is ignored unless it is newer than its claim's recorded decision.
    Once there are more than `compact_after` versions, they are compacted into one that holds the
    latest decision per claim.
    """

    def __init__(
        self,
        claims: DataFrame,
        location: Location,
        compact_after: int = COMPACT_AFTER,
        claims_per_part: int = CLAIMS_PER_BUCKET,
    ):
        self.spark = claims.sparkSession
        self.base = BaseClaims(claims, f"{location}/_base", claims_per_part)
        self.versions = VersionLog(self.spark, location)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return `frequency_annual` and `avg_cost` for each service that still has claims."""
        avg_cost = f"{finalize_sum_sql('cost')} / claims AS avg_cost"
        return self._totals().selectExpr(
            "service_code", "claims AS frequency_annual", avg_cost
        )

    def apply(self, adjustments: DataFrame) -> None:
        """Retract each newly adjusted claim's previous contribution and add its adjusted values."""
        updates = self._winners(adjustments)
        with self.versions.writing(replaces=False) as path:
            updates.write.parquet(f"{path}/decisions")
            updates = self.spark.read.schema(updates.schema).parquet(
                f"{path}/decisions"
            )
            first_adjusted_ids = updates.filter("overruled IS NULL").select("claim_id")
            entries = [
                self._totals(),
                _to_ledger_entries(self.base.with_ids(first_adjusted_ids), -1),
                _to_ledger_entries(
                    updates.select("overruled.*").filter("NOT is_void"), -1
                ),
                _to_ledger_entries(
                    updates.select("decision.*").filter("NOT is_void"), 1
                ),
            ]
            _sum_by_service(reduce(DataFrame.unionByName, entries)).write.parquet(
                f"{path}/totals"
            )
        if len(self.versions.live()) > self.compact_after:
            with self.versions.writing() as path:
                _get_latest_decisions(self._decisions()).write.parquet(
                    f"{path}/decisions"
                )
                self._totals().write.parquet(f"{path}/totals")

    def _winners(self, adjustments: DataFrame) -> DataFrame:
        """Return claims with a newer `decision`, along with the one it supersedes (`overruled`)."""
        incoming = _get_latest_decisions(
            adjustments.select(
                "claim_id", F.struct(*_DECISION_COLUMNS).alias("decision")
            )
        )
        if self.versions.live():
            lookup = Lookup(incoming, ["claim_id"])
            incoming = lookup.rows
            previous = _get_latest_decisions(lookup.join(self._decisions(), "semi"))
        else:
            previous = incoming.limit(0)
        joined_df = incoming.join(
            previous.toDF("claim_id", "overruled"), "claim_id", "left"
        )
        return joined_df.filter("overruled IS NULL OR decision > overruled")

    def _decisions(self) -> DataFrame:
        paths = [f"{path}/decisions" for path in self.versions.live()]
        return self.spark.read.parquet(*paths).select("claim_id", "decision")

    def _totals(self) -> DataFrame:
        if live_paths := self.versions.live():
            return self.spark.read.parquet(f"{live_paths[-1]}/totals")
        return self.base.totals()


def start_adjustments(
    adjustments: DataFrame, ledger: ServiceLedger, schedule: Schedule
) -> StreamingQuery:
    """Start a query that applies each micro-batch of adjustments to the ledger."""
    return schedule.for_each_batch(adjustments, "adjustments", ledger.apply)


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("claim_id").agg(F.max("decision").alias("decision"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("claim_id"), F.lit(num_buckets)).alias("part")


def _to_ledger_entries(claims: DataFrame, sign: int) -> DataFrame:
    """Sum claims into one signed entry per service. Sums are exact, so retractions do not drift."""
    cost = F.expr(partial_sum_sql(f"{sign} * allowed_amount")).alias("cost")
    return claims.groupBy("service_code").agg(
        (sign * F.count("*")).alias("claims"), cost
    )


def _sum_by_service(entries: DataFrame) -> DataFrame:
    sums = F.sum("claims").alias("claims"), F.expr(
        merge_partial_sums_sql("cost")
    ).alias("cost")
    return entries.groupBy("service_code").agg(*sums).filter("claims > 0")
