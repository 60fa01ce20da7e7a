"""Jobs that correct the claims landing table: adjustments, voids, duplicates and restatements."""

from pyspark.sql import DataFrame

from claimloom.errors import ValidationError
from claimloom.operators.joins import lookup_join
from claimloom.operators.versions import get_latest_records
from claimloom.quality.validation import check_claims, require_columns, cast_claims
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import Table
from claimloom.workspace import scratch_scope

# Sort columns for a claim's adjustments; the one with the greatest values is applied.
ADJUSTMENT_ORDER = ("received_at", "adjustment_id")
# Sort columns for a claim's rows; the one with the greatest values is the latest version.
VERSION_ORDER = ("received_at", "allowed_amount", "paid_amount")


def apply_adjustments(claims: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Upsert each claim's latest adjustment, replacing all its rows, or deleting them if voided."""
    adjusted_ids = adjustments.select("claim_id").distinct()
    unadjusted_claims = lookup_join(claims, adjusted_ids, ["claim_id"], "anti")
    upserts = (
        get_latest_records(adjustments, ["claim_id"], ADJUSTMENT_ORDER)
        .filter("NOT is_void")
        .drop("adjustment_id", "is_void")
    )
    return unadjusted_claims.unionByName(upserts, allowMissingColumns=True)


@scratch_scope()
def require_valid_adjustments(adjustments: DataFrame) -> DataFrame:
    """Cast the adjustments, raising unless each has a claim ID and is a void or a valid claim."""
    require_columns(adjustments, ["is_void", *ADJUSTMENT_ORDER], "adjustments")
    typed_adjustments = cast_claims(adjustments)
    if not typed_adjustments.filter("claim_id IS NULL OR is_void IS NULL").isEmpty():
        raise ValidationError("an adjustment lacks its claim_id or is_void", "null_id")
    check_claims(typed_adjustments.filter("NOT is_void"), may_be_empty=True)
    return typed_adjustments


@scratch_scope()
def merge_adjustments(
    adjustments: DataFrame, landing_path: Location, take_over: bool = False
) -> DataFrame:
    """Idempotently merge adjustments into the landing table and return the updated claims.

    Nothing is written if any adjustment is invalid. See `Table.replace` for `take_over`.
    """
    table = Table(adjustments.sparkSession, landing_path)
    merged = apply_adjustments(table.read(), require_valid_adjustments(adjustments))
    return table.replace(merged, take_over=take_over)


def keep_latest_versions(claims: DataFrame, target_path: Location) -> DataFrame:
    """Write and return the latest row per claim ID, with its `row_count` before deduplication."""
    latest = get_latest_records(
        claims.drop("row_count"), ["claim_id"], VERSION_ORDER, count_as="row_count"
    )
    return Table(claims.sparkSession, target_path).replace(latest)
