"""Member analytics based on service dates: primary provider, days covered and readmissions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.quoting import date_literal_sql
from claimloom.rules import DEFAULT_AS_OF

INPATIENT_PLACE = "INPATIENT"

# Days per bitmap word, small enough that the shifts below cannot overflow a 64-bit integer.
_DAYS_PER_BITMAP_WORD = 62


def primary_providers(claims: DataFrame) -> DataFrame:
    """Return the provider with the most visit days for each member.

    Ties are broken by the latest visit, then the lowest provider ID.
    """
    visits = (
        claims.select("member_id", "provider_id", "service_date")
        .distinct()
        .groupBy("member_id", "provider_id")
        .agg(
            F.count("*").alias("visit_days"), F.max("service_date").alias("last_visit")
        )
    )
    sort_key = "struct(-visit_days, -unix_date(last_visit), provider_id)"
    return (
        visits.groupBy("member_id")
        .agg(
            F.expr(
                f"min_by(struct(provider_id, visit_days, last_visit), {sort_key}) AS chosen"
            ),
            F.count("*").alias("providers_seen"),
        )
        .select("member_id", "chosen.*", "providers_seen")
    )


def compute_days_covered(
    claims: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Compute each member's medication days covered and longest gap in the window ending `as_of`.

    Each supply interval is encoded as a bitmap over the window. Bitmaps are merged before the
    shuffle, count overlapping days once, and have a small fixed size regardless of claim count.
    """
    start = f"bigint(datediff(service_date, {date_literal_sql(as_of - timedelta(days - 1))}))"
    supply_intervals = claims.selectExpr(
        "member_id", f"{start} AS start", f"{start} + greatest(days_supply, 0) AS stop"
    )

    def bitmap_word_sql(offset: int) -> str:
        width = min(_DAYS_PER_BITMAP_WORD, days - offset)
        start_bit, stop_bit = (
            f"int(least(greatest({bound} - {offset}, 0), {width}))"
            for bound in ("start", "stop")
        )
        bitmask = f"bit_or(shiftleft(1L, {stop_bit}) - shiftleft(1L, {start_bit}))"
        return f"lpad(bin({bitmask}), {width}, '0')"

    # Build a bit string with one character per day, most recent day first.
    bitmap = " || ".join(
        bitmap_word_sql(offset)
        for offset in reversed(range(0, days, _DAYS_PER_BITMAP_WORD))
    )
    return (
        supply_intervals.groupBy("member_id")
        .agg(F.expr(bitmap).alias("calendar"))
        .withColumn("covered_days", F.expr("length(replace(calendar, '0', ''))"))
        .selectExpr(
            "member_id",
            "covered_days",
            f"covered_days / {days} AS covered_share",
            "length(array_max(split(calendar, '1+'))) AS longest_gap",
        )
    )


def readmissions(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """Return the derived and reported readmission flags for each member and inpatient day."""
    # Aggregate by day first so window partition size is bounded by the date range, not claim count.
    inpatient_days = (
        claims.filter(F.col("place_of_service") == INPATIENT_PLACE)
        .groupBy("member_id", "service_date")
        .agg(F.bool_or(F.col("readmission_30d") > 0).alias("reported_readmission"))
    )
    prev_date = F.lag("service_date").over(
        Window.partitionBy("member_id").orderBy("service_date")
    )
    return inpatient_days.withColumn(
        "days_since_previous", F.datediff("service_date", prev_date)
    ).selectExpr(
        "member_id",
        "service_date",
        "days_since_previous",
        f"(days_since_previous <= {within_days}) IS TRUE AS derived_readmission",
        "reported_readmission",
    )
