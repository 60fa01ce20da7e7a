"""Features and alerts that are updated incrementally as claims arrive.

Each is a streaming aggregation whose changed rows are upserted into a table. A monotonically
increasing count serves as the row version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.features import catalog
from claimloom.features.compute import aggregate_by_entity
from claimloom.functions.clinical import is_emergency_sql
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import KeyedTable
from claimloom.streaming.runtime import Schedule

# The member features that depend neither on the as-of date nor on other members.
LIVE_MEMBER_FEATURES = (
    "risk_score",
    "chronic_condition_count",
    "er_visit_count",
    "readmission_flag",
    "medication_adherence",
)


def member_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return the table of claim count, live features (unrounded) and total cost per member."""
    return KeyedTable(spark, location, ["member_id"], ["claim_count"])


def start_member_features(
    claims: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that upserts into a `member_table`, using the batch feature definitions."""
    entity = catalog.build_member_entity(rules).only(
        LIVE_MEMBER_FEATURES, keep=["total_allowed"]
    )
    formulas = {feature.name: feature.formula for feature in entity.features}
    member_features = aggregate_by_entity(claims, entity).selectExpr(
        "member_id",
        "claim_count",
        *(
            f"{entity.over_columns(formulas[name])} AS {name}"
            for name in LIVE_MEMBER_FEATURES
        ),
        "total_allowed",
    )
    return schedule.for_each_batch(member_features, "member_features", table.upsert)


def provider_month_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return the table of provider denial, readmission and adverse event rates by service month."""
    return KeyedTable(
        spark, location, ["provider_id", "service_month"], ["claim_count"]
    )


def start_provider_rates(
    claims: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that upserts monthly rates into a `provider_month_table`."""
    monthly_rates = (
        claims.groupBy(
            "provider_id", F.trunc("service_date", "month").alias("service_month")
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("denial_flag").alias("claims_denial_rate"),
            F.avg("readmission_30d").alias("readmission_rate"),
            F.avg("adverse_event_flag").alias("adverse_event_rate"),
        )
        .withColumn("service_month", F.date_format("service_month", "yyyy-MM"))
    )
    return schedule.for_each_batch(monthly_rates, "provider_rates", table.upsert)


def alert_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return the table of frequent ER visit alerts, keyed by member and alert date."""
    return KeyedTable(spark, location, ["member_id", "alert_date"], ["er_days"])


def start_emergency_alerts(
    claims: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    min_days: int = 3,
    window_days: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that upserts frequent ER visit alerts into an `alert_table`.

    An ER visit day triggers an alert if the member has at least `min_days` such days in the
    trailing `window_days`, including that day.

    Dates are grouped into buckets of `window_days` days. The state per member and bucket is a
    single integer bitmask with one bit per day of that bucket and the previous one, which is enough
    to evaluate every alert in the bucket. Each claim sets one bit in each of two bitmasks, so late
    and duplicate claims are handled correctly.
    """
    if not 1 <= window_days <= 32:
        raise ValueError("the window must be 1 to 32 days long")
    width = window_days
    bucket_sql = f"floor(day / {width})"
    bitmasks = (
        claims.filter(is_emergency_sql(rules))
        .selectExpr("member_id", "unix_date(service_date) AS day")
        .withColumn("origin", F.expr(f"explode(array({bucket_sql} - 1, {bucket_sql}))"))
        .groupBy("member_id", "origin")
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int(day - origin * {width})))").alias("bits")
        )
    )
    window_bits_sql = f"shiftrightunsigned(bits, bit - {width - 1}) & {2**width - 1}L"
    alerts = (
        bitmasks.withColumn(
            "bit", F.expr(f"explode(sequence({width}, {2 * width - 1}))")
        )
        .filter("getbit(bits, bit) = 1")
        .selectExpr(
            "member_id",
            f"date_from_unix_date(int(origin * {width} + bit)) AS alert_date",
            f"bit_count({window_bits_sql}) AS er_days",
        )
        .filter(F.col("er_days") >= min_days)
    )
    return schedule.for_each_batch(alerts, "emergency_alerts", table.upsert)
