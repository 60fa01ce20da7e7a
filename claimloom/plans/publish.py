"""Jobs that publish data to the archive, the serving table and the de-identified export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.clinical import age_sql
from claimloom.functions.identifiers import HmacTokenizer
from claimloom.functions.quoting import date_literal_sql
from claimloom.rules import DEFAULT_AS_OF
from claimloom.schema import FEATURE_KEY
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import KeyedTable, Snapshots, Table
from claimloom.store.runs import run_dates, select_run

# Ages are capped at this value because older members are rare enough to be re-identified.
AGE_CAP = 90
# Session config key for the export secret. Spark redacts values whose key contains "secret".
SECRET_CONFIG_KEY = "spark.claimloom.export.secret"


def archive_runs(features: DataFrame, location: Location) -> DataFrame:
    """Archive each run in `features` so it persists across builds, and return all archived runs.

    History, drift and point-in-time lookups read this archive. Each run overwrites any existing
    snapshot for the same date.
    """
    archive = Snapshots(features.sparkSession, location)
    for as_of in run_dates(features):
        archive.table(date.fromisoformat(as_of)).replace(select_run(features, as_of))
    return archive.read()


def serving_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return the serving table, which holds the latest value per entity and feature."""
    return KeyedTable(spark, location, FEATURE_KEY, ["as_of_date"])


def publish_runs(features: DataFrame, location: Location) -> DataFrame:
    """Upsert each run in `features` into the serving table and return that table.

    An older run never overwrites a newer value, so runs can be replayed or published out of order.
    A refreshed run overwrites its own earlier values.
    """
    table = serving_table(features.sparkSession, location)
    updates = features.select(*FEATURE_KEY, "feature_id", "feature_value", "as_of_date")
    # If there are no runs, perform one empty upsert so the table is still created.
    for as_of in run_dates(features) or [None]:
        table.upsert(select_run(updates, as_of))
    table.compact()
    return table.read()


def deidentify(
    claims: DataFrame, secret: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """De-identify claims by replacing IDs with HMAC tokens and generalizing dates to years.

    Tokens can only be joined across exports created with the same secret.
    """
    tokenizer = HmacTokenizer(claims.sparkSession, secret)
    return claims.select(
        *(
            tokenizer.token(id_type, F.col(f"{id_type}_id")).alias(f"{id_type}_token")
            for id_type in ("claim", "member", "provider")
        ),
        F.year("service_date").alias("service_year"),
        F.expr(
            f"least({age_sql('member_birth_date', date_literal_sql(as_of))}, {AGE_CAP})"
        ).alias("age"),
        "service_code",
        "place_of_service",
        "allowed_amount",
    )


def export_deidentified(
    claims: DataFrame, location: Location, secret: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the de-identified claims and return them."""
    return Table(claims.sparkSession, location).replace(
        deidentify(claims, secret, as_of)
    )
