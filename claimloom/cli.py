"""Run the feature store's jobs and reports."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import costs, members, providers, referrals
from claimloom.errors import ValidationError
from claimloom.features import catalog, explain
from claimloom.features.point_in_time import month_ends
from claimloom.models import anomalies, denials, member_outcomes, segments
from claimloom.plans import backfill, build, corrections, ingest, migrate, publish
from claimloom.quality import metrics, profiles
from claimloom.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimloom.session import build_session
from claimloom.sources.claims import read_claims
from claimloom.sources.tables import Snapshots, Table
from claimloom.store import history, lookups, monitoring, reports
from claimloom.store.sql import query_store
from claimloom.store.storage import FeatureStore
from claimloom.streaming.jobs import STREAM_JOBS, StreamLocations
from claimloom.streaming.runtime import Schedule

Arguments = argparse.Namespace
Action = Callable[[SparkSession, Arguments], DataFrame | None]

REPORTS = {
    "top-risk": reports.highest_risk_members,
    "quality": reports.providers_by_quality,
    "specialty-leaders": reports.best_providers_per_specialty,
    "outliers": reports.outlier_services,
    "preview": reports.first_rows,
    "coverage": monitoring.coverage,
    "profile": monitoring.profile_values,
    "audit": monitoring.audit_runs,
}
HISTORY_REPORTS = {
    "versions": history.value_versions,
    "changes": history.latest_changes,
    "tier-moves": history.tier_transitions,
    "drift": monitoring.drift,
}
ANALYSES = {
    "metrics": metrics.measure_quality,
    "columns": profiles.profile_columns,
    "contradictions": profiles.count_contradictions,
    "duplicates": profiles.repeated_claims,
    "double-billing": profiles.repeated_services,
    "misspelt-ids": profiles.misspelt_ids,
    "cut-points": explain.cost_cut_points,
    "tiers": costs.profile_tiers,
    "monthly-cost": costs.monthly_cost_by_category,
    "lag": costs.lag_triangle,
    "high-cost": costs.claims_above_quantile,
    "prices": costs.estimate_price_quantiles,
    "peer-efficiency": providers.efficiency_among_peers,
    "service-mix": providers.adjust_for_service_mix,
    "primary-providers": members.primary_providers,
    "readmissions": members.readmissions,
    "referrers": referrals.referrer_dependence,
    "networks": referrals.networks,
    "communities": referrals.communities,
    "influence": referrals.influence,
    "anomalies": anomalies.rank_unusual_providers,
}
FORECASTS = {
    "denials": denials.score_denials,
    "readmissions": member_outcomes.score_readmissions,
    "costs": member_outcomes.forecast_costs,
}

_OPTIONS = {
    "--input": {"required": True, "help": "the file or folder to read"},
    "--landing": {"required": True, "help": "location of the landed claims"},
    "--store": {"required": True, "help": "location of the feature store"},
    "--outputs": {
        "required": True,
        "help": "folder for the metrics and other by-products",
    },
    "--target": {"required": True, "help": "location to write to"},
    "--format": {
        "choices": ["csv", "parquet"],
        "help": "for an input without a suffix",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "such as MM/dd/yyyy; repeatable",
    },
    "--keep-extra": {
        "action": "store_true",
        "help": "also land the columns beyond the 21",
    },
    "--take-over": {
        "action": "store_true",
        "help": "allow claims that another tool has landed",
    },
    "--submissions": {"required": True, "help": "Parquet batches of submitted claims"},
    "--runs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "as-of dates",
    },
    "--features": {"required": True, "help": "the Parquet features of the old store"},
    "--lineage": {"required": True, "help": "the Parquet lineage of the old store"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": DEFAULT_AS_OF,
        "help": "yyyy-mm-dd",
    },
    "--rules": {
        "type": Rules.from_json_file,
        "default": DEFAULT_RULES,
        "help": "JSON overrides",
    },
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a day of the first month",
    },
    "--last": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a day of the last month",
    },
    "--rewrite": {
        "action": "store_true",
        "help": "also redo the dates that are finished",
    },
    "--save": {
        "help": "write the whole result here as Parquet, instead of showing its start"
    },
    "--checkpoint": {"required": True, "help": "where the stream records its progress"},
    "--every": {
        "help": "such as '5 minutes'; without it the stream stops once it has caught up"
    },
    "--batch-bytes": {
        "type": int,
        "default": Schedule.batch_bytes,
        "help": "per micro-batch",
    },
    "--base": {"help": "the landed claims for 'adjustments', or the store for 'serve'"},
    "--archive": {"required": True, "help": "location of the archived runs"},
    "--segments": {"type": int, "default": 5, "help": "number of segments"},
    "report": {"choices": sorted(REPORTS)},
    "history": {"choices": sorted(HISTORY_REPORTS)},
    "analysis": {
        "choices": sorted(ANALYSES),
        "metavar": "analysis",
        "help": "%(choices)s",
    },
    "forecast": {"choices": sorted(FORECASTS)},
    "stream": {"choices": sorted(STREAM_JOBS)},
    "query": {"help": "Spark SQL over the views features and lineage"},
    "entity_type": {"choices": list(catalog.build_entities())},
    "entity_id": {},
    "feature_id": {},
}

_COMMANDS: dict[str, tuple[Action, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand with these `_OPTIONS`. Its docstring is the help text."""

    def register(action: Action) -> Action:
        _COMMANDS[name] = (action, options)
        return action

    return register


@_register_command(
    "ingest",
    "--input",
    "--landing",
    "--outputs",
    "--format",
    "--multiline",
    "--date-format",
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate a CSV or Parquet input and load it into the landing table, all or nothing."""
    read_options = args.format, args.multiline, args.date_format
    ingest.ingest_claims(spark, args.input, args.landing, args.outputs, *read_options)


@_register_command(
    "ingest-files", "--input", "--landing", "--outputs", "--date-format", "--keep-extra"
)
def _ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest the valid CSV files in a directory and report the rejected ones."""
    read_options = args.date_format, args.keep_extra
    ingest.ingest_files(spark, args.input, args.landing, args.outputs, *read_options)


@_register_command(
    "consolidate", "--input", "--submissions", "--landing", "--outputs", "--date-format"
)
def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Ingest valid CSV files and submitted batches into one table, preserving extra columns."""
    paths = args.input, args.submissions, args.landing, args.outputs
    ingest.consolidate_deliveries(spark, *paths, args.date_format)


@_register_command(
    "ingest-rows", "--input", "--landing", "--target", "--format", "--multiline"
)
def _ingest_rows(spark: SparkSession, args: Arguments) -> None:
    """Ingest valid rows and quarantine invalid rows at the target path."""
    submissions = read_claims(spark, args.input, args.format, args.multiline)
    ingest.ingest_with_quarantine(submissions, args.landing, args.target)


@_register_command("build", "--landing", "--store", "--outputs", "--as-of", "--rules")
def _build(spark: SparkSession, args: Arguments) -> None:
    """Compute all features from the landing table and overwrite the store."""
    build.build_store(
        spark, args.landing, args.store, args.outputs, args.as_of, args.rules
    )


@_register_command("build-runs", "--landing", "--target", "--runs", "--rules")
def _build_runs(spark: SparkSession, args: Arguments) -> None:
    """Build a point-in-time store for each as-of date under the target path."""
    build.build_history(spark, args.landing, args.target, args.runs, args.rules)


@_register_command("migrate", "--features", "--lineage", "--store")
def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Migrate all runs from a legacy store to a new one, repairing IDs, values and lineage."""
    migrate.migrate_store(spark, args.features, args.lineage, args.store)


@_register_command("run", "--input", "--target", "--as-of", "--rules", "--save")
def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the end-to-end pipeline from a directory of CSV files to the standard reports."""
    return build.run_from_files(spark, args.input, args.target, args.as_of, args.rules)


@_register_command("merge", "--input", "--landing", "--take-over")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet claim adjustments into the landing table."""
    corrections.merge_adjustments(
        spark.read.parquet(args.input), args.landing, args.take_over
    )


@_register_command("refresh", "--landing", "--store", "--save")
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the store from the landing table and list the changes."""
    return build.refresh_store(spark, args.landing, args.store).changes


@_register_command("deduplicate", "--landing", "--target")
def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Write the latest version of each claim in the landing table to the target path."""
    corrections.keep_latest_versions(Table(spark, args.landing).read(), args.target)


@_register_command(
    "backfill", "--landing", "--target", "--first", "--last", "--rules", "--rewrite"
)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill month-end snapshots of the member features."""
    claims = Table(spark, args.landing).read()
    dates = month_ends(args.first, args.last)
    backfill.backfill_snapshots(claims, args.target, dates, args.rules, args.rewrite)


@_register_command("archive", "--store", "--archive")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the store's current run."""
    publish.archive_runs(
        FeatureStore(spark, args.store).current().features, args.archive
    )


@_register_command("publish", "--store", "--target")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Upsert the store's features into a serving table."""
    publish.publish_runs(
        FeatureStore(spark, args.store).current().features, args.target
    )


@_register_command("export", "--landing", "--target", "--as-of")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export de-identified claims, using spark.claimloom.export.secret as the secret key."""
    if not (secret := spark.conf.get(publish.SECRET_CONFIG_KEY, None)):
        raise SystemExit(f"set {publish.SECRET_CONFIG_KEY} to export claims")
    publish.export_deidentified(
        Table(spark, args.landing).read(), args.target, secret, args.as_of
    )


@_register_command("report", "report", "--store", "--save")
def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a standard report on the store."""
    return REPORTS[args.report](FeatureStore(spark, args.store).current().features)


@_register_command("history", "history", "--archive", "--save")
def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the archived runs."""
    return HISTORY_REPORTS[args.history](Snapshots(spark, args.archive).read())


@_register_command("analyze", "analysis", "--landing", "--save")
def _analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run an analysis on the claims in the landing table."""
    return ANALYSES[args.analysis](Table(spark, args.landing).read())


@_register_command("forecast", "forecast", "--landing", "--as-of", "--save")
def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model on claims before the as-of date and score the period after it."""
    return FORECASTS[args.forecast](Table(spark, args.landing).read(), args.as_of)


@_register_command("segment", "--landing", "--segments", "--as-of", "--rules", "--save")
def _segment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster the members by age, risk and utilization."""
    claims = Table(spark, args.landing).read()
    return segments.cluster_members(claims, args.segments, args.as_of, args.rules)


@_register_command("lookup", "entity_type", "entity_id", "--store", "--save")
def _lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch the features of one entity."""
    features = FeatureStore(spark, args.store).current().features
    return lookups.get_entity_features(features, args.entity_type, args.entity_id)


@_register_command("trace", "feature_id", "--store", "--save")
def _trace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the lineage of one feature row."""
    lineage = FeatureStore(spark, args.store).current().lineage
    return lookups.get_feature_lineage(lineage, args.feature_id)


@_register_command("features", "--save")
def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the features with their types and descriptions."""
    return explain.describe_features(spark)


@_register_command("sql", "query", "--store", "--save")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query against the store."""
    version = FeatureStore(spark, args.store).current()
    return query_store(args.query, version.features, version.lineage)


@_register_command(
    "stream",
    "stream",
    "--input",
    "--target",
    "--checkpoint",
    "--every",
    "--batch-bytes",
    "--base",
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    locations = StreamLocations(args.input, args.target, args.base)
    schedule = Schedule(args.checkpoint, args.every, args.batch_bytes)
    STREAM_JOBS[args.stream](spark, locations, schedule)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 for invalid or missing input."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        result = args.action(spark, args)
    except ValidationError as error:
        print(f"rejected: {error}", file=sys.stderr)
        return 1
    except (FileNotFoundError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(error.getMessage(), file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(50, truncate=False)
    return 0
