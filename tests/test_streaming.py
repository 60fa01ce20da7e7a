"""Streaming results match batch results regardless of arrival order or crash recovery."""

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.corrections import merge_adjustments
from claimloom.schema import (
    ADJUSTMENTS_SCHEMA,
    CLAIM_COLUMNS,
    CLAIMS_SCHEMA,
    FEATURE_KEY,
)
from claimloom.sources.tables import Table, VersionLog, load_table, table_path
from claimloom.streaming import crosscheck, features
from claimloom.streaming.adjustments import ServiceLedger
from claimloom.streaming.intake import distinct_claims_log
from claimloom.streaming.jobs import STREAM_JOBS, StreamLocations
from claimloom.streaming.runtime import STATE_STORE_SETTINGS, Schedule, await_all
from tests.builders import (
    make_adjustment,
    make_arrow_table,
    claim,
    make_claims_df,
    make_df,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

# Job name -> (source table, base table, reference SQL for the expected output).
CASES = {
    "daily-quality": (
        "submitted_claims",
        None,
        crosscheck.STREAM_DAILY_QUALITY_METRICS_SQL,
    ),
    "deduplicate": ("claims", None, crosscheck.STREAM_DISTINCT_CLAIMS_SQL),
    "member-features": ("claims", None, crosscheck.STREAM_MEMBER_FEATURES_SQL),
    "provider-rates": ("claims", None, crosscheck.STREAM_PROVIDER_MONTHLY_RATES_SQL),
    "emergency-alerts": ("claims", None, crosscheck.STREAM_FREQUENT_ER_ALERTS_SQL),
    "serve": (
        "feature_requests",
        "stored_features",
        crosscheck.STREAM_SERVE_REQUESTS_SQL,
    ),
    "adjustments": (
        "claim_adjustments",
        "claims",
        crosscheck.STREAM_APPLY_ADJUSTMENTS_SQL,
    ),
}


def deliver_files_incrementally(data_dir, table_name, input_dir):
    """Copy a table's files to the input directory one at a time. Rows are not in time order."""
    input_dir.mkdir()
    for part_file in sorted(Path(table_path(data_dir, table_name)).iterdir()):
        yield shutil.copy(part_file, input_dir)


@pytest.mark.parametrize("name", CASES)
def test_recovers_from_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source, base, expected_sql = CASES[name]
    paths = StreamLocations(
        tmp_path / "inbox", tmp_path / "out", base and table_path(odd_dir, base)
    )
    schedule = Schedule(tmp_path / "checkpoint")
    original_commit = VersionLog.commit

    def crash(*_):
        raise InterruptedError("made-up crash")

    def commit_and_crash(*args):
        original_commit(*args)
        crash()

    deliveries = deliver_files_incrementally(odd_dir, source, tmp_path / "inbox")
    next(deliveries)
    STREAM_JOBS[name](spark, paths, schedule)
    next(deliveries)
    for failing_commit in (crash, commit_and_crash):
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                STREAM_JOBS[name](spark, paths, schedule)
    next(deliveries)
    # The response log also includes the request columns, which the reference SQL omits.
    result_df = STREAM_JOBS[name](spark, paths, schedule).drop(
        *FEATURE_KEY, "requested_at"
    )
    assert_matches_sql(result_df, expected_sql, odd_dir)


def test_processes_backlog_in_multiple_batches_with_rocksdb_state(
    spark, odd_dir, tmp_path
):
    paths = StreamLocations(table_path(odd_dir, "claims"), tmp_path / "out")
    members_df = STREAM_JOBS["member-features"](
        spark, paths, Schedule(tmp_path, batch_bytes=1)
    )
    assert "RocksDB" in (tmp_path / "member_features" / "offsets" / "0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
    assert len(VersionLog(spark, paths.target).live()) == 3
    assert_matches_sql(members_df, crosscheck.STREAM_MEMBER_FEATURES_SQL, odd_dir)


def test_restarted_ingest_writes_each_submission_to_exactly_one_table(
    spark, odd_dir, tmp_path
):
    paths = StreamLocations(tmp_path / "inbox", tmp_path / "out")
    for _ in deliver_files_incrementally(
        odd_dir, "submitted_claims", tmp_path / "inbox"
    ):
        ingested_df = STREAM_JOBS["ingest"](
            spark, paths, Schedule(tmp_path / "checkpoint")
        )
    typed_df = ingested_df.select("submission_id", *CLAIM_COLUMNS)
    assert_matches_sql(typed_df, crosscheck.STREAM_INGEST_CLAIMS_SQL, odd_dir)
    rejected_df = load_table(spark, odd_dir, "submitted_claims").join(
        ingested_df, "submission_id", "anti"
    )
    assert_rows_equal(
        spark.read.parquet(f"{paths.target}/quarantine").drop("bad_columns"),
        rejected_df,
    )

    table = Table(spark, f"{paths.target}/claims")
    assert_rows_equal(table.read(), ingested_df)
    with pytest.raises(ValueError, match="stream"):
        table.replace(ingested_df)


def test_ledger_ignores_replayed_adjustments_after_compaction(spark, odd_dir, tmp_path):
    ledger = ServiceLedger(
        load_table(spark, odd_dir, "claims"), tmp_path, compact_after=1
    )
    part_files = sorted(Path(table_path(odd_dir, "claim_adjustments")).iterdir())
    for part_file in [*part_files, part_files[0]]:
        ledger.apply(spark.read.parquet(str(part_file)))
    assert len(ledger.versions.live()) == 1
    assert_matches_sql(ledger.read(), crosscheck.STREAM_APPLY_ADJUSTMENTS_SQL, odd_dir)


def test_corrects_extreme_amount_without_precision_loss(spark, tmp_path):
    outlier_claim = claim(claim_id="typo", allowed_amount=1e300)
    ledger = ServiceLedger(
        make_claims_df(spark, claim(allowed_amount=0.1), outlier_claim), tmp_path
    )
    assert_rows_equal(ledger.read(), [("99001", 2, 5e299)])
    correction = make_adjustment(1, claim_id="typo", allowed_amount=0.2)
    ledger.apply(make_df(spark, [correction], ADJUSTMENTS_SCHEMA))
    assert_rows_equal(ledger.read(), [("99001", 2, 0.15)])


def test_merge_between_runs_does_not_change_ledger_base_snapshot(spark, tmp_path):
    paths = StreamLocations(
        tmp_path / "inbox", tmp_path / "ledger", tmp_path / "claims"
    )
    Table(spark, paths.base).replace(
        make_claims_df(spark, claim(claim_id="a"), claim(claim_id="b"))
    )
    first = make_adjustment(1, claim_id="a", allowed_amount=200.0)
    second = make_adjustment(2, claim_id="b", allowed_amount=400.0)
    for adjustment in (first, second):
        make_df(spark, [adjustment], ADJUSTMENTS_SCHEMA).write.mode("append").parquet(
            str(paths.source)
        )
        services_df = STREAM_JOBS["adjustments"](
            spark, paths, Schedule(tmp_path / "checkpoint")
        )
        merge_adjustments(
            make_df(spark, [first, second], ADJUSTMENTS_SCHEMA), paths.base
        )
    assert_rows_equal(services_df, [("99001", 2, 300.0)])


def test_single_id_lookup_reads_one_base_partition(spark, tmp_path):
    claims_df = make_claims_df(spark, *(claim(claim_id=str(n)) for n in range(100)))
    base = ServiceLedger(claims_df, tmp_path, claims_per_part=20).base
    matched_df = base.with_ids(make_df(spark, [("42",)], "claim_id string"))
    assert_rows_equal(matched_df, [("42", "99001", 100.0)])
    assert len(list(tmp_path.rglob("part=*"))) == 6
    assert (
        len({Path(file).parent for file in matched_df.inputFiles() if "part=" in file})
        == 1
    )


def test_log_reads_and_compacts_only_day_partitions_in_batch(spark, tmp_path):
    log = distinct_claims_log(spark, tmp_path)
    log.compact_after = 2
    other_day_claim = claim(received_at=datetime(2025, 5, 5))
    log.add(make_claims_df(spark, other_day_claim, claim()))
    (file,) = tmp_path.rglob("event_day=2025-05-05/*.parquet")
    original_bytes = file.read_bytes()
    # Temporarily corrupt the file so that any batch that reads it fails.
    file.write_bytes(b"no Parquet" * 100)
    restated_claims = [claim(allowed_amount=float(amount)) for amount in range(50)]
    for row in restated_claims:
        log.add(make_claims_df(spark, claim(), row))
        assert len(log.versions.live()) <= 3
    file.write_bytes(original_bytes)
    assert_rows_equal(
        log.read(), make_claims_df(spark, other_day_claim, claim(), *restated_claims)
    )


def test_streaming_member_features_are_not_rounded(spark, tmp_path):
    paths = StreamLocations(tmp_path / "inbox", tmp_path / "out")
    make_claims_df(spark, claim(risk_score=1.123456789012)).write.parquet(
        str(paths.source)
    )
    members_df = STREAM_JOBS["member-features"](
        spark, paths, Schedule(tmp_path / "checkpoint")
    )
    assert members_df.first().risk_score == 1.123456789012


def test_late_claim_creates_and_updates_alerts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    start_date = date(1969, 12, 20)
    input_dir.mkdir()
    table = features.alert_table(spark, tmp_path / "alerts")
    schedule = Schedule(tmp_path / "checkpoint")

    def ingest_and_get_alerts(*days):
        rows = [
            claim(place_of_service="ER", service_date=start_date + timedelta(day))
            for day in days
        ]
        pq.write_table(
            make_arrow_table(rows, CLAIMS_SCHEMA), input_dir / f"{days[0]}.parquet"
        )
        stream_df = schedule.read(spark, input_dir, CLAIMS_SCHEMA)
        await_all(features.start_emergency_alerts(stream_df, table, schedule))
        return {
            (row.alert_date - start_date).days: row.er_days
            for row in table.read().collect()
        }

    assert ingest_and_get_alerts(0, 29, 29, 30) == {}
    assert ingest_and_get_alerts(1) == {29: 3, 30: 3}
    assert ingest_and_get_alerts(2) == {2: 3, 29: 4, 30: 4}
