"""Tests for batch job outputs, input validation and recovery from interrupted runs."""

import json
from datetime import date, datetime

import pytest

from claimloom.errors import ValidationError
from claimloom.features.compute import compute_long_features
from claimloom.plans import queries
from claimloom.plans.backfill import backfill_snapshots
from claimloom.plans.build import build_store, refresh_store, run_from_files
from claimloom.plans.corrections import keep_latest_versions, merge_adjustments
from claimloom.plans.ingest import ingest_claims, ingest_files, ingest_with_quarantine
from claimloom.plans.publish import archive_runs, export_deidentified, publish_runs
from claimloom.rules import Rules
from claimloom.schema import ADJUSTMENTS_SCHEMA, CLAIM_COLUMNS
from claimloom.sources.tables import Snapshots, Table, load_table
from claimloom.store import queries as store_queries
from claimloom.store.runs import select_run
from claimloom.store.storage import FeatureStore, StoreVersion
from tests.builders import (
    HEADER,
    make_adjustment,
    claim,
    make_claims_df,
    make_csv_line,
    make_df,
)
from tests.comparison import assert_rows_equal
from tests.odd_tables import RUN_DATES


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "claims"


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def outputs(tmp_path):
    return tmp_path / "outputs"


def write_files(directory, files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines))
    return directory


def test_ingest_writes_typed_claims_idempotently(spark, tmp_path, landing, outputs):
    source = tmp_path / "delivery.csv"
    source.write_text(
        "\n".join([HEADER, make_csv_line(denial_flag=1), make_csv_line()])
    )
    for _ in range(2):
        ingest_claims(spark, source, landing, outputs)
    expected = make_claims_df(spark, claim(denial_flag=1), claim()).drop("received_at")
    assert_rows_equal(Table(spark, landing).read(), expected)
    metrics = (outputs / "data_quality_metrics.csv").read_text().splitlines()
    assert metrics[:2] == ["metric,value", "row_count,2.0"]
    assert metrics[-2:] == ["denial_rate,0.5", "readmission_rate,0.0"]


def test_invalid_claims_write_nothing(spark, tmp_path, landing, store, outputs):
    source = tmp_path / "delivery.parquet"
    make_claims_df(spark, claim(), claim(allowed_amount=-1.0)).write.parquet(
        str(source)
    )
    with pytest.raises(ValidationError):
        ingest_claims(spark, source, landing, outputs)
    with pytest.raises(ValidationError):
        build_store(spark, source, store, outputs)
    assert list(tmp_path.iterdir()) == [source]


def test_invalid_features_or_claims_leave_store_unchanged(spark, landing, store):
    Table(spark, landing).replace(make_claims_df(spark, claim()))
    version = build_store(spark, landing, store)
    feature_store = FeatureStore(spark, store)
    files_before = sorted(store.rglob("*"))
    for write in (feature_store.replace, feature_store.update):
        with pytest.raises(ValidationError, match="no feature rows"):
            write(version.features.limit(0), date(2026, 6, 9))
    Table(spark, landing).replace(make_claims_df(spark, claim(allowed_amount=-1.0)))
    with pytest.raises(ValidationError, match="negative_amount"):
        refresh_store(spark, landing, store)
    assert sorted(store.rglob("*")) == files_before


def test_ingest_does_not_rewrite_source_at_landing_path(spark, tmp_path, outputs):
    source = tmp_path / "claims.pq"
    make_claims_df(spark, claim()).write.parquet(str(source))
    files_before = sorted(source.rglob("*"))
    ingest_claims(spark, source, f"file://{tmp_path}/x/../claims.pq/", outputs)
    assert sorted(source.rglob("*")) == files_before
    assert (outputs / "data_quality_metrics.csv").exists()


def test_each_file_is_fully_ingested_or_rejected(spark, tmp_path, landing, outputs):
    reversed_columns = ["remark", *reversed(CLAIM_COLUMNS)]
    # Synthetic input files, most of them intentionally invalid.
    files = {
        "good.csv": [
            HEADER,
            make_csv_line(claim_id="007"),
            "",
            make_csv_line(claim_id="007"),
        ],
        "backwards.CSV": [
            ",".join(reversed_columns),
            make_csv_line(reversed_columns, claim_id='"a,b"'),
        ],
        "notes.txt": [HEADER, make_csv_line()],
        "no bytes.csv": [],
        "short header.csv": [
            ",".join(CLAIM_COLUMNS[2:]),
            make_csv_line(CLAIM_COLUMNS[2:]),
        ],
        "no rows.csv": [HEADER, ""],
        "wide.csv": [HEADER, make_csv_line(), make_csv_line() + ","],
        "bad row.csv": [
            HEADER,
            make_csv_line(),
            make_csv_line(risk_score="high"),
            make_csv_line(member_id="NA"),
        ],
    }
    ingested_df = ingest_files(
        spark, write_files(tmp_path / "inbox", files), landing, outputs
    )
    assert_rows_equal(
        ingested_df.select("file_id", "claim_id", "allowed_amount"),
        [
            ("good.csv", "007", 100.0),
            ("good.csv", "007", 100.0),
            ("backwards.CSV", "a,b", 100.0),
        ],
    )
    assert_rows_equal(
        Table(spark, outputs / "rejected_files").read().drop("file_id", "row_count"),
        [
            ("notes.txt", "unsupported_suffix", None),
            ("no bytes.csv", "missing_columns", ",".join(sorted(CLAIM_COLUMNS))),
            ("short header.csv", "missing_columns", "claim_id,member_id"),
            ("no rows.csv", "no_rows", None),
            ("wide.csv", "too_wide", None),
            ("bad row.csv", "null_id", "member_id"),
        ],
    )
    assert "row_count,3.0" in (outputs / "data_quality_metrics.csv").read_text()


def test_files_with_special_names_are_not_skipped(spark, tmp_path, landing, outputs):
    valid_files = ["_late.csv", ".dot.csv", "é [1]*:.csv", "_march/a.csv"]
    for name in (*valid_files, "_notes", "_SUCCESS", ".dot.csv.crc"):
        (tmp_path / "inbox" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_text("\n".join([HEADER, make_csv_line()]))
    ingest_files(spark, tmp_path / "inbox", landing, outputs)
    assert_rows_equal(
        spark.read.parquet(str(landing)).select("file_id"),
        [(name,) for name in valid_files],
    )
    assert_rows_equal(
        spark.read.parquet(f"{outputs}/rejected_files").select("file_id"), [("_notes",)]
    )


def test_custom_date_formats_and_received_at_propagate_to_backfill(
    spark, tmp_path, landing, outputs
):
    columns = [*CLAIM_COLUMNS, "received_at"]
    dates = {"service_date": "03/14/2026", "member_birth_date": "01/02/1980"}
    line = make_csv_line(columns, **dates, received_at="2026-04-02 08:00:00")
    inbox = write_files(tmp_path / "inbox", {"us.csv": [",".join(columns), line]})
    with pytest.raises(ValidationError, match="invalid_date"):
        ingest_claims(spark, inbox / "us.csv", landing, outputs)
    single_file_df = ingest_claims(
        spark, inbox / "us.csv", landing, outputs, date_formats=["MM/dd/yyyy"]
    )
    assert single_file_df.first().service_date == date(2026, 3, 14)

    ingested_df = ingest_files(
        spark, inbox, landing, outputs, ["MM/dd/yyyy"], keep_extra_columns=True
    )
    backfill_snapshots(
        ingested_df, tmp_path / "past", [date(2026, 3, 31), date(2026, 4, 30)]
    )
    ages_df = Snapshots(spark, tmp_path / "past").read().select("as_of_date", "age")
    assert_rows_equal(ages_df, [(date(2026, 4, 30), 46)])


def test_every_submission_is_ingested_or_quarantined(spark, odd_dir, landing, outputs):
    submitted_df = load_table(spark, odd_dir, "submitted_claims")
    ingested_df, quarantine_df = ingest_with_quarantine(submitted_df, landing, outputs)
    assert_rows_equal(
        quarantine_df.drop("bad_columns"),
        submitted_df.join(ingested_df, "submission_id", "anti"),
    )
    assert ingested_df.count() + quarantine_df.count() == submitted_df.count()


def test_run_without_valid_files_does_not_create_store(spark, tmp_path, store):
    inbox = write_files(tmp_path / "inbox", {"empty.csv": [HEADER]})
    with pytest.raises(ValidationError):
        run_from_files(spark, inbox, tmp_path)
    assert not store.exists()


def test_interrupted_build_preserves_previous_store_version(
    spark, monkeypatch, landing, store, outputs
):
    Table(spark, landing).replace(make_claims_df(spark, claim()))
    initial_version = build_store(spark, landing, store, outputs, date(2026, 5, 31))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoreVersion, "write_lineage", raise_interrupted)
        build_store(spark, landing, store, outputs, date(2026, 8, 31))
    assert FeatureStore(spark, store).current() == initial_version
    assert_rows_equal(
        initial_version.lineage.select("feature_id"),
        initial_version.features.select("feature_id"),
    )

    build_store(spark, landing, store, outputs, date(2026, 8, 31))
    final_version = FeatureStore(spark, store).current()
    assert_rows_equal(
        final_version.features.groupBy("as_of_date").count(), [("2026-08-31", 23)]
    )
    assert_rows_equal(
        final_version.lineage.select("feature_id"),
        final_version.features.select("feature_id"),
    )
    manifest = json.loads((outputs / "feature_store_schema.json").read_text())
    assert manifest["raw_claims"]["received_at"] == "timestamp_ntz"
    assert set(manifest["features"].values()) == {"string"}
    assert "row_count,1.0" in (outputs / "data_quality_metrics.csv").read_text()


def test_stored_lineage_covers_every_feature_row(spark, odd_dir):
    lineage_df = queries.build_feature_lineage(spark, odd_dir)
    features_df = compute_long_features(load_table(spark, odd_dir, "claims"))
    with_sql_df = lineage_df.filter("calculation_sql != ''")
    assert_rows_equal(
        with_sql_df.select("feature_id"), features_df.select("feature_id")
    )
    (timestamp_row,) = lineage_df.select("last_updated").distinct().collect()
    assert datetime.fromisoformat(timestamp_row[0]).utcoffset().total_seconds() == 0


def test_merge_and_refresh_match_full_rebuild_and_are_idempotent(
    spark, landing, store, outputs
):
    low_cost_claim = claim(claim_id="a", member_id="a", allowed_amount=10.0)
    high_cost_claim = claim(claim_id="bb", member_id="bb", allowed_amount=50.0)
    Table(spark, landing).replace(
        make_claims_df(spark, low_cost_claim, low_cost_claim, high_cost_claim)
    )
    initial = build_store(spark, landing, store, outputs, date(2026, 3, 1))
    adjustments = [
        make_adjustment(1, claim_id="a", member_id="overruled"),
        make_adjustment(2, is_void=True, claim_id="a"),
        make_adjustment(3, is_void=True, claim_id="unknown"),
        make_adjustment(4, claim_id="late", member_id="new", allowed_amount=99.0),
    ]
    for _ in range(2):
        merged_df = merge_adjustments(
            make_df(spark, adjustments * 2, ADJUSTMENTS_SCHEMA), landing
        )
        assert_rows_equal(merged_df.select("claim_id"), [("bb",), ("late",)])

    refreshed = refresh_store(spark, landing, store)
    assert_rows_equal(
        refreshed.features, compute_long_features(merged_df, date(2026, 3, 1))
    )
    assert_rows_equal(
        refreshed.lineage.select("feature_id"), refreshed.features.select("feature_id")
    )
    member_changes_df = refreshed.changes.filter("entity_type = 'member'")
    # Member bb has no adjusted claims, but is updated because it is now the lower-cost member.
    assert_rows_equal(
        member_changes_df.groupBy("entity_id", "change_type").count(),
        [("a", "delete", 10), ("new", "insert", 10), ("bb", "update", 1)],
    )
    unchanged_df = initial.lineage.join(refreshed.changes, "feature_id", "anti")
    assert_rows_equal(refreshed.lineage.intersect(initial.lineage), unchanged_df)

    rerun = refresh_store(spark, landing, store)
    assert rerun.changes.isEmpty()
    assert_rows_equal(rerun.features, refreshed.features)


def test_refresh_reuses_build_rules_and_as_of_date(spark, landing, store):
    Table(spark, landing).replace(make_claims_df(spark, claim(days_supply=30)))
    build_params = date(2026, 3, 1), Rules(
        adherence_days=60, category_prefixes=(("9", "visit"),)
    )
    build_store(spark, landing, store, None, *build_params)
    refreshed = refresh_store(spark, landing, store)
    assert refreshed.changes.isEmpty()
    assert refreshed.recipe() == build_params


def test_invalid_adjustment_leaves_claims_unchanged(spark, landing):
    Table(spark, landing).replace(make_claims_df(spark, claim()))
    files_before = sorted(landing.rglob("*"))
    for overrides in (
        {"allowed_amount": -5.0},
        {"claim_id": None, "is_void": True},
        {"is_void": None},
    ):
        with pytest.raises(ValidationError):
            merge_adjustments(
                make_df(spark, [make_adjustment(1, **overrides)], ADJUSTMENTS_SCHEMA),
                landing,
            )
    assert sorted(landing.rglob("*")) == files_before


def test_deduplication_keeps_all_columns_of_latest_version(spark, tmp_path):
    restated = claim(paid_amount=1.0, member_id="moved", diagnosis_code=None)
    older = claim(allowed_amount=999.0, received_at=datetime(2026, 1, 1))
    keep_latest_versions(make_claims_df(spark, claim(), restated, older), tmp_path)
    assert Table(spark, tmp_path).read().first().asDict() == {
        **restated,
        "row_count": 3,
    }


def test_backfill_resumes_and_rewrites_single_dates(spark, tmp_path):
    december = date(2025, 12, 31)
    january = date(2026, 1, 31)
    february = date(2026, 2, 28)
    er_claim = claim(place_of_service="ER")
    late_claim = claim(place_of_service="ER", received_at=datetime(2026, 2, 1))

    def read_er_visit_counts():
        return Snapshots(spark, tmp_path).read().select("as_of_date", "er_visit_count")

    claims_df = make_claims_df(spark, er_claim, late_claim)
    assert backfill_snapshots(claims_df, tmp_path, [december, january]) == [
        december,
        january,
    ]
    assert backfill_snapshots(claims_df, tmp_path, [december, january, february]) == [
        february
    ]
    assert backfill_snapshots(claims_df, tmp_path, [february]) == []
    assert_rows_equal(read_er_visit_counts(), [(january, 1), (february, 2)])

    backfill_snapshots(
        make_claims_df(spark, *[er_claim] * 5), tmp_path, [january], rewrite=True
    )
    assert_rows_equal(read_er_visit_counts(), [(january, 5), (february, 2)])


def test_publish_handles_out_of_order_and_duplicate_runs(spark, odd_dir, tmp_path):
    features_df = load_table(spark, odd_dir, "stored_features")
    for as_of in [*reversed(RUN_DATES), RUN_DATES[0]]:
        published_df = publish_runs(select_run(features_df, as_of), tmp_path)
    assert_rows_equal(published_df, queries.publish_online_features(spark, odd_dir))


def test_archive_runs_is_idempotent(spark, odd_dir, tmp_path):
    features_df = load_table(spark, odd_dir, "stored_features")
    archive_runs(features_df, tmp_path)
    assert_rows_equal(
        archive_runs(select_run(features_df, RUN_DATES[1]), tmp_path), features_df
    )


def test_exports_are_joinable_only_with_same_secret(spark, tmp_path):
    claims_df = make_claims_df(
        spark,
        claim(claim_id="x", member_id="x", member_birth_date=date(1900, 1, 1)),
        claim(claim_id="X", member_id="x", member_birth_date=date(2030, 1, 1)),
    )
    # Dummy secrets for testing only.
    export_df, same_secret_df, other_secret_df = (
        export_deidentified(claims_df, tmp_path, secret) for secret in ("a", "a", "b")
    )
    assert_rows_equal(export_df, same_secret_df)
    assert export_df.join(other_secret_df, "member_token").isEmpty()
    oldest_row, future_birth_row = export_df.orderBy("age", ascending=False).collect()
    assert oldest_row.member_token == future_birth_row.member_token
    assert (
        len(
            {
                oldest_row.claim_token,
                future_birth_row.claim_token,
                oldest_row.member_token,
            }
        )
        == 3
    )
    assert oldest_row[3:] == (2026, 90, "99001", "OFFICE", 100.0)
    assert future_birth_row.age == -3
    with pytest.raises(ValueError, match="secret"):
        export_deidentified(claims_df, tmp_path, "")


def test_deidentify_claims_preserves_claim_counts_per_member(spark, odd_dir):
    with pytest.raises(ValueError, match="secret"):
        queries.deidentify_claims(spark, odd_dir)
    export_df = queries.deidentify_claims(spark, odd_dir, secret="made up for the test")
    counts_df = export_df.groupBy("member_token").count()
    expected = load_table(spark, odd_dir, "claims").groupBy("member_id").count()
    assert_rows_equal(counts_df.select("count"), expected.select("count"))


def test_lineage_sample_and_quality_report_sort_order(spark, odd_dir):
    sample_df = store_queries.lineage_sample(spark, odd_dir)
    assert sample_df.count() == 5
    assert sample_df.exceptAll(
        load_table(spark, odd_dir, "stored_lineage")[sample_df.columns]
    ).isEmpty()

    leaders = store_queries.quality_leaders(spark, odd_dir).collect()
    scores = [row.quality_score_cms for row in leaders]
    assert scores == sorted(scores, key=lambda score: (score is None, -(score or 0)))
