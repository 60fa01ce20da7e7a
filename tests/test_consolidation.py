"""Tests for delivery consolidation, feature history runs and feature store migration."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from claimloom.errors import ValidationError
from claimloom.plans.build import build_history
from claimloom.plans.ingest import consolidate_deliveries
from claimloom.plans.migrate import ID_MAP_COLUMNS, QUARANTINE_COLUMNS, migrate_store
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources.tables import Table
from claimloom.store.storage import FeatureStore
from tests.builders import (
    FEATURES_SCHEMA,
    HEADER,
    LINEAGE_SCHEMA,
    claim,
    make_claims_df,
    make_csv_line,
    make_df,
    make_submission,
    submissions,
)
from tests.comparison import assert_rows_equal

AGE_ID = "77a40d45bfa4a0a68ba6f9058ea4e805"


def test_consolidates_files_and_batches_into_one_parquet_table(spark, tmp_path):
    # Synthetic deliveries, some intentionally malformed.
    files = {
        "a.csv": f"{HEADER},Remark,remark,batch_id\n{make_csv_line(service_date='20260314')},X,NA,own",
        "b.csv": f"received_at,{HEADER}\n2026-03-15 09:30:00,{make_csv_line()}\nsoon,{make_csv_line()}",
        "bad.csv": f"{HEADER},unseen\n{make_csv_line(service_date='03/14/2026')},1",
    }
    (tmp_path / "inbox").mkdir()
    for name, text in files.items():
        (tmp_path / "inbox" / name).write_text(text)
    batches = [
        make_submission(1, 1, remark="NA"),
        make_submission(2, 2),
        make_submission(3, 2, risk_score="?"),
    ]
    submissions(spark, *batches).write.parquet(f"{tmp_path}/batches")

    paths = [tmp_path / name for name in ("inbox", "batches", "claims", "outputs")]
    for _ in range(2):
        consolidate_deliveries(spark, *paths, ["yyyy-MM-dd", "yyyyMMdd"])

    claims_table = pq.read_table(tmp_path / "claims")
    extra_columns = (
        "file_id submission_id batch_id batch_id_ remark Remark_ received_at".split()
    )
    assert set(claims_table.column_names) == {*CLAIM_COLUMNS, *extra_columns}
    assert sorted(
        zip(*claims_table.select(extra_columns).to_pydict().values()), key=repr
    ) == [
        ("a.csv", None, None, "own", None, "X", None),
        ("b.csv", None, None, None, None, None, None),
        ("b.csv", None, None, None, None, None, datetime(2026, 3, 15, 9, 30)),
        (None, 1, 1, None, "NA", None, claim()["received_at"]),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/outputs/rejected_deliveries")
    assert_rows_equal(
        rejected_df.select("file_id", "batch_id", "failed_check", "failed_column"),
        [
            ("bad.csv", None, "invalid_date", None),
            (None, 2, "non_numeric", "risk_score"),
        ],
    )
    assert (
        "row_count,4.0"
        in (tmp_path / "outputs" / "data_quality_metrics.csv").read_text()
    )


def test_history_run_is_point_in_time_and_preserves_other_runs(spark, tmp_path):
    early_date = date(2025, 1, 1)
    january_date = date(2026, 1, 20)
    march_date = date(2026, 3, 1)
    claims_path = tmp_path / "claims"
    history_path = tmp_path / "history"
    late_claim = claim(received_at=datetime(2026, 1, 21))
    Table(spark, claims_path).replace(
        make_claims_df(spark, claim(), claim(received_at=None), late_claim)
    )

    march_version = (
        build_history(spark, claims_path, history_path, [march_date])
        .run(march_date)
        .current()
    )
    history = build_history(
        spark, claims_path, history_path, [january_date, early_date]
    )
    assert history.run(march_date).current() == march_version
    frequency_df = history.features.filter("feature_name = 'frequency_annual'")
    assert_rows_equal(
        frequency_df["as_of_date", "feature_value"],
        [("2026-01-20", "2"), ("2026-03-01", "3")],
    )
    assert_rows_equal(
        history.lineage.select("feature_id"), history.features.select("feature_id")
    )


def test_migration_repairs_rows_and_reconciles_lineage(spark, tmp_path):
    feature_rows = [
        ("wrong", "A1", "member", "age", "nan", "2026-06-09"),
        ("bare", "A2", "member", "age", "", "2026-06-09"),
    ]
    lineage_rows = [
        *[("wrong", "claims", "new", "2026")] * 2,
        ("wrong", "claims", None, "2026"),
        ("stray", "claims", "lost", "2027"),
    ]
    legacy_paths = [f"{tmp_path}/features", f"{tmp_path}/lineage"]
    make_df(spark, feature_rows, FEATURES_SCHEMA).write.parquet(legacy_paths[0])
    make_df(spark, lineage_rows, LINEAGE_SCHEMA).write.parquet(legacy_paths[1])
    for _ in range(2):
        migrate_store(spark, *legacy_paths, tmp_path / "store")

    store = FeatureStore(spark, tmp_path / "store").current()
    assert_rows_equal(
        store.features["entity_id", "feature_value"], [("A1", None), ("A2", "")]
    )
    assert_rows_equal(store.lineage, [(AGE_ID, "claims", "new", "2026")])
    id_map = dict(
        store.read("id_map", ID_MAP_COLUMNS)["old_feature_id", "feature_id"].collect()
    )
    assert id_map.keys() == {"wrong", "bare"} and id_map["wrong"] == AGE_ID
    assert_rows_equal(
        store.read("set_aside_lineage", QUARANTINE_COLUMNS),
        [
            (*row, reason)
            for row, reason in zip(lineage_rows[1:], ("copy", "superseded", "orphan"))
        ],
    )
    with pytest.raises(FileExistsError):
        migrate_store(spark, *legacy_paths, legacy_paths[0])
    with pytest.raises(ValidationError, match="lack columns"):
        migrate_store(spark, legacy_paths[1], legacy_paths[1], tmp_path / "other")
