"""End-to-end tests for common CLI workflows."""

import re
import shlex

import pytest

from claimloom.cli import main
from claimloom.plans.publish import SECRET_CONFIG_KEY
from claimloom.schema import ADJUSTMENTS_SCHEMA, REQUESTS_SCHEMA
from claimloom.sources.tables import Snapshots, Table
from claimloom.store.storage import FeatureHistory
from tests.builders import (
    HEADER,
    make_adjustment,
    claim,
    make_claims_df,
    make_csv_line,
    make_df,
    settings,
    make_submission,
    submissions,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands `@` to `tmp_path`."""
    monkeypatch.setattr("claimloom.cli.build_session", lambda: spark)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_ingest_build_adjust_and_serve(spark, tmp_path, run, capsys):
    make_claims_df(spark, claim(risk_score=2.5)).write.parquet(f"{tmp_path}/in.parquet")
    adjustment = make_adjustment(1, risk_score=3.5)
    make_df(spark, [adjustment], ADJUSTMENTS_SCHEMA).write.parquet(f"{tmp_path}/fix")
    request = (1, "member", "m1", "risk_score", claim()["received_at"])
    make_df(spark, [request], REQUESTS_SCHEMA).write.parquet(f"{tmp_path}/asked")

    assert run("ingest --input @/in.parquet --landing @/claims --outputs @/out") == 0
    assert (
        run(
            "build --landing @/claims --store @/store --outputs @/out --as-of 2026-03-01"
        )
        == 0
    )
    assert run("report top-risk --store @/store") == 0
    assert "2.5" in capsys.readouterr().out

    assert run("merge --input @/fix --landing @/claims") == 0
    assert run("refresh --landing @/claims --store @/store --save @/changes") == 0
    assert run("lookup member m1 --store @/store") == 0
    assert "3.5" in capsys.readouterr().out
    assert (
        run("sql 'SELECT count(*) FROM features NATURAL JOIN lineage' --store @/store")
        == 0
    )
    assert "23" in capsys.readouterr().out

    assert run("publish --store @/store --target @/serving") == 0
    assert Table(spark, tmp_path / "serving").read().count() == 23
    assert (
        run(
            "stream serve --input @/asked --base @/store --target @/log --checkpoint @/ck"
        )
        == 0
    )
    assert_rows_equal(
        Table(spark, tmp_path / "log").read()["outcome", "feature_value"],
        [("hit", "3.5")],
    )


def test_runs_from_files_are_archived_and_compared(spark, tmp_path, run, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line(member_id="A1")])
    )
    for as_of in ("2025-06-09", "2026-06-09"):
        assert run(f"run --input @/inbox --target @/home --as-of {as_of}") == 0
        assert run("archive --store @/home/store --archive @/runs") == 0
    assert "top_risk_members" in capsys.readouterr().out

    assert run("history changes --archive @/runs --save @/changes") == 0
    expected = [("member", "A1", "age", "changed", "45", "46")]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/changes"), expected)
    assert run("trace 77a40d45bfa4a0a68ba6f9058ea4e805 --store @/home/store") == 0
    assert "AS age FROM raw_claims" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("analyze lag --landing @/claims", "completion"),
        ("forecast costs --landing @/claims --as-of 2026-02-01", "predicted_cost"),
        ("segment --landing @/claims --segments 2", "m1"),
        ("features", "Mean risk score."),
    ],
)
def test_commands_print_result_table(spark, tmp_path, run, capsys, command, shown):
    Table(spark, tmp_path / "claims").replace(make_claims_df(spark, claim()))
    assert run(command) == 0
    assert shown in capsys.readouterr().out


def test_backfill_and_export(spark, tmp_path, run):
    Table(spark, tmp_path / "claims").replace(make_claims_df(spark, claim()))
    date_range_args = "--first 2026-01-01 --last 2026-02-01"
    assert run(f"backfill --landing @/claims --target @/past {date_range_args}") == 0
    assert Snapshots(spark, tmp_path / "past").read().count() == 2

    with pytest.raises(SystemExit, match="secret"):
        run("export --landing @/claims --target @/export")
    with settings(spark, {SECRET_CONFIG_KEY: "made up for the test"}):
        assert run("export --landing @/claims --target @/export") == 0
    assert Table(spark, tmp_path / "export").read().count() == 1


def test_invalid_row_fails_only_strict_ingest(spark, tmp_path, run, capsys):
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, make_csv_line(), make_csv_line(allowed_amount=-1)])
    )
    assert run("ingest --input @/in.csv --landing @/claims --outputs @/out") == 1
    assert "negative_amount" in capsys.readouterr().err
    assert run("ingest-rows --input @/in.csv --landing @/claims --target @/bad") == 0
    assert_rows_equal(
        Table(spark, tmp_path / "bad").read().select("bad_columns"),
        [("allowed_amount",)],
    )


def test_missing_paths_produce_clear_errors(run, capsys):
    assert run("report outliers --store @/nowhere") == 1
    assert "no feature store" in capsys.readouterr().err
    assert run("build --landing @/nowhere --store @/store --outputs @/out") == 1
    assert "nowhere" in capsys.readouterr().err


def test_consolidate_build_runs_and_migrate(spark, tmp_path, run, capsys):
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, make_csv_line(service_date="14.03.2026")])
    )
    submissions(spark, make_submission()).write.parquet(f"{tmp_path}/batches")
    source_args = "--input @/in.csv --submissions @/batches"
    format_args = "--date-format dd.MM.yyyy --date-format yyyy-MM-dd"
    assert (
        run(
            f"consolidate {source_args} {format_args} --landing @/claims --outputs @/out"
        )
        == 0
    )
    assert run("build-runs --landing @/claims --target @/runs --runs 2026-06-09") == 0

    history = FeatureHistory(spark, tmp_path / "runs")
    history.features.write.parquet(f"{tmp_path}/features")
    history.lineage.write.parquet(f"{tmp_path}/lineage")
    assert run("migrate --features @/features --lineage @/lineage --store @/store") == 0
    assert run("lookup service_line 99001 --store @/store") == 0
    assert re.search(r"frequency_annual *\|2", capsys.readouterr().out)
