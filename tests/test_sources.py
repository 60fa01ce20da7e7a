"""Tests for source file readers and atomic table writes."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest

from claimloom.errors import ValidationError
from claimloom.schema import CLAIM_COLUMNS
from claimloom.sources import filesystem
from claimloom.sources.claims import read_claims
from claimloom.sources.deliveries import Deliveries
from claimloom.sources.tables import KeyedTable, Table, VersionLog, replace_atomically
from tests.builders import HEADER, claim, make_claims_df, make_csv_line, make_df
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("name", ["claims.parquet", "claims.PQ"])
def test_reads_parquet_with_either_extension(spark, tmp_path, name):
    claims_df = make_claims_df(spark, claim())
    claims_df.write.parquet(str(tmp_path / name))
    assert_rows_equal(read_claims(spark, tmp_path / name), claims_df)


@pytest.mark.parametrize("name", ["claims.json", "claims.csv.bak", "claims"])
def test_unknown_extension_requires_explicit_format(spark, tmp_path, name):
    (tmp_path / name).write_text("a\n1")
    with pytest.raises(ValidationError, match="is not one of"):
        read_claims(spark, tmp_path / name)
    assert_rows_equal(read_claims(spark, tmp_path / name, "csv"), [("1",)])


def test_csv_fields_stay_strings_and_na_markers_become_null(spark, tmp_path):
    path = tmp_path / "claims.CSV"
    path.write_text('code,note.x\r\n00100,"a ""b"", c\\"\r\nN/A," NA"\r\n7\r\n')
    assert_rows_equal(
        read_claims(spark, path), [("00100", 'a "b", c\\'), (None, " NA"), ("7", None)]
    )


def test_csv_with_line_breaks_in_fields(spark, tmp_path):
    (tmp_path / "claims.csv").write_text('a,b\n"two\nlines",1\n')
    assert_rows_equal(
        read_claims(spark, tmp_path / "claims.csv", multiline=True),
        [("two\nlines", "1")],
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line", ["1,2,3", "1,2,,lost", "1,2,"])
def test_csv_with_extra_fields_is_rejected(spark, tmp_path, line, multiline):
    (tmp_path / "claims.csv").write_text(f"a,b\n1,2\n{line}\n")
    with pytest.raises(ValidationError, match="more fields"):
        read_claims(spark, tmp_path / "claims.csv", multiline=multiline)


def test_duplicate_header_keeps_first_column_and_renames_case_variants(spark, tmp_path):
    (tmp_path / "_claims.csv").write_text(
        "Claim_ID,claim_id,claim_id,file_id,\n1,2,3,4,5\n"
    )
    row = read_claims(spark, tmp_path / "_claims.csv").first()
    assert row.asDict() == {"Claim_ID_": "1", "claim_id": "2", "file_id": "4", "_": "5"}


def test_csv_part_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "first").write_text("a,b\n1,2\n")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b'"a",b\n3,4\n'))
    (tmp_path / "_SUCCESS").write_text("not a part")
    assert_rows_equal(read_claims(spark, tmp_path, "csv"), [("1", "2"), ("3", "4")])
    (tmp_path / "second").write_text("b,a\n2,1\n")
    with pytest.raises(ValidationError, match="different headers"):
        read_claims(spark, tmp_path, "csv")


def test_each_input_file_is_parsed_with_its_own_header(spark, tmp_path):
    inbox = tmp_path / "in box"
    (inbox / "parts.csv").mkdir(parents=True)
    (inbox / "a +%20.CSV").write_text(
        "\ufeffclaim_id,member_id\r\n1,2\r\n\r\n3,4,5\r\n", "utf-8"
    )
    (inbox / "parts.csv" / "first").write_text('"member_id",x,claim_id\n6,7,NULL\n')
    (inbox / "parts.csv" / "second").write_text("claim_id\nclaim_id\n")
    # Intentionally invalid gzip, so the test fails if this file is opened.
    (inbox / "other.gz").write_text("claim_id\n8\n")
    assert_rows_equal(
        Deliveries.from_files(spark, inbox).rows(["claim_id", "member_id"]),
        [
            ("a +%20.CSV", False, "1", "2"),
            ("a +%20.CSV", True, "3", "4"),
            ("parts.csv", False, None, "6"),
            ("parts.csv", False, "claim_id", None),
        ],
    )


@pytest.mark.parametrize(
    ("ending", "split_bytes"), [("\n", 4000), ("\r\n", 53), ("\r", 301)]
)
def test_file_split_across_tasks_drops_only_header(
    spark, tmp_path, monkeypatch, ending, split_bytes
):
    monkeypatch.setattr("claimloom.sources.inbox.SPLIT_BYTES", split_bytes)
    lines = [HEADER, *(make_csv_line(claim_id=f"é{n}") for n in range(500))]
    (tmp_path / "large.csv").write_bytes(ending.join(lines).encode())
    actual = Deliveries.from_files(spark, tmp_path / "large.csv").rows(
        CLAIM_COLUMNS[:1]
    )
    assert_rows_equal(actual, [("large.csv", False, f"é{n}") for n in range(500)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    initial_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_rows_equal(table.read(), initial_df)

    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert initial_df.count() == 3
    assert Path(table.versions.superseded()[0]).name.startswith("0000000001")
    assert not set(table.versions.superseded()) & set(table.versions.live())


def test_multi_table_replace_commits_nothing_if_one_write_fails(spark, tmp_path):
    valid_table = Table(spark, tmp_path / "sound")
    failing_table = Table(spark, tmp_path / "failing")
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        replace_atomically({valid_table: spark.range(1), failing_table: failing_df})
    assert not valid_table.exists()


def test_interrupted_multi_table_commit_leaves_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    tables = Table(spark, tmp_path / "claims"), Table(spark, tmp_path / "quarantine")
    replace_atomically(dict.fromkeys(tables, spark.range(1)))
    for failing_table in tables:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                failing_table.versions, "commit", Mock(side_effect=InterruptedError)
            )
            replace_atomically(dict.fromkeys(tables, spark.range(2)))
        assert [table.read().count() for table in tables] == [1, 1]
    replace_atomically(dict.fromkeys(tables, spark.range(3)))
    assert [table.read().count() for table in tables] == [3, 3]


def test_live_versions_are_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    version_log = VersionLog(spark, tmp_path)
    for _ in range(50):
        with version_log.writing() as version_dir:
            pass
    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    monkeypatch.delattr(filesystem, "list_names")
    assert VersionLog(spark, tmp_path).live() == [version_dir]
    assert exists_spy.call_count <= 12


def test_overwriting_plain_parquet_requires_opt_in_and_preserves_layout(
    spark, tmp_path
):
    location = str(tmp_path / "plain")
    spark.range(2).write.parquet(location)
    table = Table(spark, location)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(9))
    table.replace(table.read().selectExpr("id + 10 AS id"), take_over=True)
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_rows_equal(spark.read.parquet(location), [(20,), (21,)])
    assert len(list(tmp_path.glob("plain.versions/superseded-*"))) == 2


def test_interrupted_directory_swap_loses_no_data(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path / "plain")
    original_rename = filesystem.rename
    table.replace(spark.range(1), plain=True)

    def fail_on_final_rename(spark, source, target):
        if target == table.location:
            raise InterruptedError
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", fail_on_final_rename)
        table.replace(spark.range(2))
    table.replace(table.read().union(spark.range(1)))
    assert spark.read.parquet(table.location).count() == 3


def test_upserts_are_order_independent(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], ["at"], compact_after=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    new_rows = [(1, 2, None)]
    old_rows = [(1, 1, "old"), (2, 1, "kept")]
    for rows in (new_rows, old_rows, new_rows, old_rows):
        table.upsert(make_df(spark, rows, "key int, at int, value string"))
    assert len(table.versions.live()) == 2
    assert_rows_equal(table.read(), [(1, 2, None), (2, 1, "kept")])


def test_upsert_breaks_ties_by_last_write(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], ["at"])
    for value in ("a long first value", "short", "the longest value of them all"):
        table.upsert(make_df(spark, [(1, 1, value)], "key int, at int, value string"))
        assert_rows_equal(table.read(), [(1, 1, value)])
