"""Scratch tables are stored in the shared checkpoint directory; cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from claimloom.workspace import (
    run_concurrently,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
    materialize,
    staged,
)


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert to_local_path(materialized_df.inputFiles()[0]).is_relative_to(
        to_local_path(get_checkpoint_dir(spark))
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_scratch_scope_removes_only_its_own_dirs_including_those_of_concurrent_steps(
    spark,
):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: scratch_folder(spark, "inside")] * 2
        )
        assert all(to_local_path(uri).exists() for uri in scoped_dirs)
    assert not any(to_local_path(uri).exists() for uri in scoped_dirs)
    assert to_local_path(unscoped_dir).exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(9).count, lambda: "quick"]) == [
        9,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_staged_keeps_result_and_removes_intermediate_tables(spark):
    intermediate_dfs = []

    @staged
    def multiply_ids(df, factor):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr(f"{factor} * id AS id")

    assert sorted(row.id for row in multiply_ids(spark.range(3), 2).collect()) == [
        0,
        2,
        4,
    ]
    assert not to_local_path(intermediate_dfs[0].inputFiles()[0]).exists()
