"""Materialize intermediate tables in the shared checkpoint directory, and run steps concurrently.

A result read by several steps is materialized as Parquet instead of being cached. This way it
survives executor loss, has a known size, and supports column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.sources import filesystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or application ends."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/claimloom-{label}-{uuid.uuid4().hex}"
    )
    fs, path = filesystem.resolve(spark, scratch_dir)
    fs.mkdirs(path)
    if (scope := _scratch_scope.get()) is None:
        fs.deleteOnExit(path)
    else:
        scope.callback(fs.delete, path, True)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Intended for jobs that write their results: DataFrames materialized inside the scope cannot be
    read afterwards.
    """
    with ExitStack() as scope:
        token = _scratch_scope.set(scope)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write `df` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def staged(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function whose first argument is a DataFrame so that its result is materialized.

    Any intermediate tables the function materializes are deleted as soon as its result is written.
    """

    @wraps(func)
    def wrapper(df: DataFrame, *args: Any) -> DataFrame:
        path = f"{scratch_folder(df.sparkSession, 'stage')}/rows"
        with scratch_scope():
            result = func(df, *args)
            result.write.parquet(path)
        return df.sparkSession.read.schema(result.schema).parquet(path)

    return wrapper


def materialize_and_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute `aggregate` over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("measured")))
    return materialized_df, observation.get["measured"]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently to improve executor utilization.

    Results are returned in step order. Each step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
