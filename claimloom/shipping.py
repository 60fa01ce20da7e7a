"""Distribute this library's Python code to executors that do not have it installed."""

import io
import zipfile
from collections.abc import Callable, Iterable
from contextvars import Context
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from claimloom.sources import filesystem
from claimloom.workspace import scratch_folder

Batches = Iterable[pa.RecordBatch]

_SHIP_LOCK = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first making this library available on the executors."""
    ship_library()
    return df.mapInArrow(func, schema)


def ship_library() -> None:
    """Distribute the library's modules to the executors, once per application."""
    with _SHIP_LOCK:
        _ship_once(SparkSession.active().sparkContext)


@cache
def _ship_once(sc: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which `--py-files` has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    # Write outside any scratch scope, because executors that start later still need the file.
    location = (
        f"{Context().run(scratch_folder, spark, 'code')}/{package_dir.name}-modules.zip"
    )
    filesystem.write_bytes(spark, location, buffer.getvalue())
    sc.addPyFile(location)
