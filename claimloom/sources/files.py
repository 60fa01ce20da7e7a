"""List, read and write files on shared storage directly from executor tasks.

Supports any location PyArrow can open: mounted directories and `hdfs://`, `s3://` or `gs://` URIs.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.shipping import Batches, map_batches
from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location

BUFFER_BYTES = 2**20

# Maps a file and its path relative to the listing root to a row, or to None to skip the file.
FileDescriber = Callable[[fs.FileSystem, fs.FileInfo, str], tuple | None]

# Non-data files left by Hadoop writers: the success marker, checksums and uncommitted output.
_HADOOP_MARKER_PATTERN = re.compile(r"(^|/)(_SUCCESS$|\.[^/]*\.crc$|_temporary/)")
_LISTING_BATCH_ROWS = 10_000


def list_files(
    spark: SparkSession,
    location: Location,
    describe_file: FileDescriber,
    columns: Mapping[str, pa.DataType],
) -> DataFrame:
    """Recursively list files as rows of `columns`, excluding Hadoop marker files.

    Spark's built-in readers list files on one machine and silently skip names that start with `_`
    or `.`. Here one task lists the top-level directory, and its entries are scanned in parallel.
    """
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"{location} does not exist")
    root = filesystem.qualify_path(spark, location)
    schema = pa.schema(columns)
    top_level_df = map_batches(
        spark.range(1, numPartitions=1),
        partial(_list_top_level_entries, root),
        "path string",
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    walk = partial(_walk, root, describe_file, schema)
    return map_batches(repartitioned_df, walk, from_arrow_schema(schema).toDDL())


def create_output_folder(spark: SparkSession, location: Location) -> str:
    """Create an output directory and return its qualified path. Raise if it is not empty."""
    if filesystem.list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    hadoop_fs, path = filesystem.resolve(spark, location)
    hadoop_fs.mkdirs(path)
    return filesystem.qualify_path(spark, location)


def open_file(location: Location) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = resolve(location)
    return arrow_fs.open_input_file(path)


@contextmanager
def create_file(directory: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed task leaves a hidden temporary file, and a retried task rewrites the same target.
    """
    arrow_fs, path = resolve(directory)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, f"{path}/{name}")


def resolve(location: Location) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a location."""
    path_or_uri = re.sub(r"^file:(//)?", "", os.fspath(location))
    if "://" not in path_or_uri:
        return fs.LocalFileSystem(), os.path.abspath(path_or_uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path_or_uri))


def _list_top_level_entries(root: str, _: Batches) -> Batches:
    arrow_fs, path = resolve(root)
    entries = [arrow_fs.get_file_info(path)]
    if not entries[0].is_file:
        entries = arrow_fs.get_file_info(fs.FileSelector(path))
    paths = pa.array([entry.path for entry in entries], pa.string())
    return iter(pa.table({"path": paths}).to_batches(_LISTING_BATCH_ROWS))


def _walk(
    root: str, describe_file: FileDescriber, schema: pa.Schema, batches: Batches
) -> Batches:
    arrow_fs, root_path = resolve(root)

    def iter_file_rows(entry: fs.FileInfo) -> Iterator[dict]:
        selector = fs.FileSelector(entry.path, recursive=True)
        for file in [entry] if entry.is_file else arrow_fs.get_file_info(selector):
            relative_path = file.path[len(root_path) :].lstrip("/")
            is_data_file = file.is_file and not _HADOOP_MARKER_PATTERN.search(
                relative_path
            )
            if is_data_file and (row := describe_file(arrow_fs, file, relative_path)):
                yield dict(zip(schema.names, row))

    for batch in batches:
        entries = arrow_fs.get_file_info(batch["path"].to_pylist())
        rows = [row for entry in entries for row in iter_file_rows(entry)]
        yield pa.RecordBatch.from_pylist(rows, schema)
