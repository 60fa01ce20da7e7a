"""Discover and read delivered text files on the executors, regardless of file name."""

import csv
import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.shipping import Batches, map_batches
from claimloom.sources import files, filesystem
from claimloom.sources.filesystem import Location

CSV_SUFFIX = ".csv"
# Input split size. Larger files are read by multiple tasks.
SPLIT_BYTES = 64 * 2**20

_CSV_PATH_PATTERN = re.compile(
    rf".*?{re.escape(CSV_SUFFIX)}(?=/|\Z)", re.IGNORECASE | re.DOTALL
)
_COMPRESSED_SUFFIX_PATTERN = re.compile(r"\.(gz|bz2|zst)$")
_READ_BYTES = 4 * 2**20
_LINE_BYTES = 4096
_BATCH_ROWS = 10_000
_WHOLE_FILE_LENGTH = 2**62
_PART_COLUMN_TYPES = {
    "part_id": pa.string(),
    "file_id": pa.string(),
    "file_name": pa.string(),
    "header_line": pa.string(),
    "size": pa.int64(),
}


def list_parts(
    spark: SparkSession, location: Location, single: bool, multiline: bool
) -> DataFrame:
    """List files under a location with their `part_id` (path), `header_line`, `size` and delivery.

    A delivery is a file, or a directory of part files whose name ends in `.csv`. Its `file_id` is
    its path relative to the location, and `file_name` is the base name. If `single` is set or the
    location ends in `.csv`, the location itself is treated as the only delivery.
    """
    base_name = filesystem.qualify_path(spark, location).rpartition("/")[2]
    single_file_id = (
        base_name if single or base_name.lower().endswith(CSV_SUFFIX) else None
    )
    return files.list_files(
        spark,
        location,
        partial(_describe_part, single_file_id, multiline),
        _PART_COLUMN_TYPES,
    )


def read_lines(
    root: str, total_bytes: int, multiline: bool, parts_df: DataFrame
) -> DataFrame:
    """Return one row per non-empty line after the header, with the part's columns and `line_text`.

    If `multiline` is set, quoted fields may contain line breaks. Multiline and compressed files
    are not splittable.
    """
    is_unsplittable = F.lit(multiline) | F.col("part_id").rlike(
        _COMPRESSED_SUFFIX_PATTERN.pattern
    )
    splits_df = parts_df.withColumn(
        "length", F.when(is_unsplittable, _WHOLE_FILE_LENGTH).otherwise(SPLIT_BYTES)
    ).selectExpr("*", "explode(sequence(0L, size, length)) AS start")
    num_partitions = max(
        parts_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // SPLIT_BYTES // 4,
    )
    repartitioned_df = splits_df.repartition(num_partitions, "part_id", "start")
    schema = f"{parts_df.schema.toNullable().toDDL()}, line_text string"
    return map_batches(repartitioned_df, partial(_read_splits, root, multiline), schema)


def _describe_part(
    single_file_id: str | None,
    multiline: bool,
    system: fs.FileSystem,
    file: fs.FileInfo,
    relative_path: str,
) -> tuple:
    csv_match = _CSV_PATH_PATTERN.match(relative_path)
    file_id = single_file_id or (
        csv_match[0] if csv_match else relative_path or file.base_name
    )
    header = (
        _read_header(system, file.path, multiline)
        if single_file_id or csv_match
        else None
    )
    return file.path, file_id, file_id.rpartition("/")[2], header, file.size


def _read_header(system: fs.FileSystem, path: str, multiline: bool) -> str | None:
    """Return the header line, or None if it is empty."""
    with system.open_input_stream(path) as stream:
        lines = _read_multiline_records(stream) if multiline else _as_text(stream)
        return next(lines, "").rstrip("\r\n") or None


def _read_splits(root: str, multiline: bool, batches: Batches) -> Batches:
    system, _ = files.resolve(root)

    def read_split_lines(path: str, start: int, length: int) -> Iterator[pa.Array]:
        with (
            system.open_input_file(path) if start else system.open_input_stream(path)
        ) as stream:
            if start:
                stream.seek(start)
            if multiline:
                records = islice(_read_multiline_records(stream), 1, None)
                yield from map(
                    pa.array, iter(lambda: list(islice(records, _BATCH_ROWS)), [])
                )
                return
            for block in _read_line_blocks(stream, length):
                yield pc.split_pattern(block.decode(errors="replace"), "\n").values

    for batch in batches:
        splits = zip(
            *(batch[name].to_pylist() for name in ("part_id", "start", "length"))
        )
        chunks = (
            (row_index, lines)
            for row_index, split in enumerate(splits)
            for lines in read_split_lines(*split)
        )
        # Combine lines from small files into a single output batch.
        while buffered_chunks := list(_take_up_to_bytes(_READ_BYTES, chunks)):
            row_indices, line_arrays = zip(*buffered_chunks)
            take_indices = np.repeat(row_indices, [len(lines) for lines in line_arrays])
            part_metadata = batch.drop_columns(["start", "length"]).take(take_indices)
            lines = pa.concat_arrays(line_arrays)
            yield part_metadata.append_column("line_text", lines).filter(
                pc.not_equal(lines, "")
            )


def _take_up_to_bytes(
    remaining_bytes: int, chunks: Iterator[tuple[int, pa.Array]]
) -> Iterator[tuple[int, pa.Array]]:
    while remaining_bytes > 0 and (chunk := next(chunks, None)):
        remaining_bytes -= chunk[1].nbytes
        yield chunk


def _read_line_blocks(stream: pa.NativeFile, length: int) -> Iterator[bytes]:
    """Yield blocks of the complete lines that follow a line break in the next `length` bytes."""

    def read_chunk(size: int) -> bytes:
        return stream.read(size).replace(b"\r", b"\n")

    partial_line, found_line_start = b"", False
    while length and (chunk := read_chunk(min(length, _READ_BYTES))):
        length -= len(chunk)
        if not found_line_start:
            _, found_line_start, chunk = chunk.partition(b"\n")
        complete_lines, _, partial_line = (partial_line + chunk).rpartition(b"\n")
        yield complete_lines
    done = not found_line_start
    while not done and (chunk := read_chunk(_LINE_BYTES)):
        remainder, done, _ = chunk.partition(b"\n")
        partial_line += remainder
    yield partial_line


def _read_multiline_records(stream: pa.NativeFile) -> Iterator[str]:
    """Yield each CSV record as a string with all fields quoted, preserving embedded line breaks."""
    csv.field_size_limit(sys.maxsize)
    for fields in csv.reader(_as_text(stream)):
        yield ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def _as_text(stream: pa.NativeFile) -> io.TextIOWrapper:
    return io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
