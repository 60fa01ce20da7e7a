"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each row has `headers`, an ordered array of `name` and `value` structs, and a binary `block`.
Files are streamed, so a task holds only a few records in memory regardless of file size.
"""

import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.batches import get_unused_column_name
from claimloom.shipping import Batches, map_batches
from claimloom.sources import files
from claimloom.sources.filesystem import Location, qualify_path
from claimloom.workspace import materialize, materialize_and_aggregate

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
# Target input size per task. Files are never split across tasks.
TASK_BYTES = 128 * 2**20
# Target size of each record batch passed to Spark.
BATCH_BYTES = 4 * 2**20

Headers = list[tuple[str, str]]

_HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# The RFC 4648 Base32 alphabet, and a lookup table from 10-bit values to character pairs.
_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = [first + second for first in _BASE32 for second in _BASE32]
_WRITE_RESULT_SCHEMA = "file string, n_records long"


class Record(NamedTuple):
    headers: Headers
    block: bytes


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of a header, matched case-insensitively, or null if it is missing."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    ).value


def with_headers(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a column for each requested `header`, lowercasing a record's header names only once."""
    names_col = get_unused_column_name(records, "names")
    values = {
        column: F.get(
            "headers", (F.array_position(names_col, name.lower()) - 1).cast("int")
        ).value
        for column, name in columns.items()
    }
    lowercase_names = F.transform("headers", lambda field: F.lower(field["name"]))
    return (
        records.withColumn(names_col, lowercase_names)
        .withColumns(values)
        .drop(names_col)
    )


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: a Base32-encoded SHA-1 hash."""
    bits = int.from_bytes(hashlib.sha1(content).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def new_record(record_type: str, headers: Headers, block: bytes) -> Record:
    """Create a record with a content length, a block digest and a deterministic ID."""
    length_header = ("Content-Length", str(len(block)))
    fields = [*headers, ("WARC-Block-Digest", digest(block)), length_header]
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, "\n".join([record_type, *chain(*fields)])
    )
    return Record(
        [("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id.urn}>"), *fields],
        block,
    )


def read_records(spark: SparkSession, location: Location) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `location`. Each file is read by a single task.

    A corrupt or truncated file fails the job with its path, so records are never silently dropped.
    """
    root = qualify_path(spark, location)
    files_df = _partition_files(spark, location)
    return map_batches(
        files_df, lambda paths: to_batches(_read_files(root, paths)), RECORD_SCHEMA
    )


def write_records(records: DataFrame, location: Location, level: int = 1) -> DataFrame:
    """Write each partition as a `.warc.gz` file in a new folder; return `file` and `n_records`.

    Each record is a separate gzip member, so readers can seek to it. Null headers and blocks are
    written as empty, line breaks in a header become spaces, and `Content-Length` is recomputed.
    """
    folder = files.create_output_folder(records.sparkSession, location)

    def write_partition(batches: Batches) -> Batches:
        return _write_file(folder, level, records_from_batches(batches))

    return materialize(
        map_batches(
            records.select("headers", "block"), write_partition, _WRITE_RESULT_SCHEMA
        )
    )


def convert_records(
    spark: SparkSession,
    archive: Location,
    output: Location,
    convert: Callable[[Record], Iterable[Record]],
    level: int = 1,
) -> DataFrame:
    """Flat-map `convert` over records, reading like `read_records`, writing like `write_records`.

    Records are streamed from file to file within one Python worker, bypassing the JVM.
    """
    root = qualify_path(spark, archive)
    files_df = _partition_files(spark, archive)
    folder = files.create_output_folder(spark, output)

    def convert_partition(paths: Batches) -> Batches:
        converted = chain.from_iterable(map(convert, _read_files(root, paths)))
        return _write_file(folder, level, converted)

    return materialize(map_batches(files_df, convert_partition, _WRITE_RESULT_SCHEMA))


def records_from_batches(batches: Batches) -> Iterator[Record]:
    """Yield a `Record` for each row of the Arrow batches."""
    for batch in batches:
        names, values = (
            array.fill_null("") for array in batch["headers"].flatten().flatten()
        )
        fields = list(zip(names.to_pandas().tolist(), values.to_pandas().tolist()))
        offset = 0
        header_counts = batch["headers"].value_lengths().fill_null(0).to_pylist()
        for count, block in zip(header_counts, batch["block"].to_pylist()):
            yield Record(fields[offset : offset + count], block or b"")
            offset += count


def to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of roughly `BATCH_BYTES` each."""
    buffer, buffered_bytes = [], 0
    for record in chain(records, [None]):
        if record:
            buffer.append(record)
            buffered_bytes += len(record.block) + 64 * len(record.headers)
        if buffer and (not record or buffered_bytes >= BATCH_BYTES):
            headers, blocks = zip(*buffer)
            columns = [pa.array(headers, _HEADERS_TYPE), pa.array(blocks, pa.binary())]
            yield pa.record_batch(columns, names=Record._fields)
            buffer, buffered_bytes = [], 0


def parse_fields(lines: Iterable[str]) -> Headers:
    """Parse `Name: value` lines. A line with leading whitespace continues the previous field."""
    fields = []
    for line in lines:
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _partition_files(spark: SparkSession, location: Location) -> DataFrame:
    """List the archive files, range-partitioned by `path` with one partition per read task."""
    files_df = files.list_files(
        spark, location, _describe_warc_file, {"path": pa.string(), "size": pa.int64()}
    )
    files_df, total_bytes = materialize_and_aggregate(files_df, F.sum("size"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // TASK_BYTES
    )
    return files_df.repartitionByRange(num_partitions, "path")


def _describe_warc_file(
    _filesystem: fs.FileSystem, file: fs.FileInfo, _relative_path: str
) -> tuple | None:
    return (
        (file.path, file.size)
        if file.path.lower().endswith((".warc", ".warc.gz"))
        else None
    )


def _read_files(root: str, batches: Batches) -> Iterator[Record]:
    filesystem, _ = files.resolve(root)
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with filesystem.open_input_file(path) as file:
            is_gzipped = file.size() > 1 and file.read_at(2, 0) == _GZIP_MAGIC
            file.seek(0)
            stream = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
            try:
                yield from _parse(io.BufferedReader(stream, files.BUFFER_BYTES))
            except (OSError, ValueError) as error:
                raise ValueError(
                    f"{path} cannot be read as a web archive: {error}"
                ) from error


def _parse(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        lines = []
        while (line := stream.readline()).rstrip(b"\r\n"):
            lines.append(line.decode(errors="replace"))
        headers = parse_fields(lines)
        length = headers_to_dict(headers).get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError("a record is cut short")
        yield Record(headers, block)


def _write_file(
    folder: str, level: int, records: Iterator[Record]
) -> Iterator[pa.RecordBatch]:
    if (first := next(records, None)) is None:
        return
    name = f"records-{TaskContext.get().partitionId():06d}.warc.gz"
    count = 0
    with files.create_file(folder, name) as stream:
        for record in chain([first], records):
            stream.write(zlib.compress(_serialize(record), level, _GZIP_WBITS))
            count += 1
    yield pa.record_batch({"file": [f"{folder}/{name}"], "n_records": [count]})


def _serialize(record: Record) -> bytes:
    lines = [
        ": ".join(field)
        for field in record.headers
        if field[0].lower() != "content-length"
    ]
    if "\r" in (joined := "".join(lines)) or "\n" in joined:
        lines = [line.replace("\r", " ").replace("\n", " ") for line in lines]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(record.block)}"]
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), record.block)
