"""Compressed on-disk storage of token ids, with random access to individual documents.

A store is a folder:

    dictionary.zdict   a zstandard dictionary, trained on serialized id arrays
    shard-NNNNNN.bin   one zstandard frame per document; shards and frames are sorted by `doc_id`
    index/             Parquet: doc_id, start, n_tokens, shard, offset, n_bytes
    manifest.json      the token id dtype, the end id, and the SHA-256 of dictionary and tokenizer

A frame holds the document's ids and the end id, as little-endian unsigned integers of 16 bits if
the vocabulary allows it and 32 bits otherwise. Short documents compress poorly on their own, so
the shared dictionary supplies corpus-level statistics. The manifest is written last and marks the
store as complete.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import tokenizer
from claimloom.llm.batches import (
    SLICE_BYTES,
    as_text,
    groups,
    make_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from claimloom.shipping import Batches, map_batches
from claimloom.sources import files, filesystem
from claimloom.sources.filesystem import Location
from claimloom.workspace import scratch_scope, materialize

# Limits on the dictionary training sample: number of documents and bytes per document.
SAMPLE_DOCUMENTS = 2000
SAMPLE_DOCUMENT_BYTES = 4096
DICTIONARY_BYTES = 64 * 1024
# Number of decoded token ids that a read task buffers before yielding a batch.
READ_BATCH_IDS = 2**21
# Ties on `doc_id` are broken by a text prefix of this length, and then by a hash of the whole text.
TIE_CHARACTERS = 64

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard int, offset long, n_bytes long"
)


@scratch_scope()
def write_store(
    documents: DataFrame,
    location: Location,
    end_id: int,
    tokenizer_file: Location | None = None,
    level: int = 3,
) -> "TokenStore":
    """Encode the `text` of all `documents` into a new store, one shard per shuffle partition.

    A null or empty text is stored as just the end id. Rows with the same `doc_id` are all stored,
    in an order determined by their texts, and may span shards. Null ids sort last. An empty table
    produces a store without shards. If there is too little training data, the dictionary is empty.
    """
    spark = documents.sparkSession
    folder = files.create_output_folder(spark, location)
    rows = documents.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))
    definition = tokenizer.read_definition(tokenizer_file)
    largest_id = max(end_id, tokenizer.encoder_for(definition).largest_id)
    id_type = "<u2" if largest_id < 2**16 else "<u4"
    encode = partial(_encode_texts, definition, id_type, end_id)
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in encode(_sample_short_texts(rows))]
    )

    write_shard = partial(_write_shard, folder, encode, dictionary, level)
    entries = materialize(
        map_batches(_partition_into_shards(rows), write_shard, _INDEX_SCHEMA)
    )
    _with_global_offsets(entries).write.parquet(f"{folder}/index")

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
    }
    filesystem.write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)
    filesystem.write_text(
        spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2)
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a completed store. Opening fails if the dictionary does not match the manifest."""

    def __init__(self, spark: SparkSession, location: Location):
        self.folder = filesystem.qualify_path(spark, location)
        with files.open_file(f"{self.folder}/manifest.json") as stream:
            self.manifest = json.loads(stream.read())
        with files.open_file(f"{self.folder}/dictionary.zdict") as stream:
            self.dictionary = stream.read()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {location} does not match its manifest"
            )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset) and `ids` for the given `index` rows.

        Only the frames of those rows are read. Defaults to the whole index.
        """
        selected_entries = (self.index if entries is None else entries).select(
            self.index.columns
        )
        read_frames = partial(
            _read_frames, self.folder, self.dictionary, self.manifest["id_type"]
        )
        # Index rows are much smaller than their frames, so Spark would assign too many to one task.
        n_partitions = int(
            selected_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        offset_bucket = F.floor(F.col("start") / READ_BATCH_IDS)
        sorted_entries = selected_entries.repartition(
            n_partitions, "shard", offset_bucket
        ).sortWithinPartitions("start")
        return map_batches(
            sorted_entries, read_frames, "doc_id long, start long, ids array<int>"
        )


def _partition_into_shards(documents: DataFrame) -> DataFrame:
    """Range-partition and sort rows, one partition per shard. Salting spreads out duplicate rows."""
    # Spark collects a sample of keys to pick range boundaries, so a key must not hold a whole text.
    text_prefix = F.substring("text", 1, TIE_CHARACTERS)
    sort_keys = F.col("doc_id").asc_nulls_last(), text_prefix, F.xxhash64("text")
    # With the number of partitions fixed, Spark neither coalesces nor splits them on retry.
    n_shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = documents.withColumn("salt", F.spark_partition_id())
    partitioned = salted.repartitionByRange(n_shards, *sort_keys, "salt")
    return partitioned.sortWithinPartitions(*sort_keys).drop("salt")


def _sample_short_texts(documents: DataFrame) -> pa.Array:
    """Return a bounded sample of short texts that is deterministic regardless of partitioning."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(documents.count(), 1)))
    is_short = F.octet_length("text") <= SAMPLE_DOCUMENT_BYTES
    sampled = documents.filter((hash_bucket < 2 * SAMPLE_DOCUMENTS) & is_short).orderBy(
        hash_bucket, "text"
    )
    return pa.array([row.text for row in sampled.take(SAMPLE_DOCUMENTS)], pa.string())


def _encode_texts(
    definition: str, id_type: str, end_id: int, texts: pa.Array
) -> list[np.ndarray]:
    encoded = tokenizer.encoder_for(definition).encode(texts)
    ends = encoded.offsets.to_numpy()[1:]
    ids = np.insert(encoded.values.to_numpy().astype(id_type), ends, end_id)
    return np.split(ids, ends + np.arange(1, len(ends) + 1))[:-1]


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        # Set the segment length `k` explicitly, or the trainer would search over many values.
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    folder: str, encode: partial, dictionary: bytes, level: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES)
    )
    if (chunk := next(chunks, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True, write_dict_id=False
    )
    tokens_written = bytes_written = 0
    with files.create_file(folder, _shard_name(shard_id)) as stream:
        while chunk is not None:
            id_arrays = encode(chunk["text"])
            n_tokens = np.array([len(ids) for ids in id_arrays], np.int64)
            n_bytes = np.array(
                [stream.write(compressor.compress(ids)) for ids in id_arrays], np.int64
            )
            *token_offsets, tokens_written = (
                lengths_to_offsets(n_tokens) + tokens_written
            )
            *byte_offsets, bytes_written = lengths_to_offsets(n_bytes) + bytes_written
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": token_offsets,
                    "n_tokens": n_tokens,
                    "shard": np.full(len(chunk), shard_id, np.int32),
                    "offset": byte_offsets,
                    "n_bytes": n_bytes,
                }
            )
            chunk = next(chunks, None)


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Shift `start` by the token count of all earlier shards, collecting one total per partition."""
    tokens_per_shard = dict(entries.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = lengths_to_offsets(
        [
            tokens_per_shard.get(shard_id, 0)
            for shard_id in range(max(tokens_per_shard, default=0))
        ]
    )
    base_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in shard_offsets)})[shard]"
    )
    return entries.withColumn("start", F.col("start") + base_offset)


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // READ_BATCH_IDS
        for shard_entries in groups(
            [batch.append_column("portion", pa.array(chunk_ids))], "shard"
        ):
            with files.open_file(
                f"{folder}/{_shard_name(shard_entries['shard'][0].as_py())}"
            ) as stream:
                for entries in groups([shard_entries], "portion"):
                    decompressed = b"".join(
                        map(decompressor.decompress, _fetch_frames(stream, entries))
                    )
                    ids = np.frombuffer(decompressed, id_type).astype(np.int32)
                    id_arrays = make_list_array(ids, entries["n_tokens"].to_numpy())
                    yield entries.select(["doc_id", "start"]).append_column(
                        "ids", id_arrays
                    )


def _fetch_frames(stream: pa.NativeFile, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame of each index entry, coalescing contiguous frames into a single read."""
    starts = entries["offset"].to_numpy()
    ends = starts + entries["n_bytes"].to_numpy()
    gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
    for run_starts, run_ends in zip(np.split(starts, gaps), np.split(ends, gaps)):
        base_offset = run_starts[0]
        buffer = stream.read_at(run_ends[-1] - base_offset, base_offset)
        yield from (
            buffer[start:end]
            for start, end in zip(run_starts - base_offset, run_ends - base_offset)
        )


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"
