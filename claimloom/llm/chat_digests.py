"""Checksums of formatted conversations, to detect missing, injected or incorrectly masked turns."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.llm.chat import parse_turns, extract_loss_text
from claimloom.shipping import Batches, map_batches

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "loss"}


def digest_conversations(examples_df: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute counts and digests per conversation.

    `turns_sha256` hashes the role and text of all `n_turns` turns, with a line feed after each
    value. `loss_sha256` and `loss_chars` cover the unescaped text in the loss mask, and
    `formatted_chars` is the total output length. Single-part conversations are not shuffled.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    text = F.col("text")
    parsed_cols = {
        "turns": parse_turns(text),
        "loss": extract_loss_text(text, F.col("loss_spans")),
    }
    parts_df = examples_df.withColumns(parsed_cols).select(
        *("conv_id", "part", "n_parts", "loss"),
        F.array_join(lines, "").alias("lines"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    digest_cols = {
        name: F.sha2(source_col, 256)
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
    }
    output_cols = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    single_part_df = (
        parts_df.where("n_parts = 1").withColumns(digest_cols).select(*output_cols)
    )
    if examples_df.where("n_parts > 1").isEmpty():
        return single_part_df

    # SHA-256 digests cannot be merged, so stream each conversation's parts into the hash in order.
    multi_part_df = parts_df.where("n_parts > 1").repartition("conv_id")
    multi_part_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    schema = single_part_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return single_part_df.union(
        map_batches(
            multi_part_df,
            lambda batches: _digest_batches(batches, arrow_schema),
            schema.toDDL(),
        )
    )


def _digest_batches(batches: Batches, schema: pa.Schema) -> Batches:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        hashers = {name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS}
        for part in parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
