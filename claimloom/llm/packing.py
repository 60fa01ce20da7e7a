"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling"). No sequence contains two chunks from the same source or duplicate cluster, so a
model cannot copy from its own context and each sequence mixes sources.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm import tokenizer
from claimloom.llm.batches import as_text
from claimloom.shipping import ship_library
from claimloom.sources.filesystem import Location
from claimloom.workspace import materialize_and_aggregate

MAX_SEQUENCE_LENGTH = 2048
# Chunks are hashed into buckets (the `lot` column) of about this size, each packed independently.
# A bucket is representative of the whole corpus, so larger ones barely improve packing efficiency.
PIECES_PER_LOT = 8192

_BUCKET_ID_STRIDE = 2**32


def pack_documents(
    documents: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    cluster_col: str | None = None,
    tokenizer_file: Location | None = None,
) -> DataFrame:
    """Apply `pack` to rows of `doc_id`, `text` and `source`, adding one EOS token per document.

    `cluster_col` names a column of duplicate cluster IDs. If omitted, identical texts are treated
    as duplicates. A null or empty text consists of just the EOS token.
    """
    token_count = tokenizer.token_count(
        "text", tokenizer.read_definition(tokenizer_file)
    )
    cluster_id = (
        F.xxhash64(as_text("text")) if cluster_col is None else F.col(cluster_col)
    )
    items_df = documents.select(
        "doc_id", "source", cluster_id.alias("cluster"), token_count.alias("n_tokens")
    )
    return pack(items_df.withColumn("n_tokens", F.col("n_tokens") + 1), capacity)


def pack(items_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows of `doc_id`, `source`, `cluster` and `n_tokens` into `capacity`-token sequences.

    Returns one row per chunk: `doc_id`, `source`, `cluster`, its `start` in the document, its
    `length`, and its `offset` in sequence `sequence_id`. Every token is assigned exactly once.

    A null source or cluster never conflicts. Rows with a zero or null token count yield no chunks.
    Duplicate rows are all packed. Ties are broken by `doc_id`, so the layout is independent of row
    order and partitioning. Each chunk from the same source needs a separate sequence, so with
    few sources and a large capacity, use finer-grained or null sources.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    token_counts_df = items_df.select(
        "doc_id", "source", "cluster", F.col("n_tokens").cast("long")
    )
    token_counts_df, num_chunks = materialize_and_aggregate(
        token_counts_df.filter("n_tokens > 0"),
        F.sum(F.ceil(F.col("n_tokens") / capacity)),
    )
    num_buckets = math.ceil((num_chunks or 1) / PIECES_PER_LOT)
    # Number duplicate rows, in bucket-sized batches, so that they can hash to different buckets.
    chunks_df = (
        token_counts_df.groupBy(token_counts_df.columns)
        .count()
        .selectExpr("*", f"explode(sequence(0L, count - 1, {PIECES_PER_LOT}L)) AS done")
        .selectExpr("*", f"least(done + {PIECES_PER_LOT}, count) AS last")
        .selectExpr("*", "explode(sequence(done + 1, last)) AS repeat")
        .selectExpr("*", f"explode(sequence(0L, n_tokens - 1, {capacity}L)) AS start")
        .selectExpr(
            f"pmod(xxhash64(doc_id, cluster, n_tokens, repeat, start), {num_buckets}L) AS lot",
            *("doc_id", "source", "cluster", "start"),
            f"least(n_tokens - start, {capacity}L) AS length",
        )
    )
    layout_df = chunks_df.drop("lot").selectExpr(
        "*", "0L AS sequence_id", "0L AS offset"
    )
    ship_library()
    return chunks_df.groupBy("lot").applyInArrow(
        lambda bucket: _pack_bucket(bucket, capacity), layout_df.schema.toNullable()
    )


def assemble_sequences(layout_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and its chunks' `doc_ids` and `offsets`.

    `tokens_df` holds the token `ids` for each `doc_id`, which must be unique and non-null here.
    """
    chunk_tokens = F.slice(
        "ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", chunk_tokens.alias("ids")))
    )
    return (
        layout_df.join(tokens_df.select("doc_id", "ids"), "doc_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each chunk, in order, to the best-fit conflict-free bin; return bins and offsets."""
    open_bins: list[tuple[int, int]] = []
    bin_source_masks: list[int] = []
    bin_cluster_masks: list[int] = []
    bin_ids, offsets = [], []
    source_counts: Counter[int] = Counter()
    for length, source_mask, cluster_mask in zip(
        lengths, _build_conflict_masks(sources), _build_conflict_masks(clusters)
    ):
        # Skip the search if every bin already contains this source.
        search_start = (
            len(open_bins)
            if source_mask and source_counts[source_mask] == len(bin_source_masks)
            else 0
        )
        for index in range(
            bisect_left(open_bins, (length, 0), search_start), len(open_bins)
        ):
            remaining, bin_id = open_bins[index]
            if not (
                bin_source_masks[bin_id] & source_mask
                or bin_cluster_masks[bin_id] & cluster_mask
            ):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = len(bin_source_masks)
            bin_source_masks.append(0)
            bin_cluster_masks.append(0)
        bin_source_masks[bin_id] |= source_mask
        bin_cluster_masks[bin_id] |= cluster_mask
        source_counts[source_mask] += 1
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets


def _build_conflict_masks(values: Sequence) -> list[int]:
    """Assign a bit to each repeated non-null value. Other values cannot conflict and get mask 0."""
    repeated_values = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    masks = {value: 1 << index for index, value in enumerate(repeated_values)}
    return [masks.get(value, 0) for value in values]


def _pack_bucket(bucket: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "source", "cluster")
    ]
    bucket = bucket.sort_by([("length", "descending"), *tiebreakers])
    # Each chunk from the most frequent source needs its own bin. Pack these first so that other
    # chunks can fill their bins; if they came last, the existing bins would already be full.
    sources = bucket["source"].to_pylist()
    if most_common := Counter(
        source for source in sources if source is not None
    ).most_common(1):
        bucket = bucket.take(
            np.argsort(
                [source != most_common[0][0] for source in sources], kind="stable"
            )
        )
    columns = (bucket[name].to_pylist() for name in ("length", "source", "cluster"))
    bin_ids, offsets = pack_best_fit(*columns, capacity)
    sequence_ids = bucket["lot"].to_numpy() * _BUCKET_ID_STRIDE + bin_ids
    packed = bucket.drop_columns("lot").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))
