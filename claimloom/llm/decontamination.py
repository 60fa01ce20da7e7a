"""Detect benchmark contamination in training documents using winnowing.

The k-gram with the minimum hash in each sliding window is selected as a fingerprint. Two texts
that share `window` consecutive words select the same k-gram from them, so a join on fingerprints
finds every shared span of that length (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms
for document fingerprinting"). Each candidate is then extended in both directions by comparing the
actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    as_text,
    make_list_array,
    expand_ranges,
    make_struct_array,
    make_text_udf,
    get_unused_column_name,
)
from claimloom.llm.bloom import broadcast_filter, bloom_anti_join
from claimloom.llm.words import Words, make_translation_table
from claimloom.operators.joins import Lookup, lookup_join
from claimloom.workspace import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least this percentage of its words match the benchmark.
CONTAMINATION_THRESHOLD_PERCENT = 5

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_RULE = make_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
# `span` is the minimum match length in words. `before` holds the context going backwards from the
# k-gram's first word and `onward` the context going forwards, as far as such a span can extend.
_FINGERPRINT_SCHEMA = """n_words long, prints array<struct<
    hash: long, span: long, position: long, before: array<string>, onward: array<string>>>"""

# Length of the common prefix of two word arrays.
_COMMON_PREFIX_LENGTH_SQL = "array_position(zip_with({0}, item_{0}, (a, b) -> a <=> b) || array(false), false) - 1"
# Sorted positions of a document's matched words. Each match is shorter than two windows.
_MATCHED_WORDS_SQL = """sort_array(array_distinct(flatten(
    transform(collect_set(struct(start, end)), hit -> sequence(hit.start, hit.end - 1)))))"""
# Merge consecutive positions into spans by pairing starts (no predecessor) and ends (no successor).
_MATCHED_SPANS_SQL = """zip_with(
    filter(words, (word, at) -> NOT get(words, at - 1) <=> word - 1),
    filter(words, (word, at) -> NOT get(words, at + 1) <=> word + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1))"""


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute the benchmark overlap for each row of `documents_df` (`doc_id`, `text`).

    A word matches if it is part of `window` consecutive words that also occur in a benchmark item
    (`item_id`, `text`). Shorter items must match in full. ASCII case and punctuation are ignored.
    Returns `doc_id`, `n_words`, `n_hit`, `spans` (matched words as disjoint, zero-based
    `[start, end)` ranges), `item_ids` (sorted) and `contaminated`.

    Documents and items without words never match. Duplicate items count once. An item with a
    null ID can match, but is omitted from `item_ids`.
    """
    scanned_df, matches_df = _find_benchmark_matches(documents_df, benchmark_df, window)
    joined_df = lookup_join(
        scanned_df.select("document", "n_words"), matches_df, ["document"]
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined_df.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
        _is_contaminated(n_hit, F.col("n_words"), threshold_percent).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    _, matches_df = _find_benchmark_matches(documents_df, benchmark_df, window)
    join_key = get_unused_column_name(documents_df, "document")
    contaminated_df = matches_df.filter(
        _is_contaminated(F.col("n_hit"), F.col("length"), threshold_percent)
    )
    lookup = Lookup(
        contaminated_df.select(F.col("document").alias(join_key)), [join_key]
    )
    return bloom_anti_join(
        documents_df.withColumn(join_key, _document_key()), lookup
    ).drop(join_key)


def winnow(words: Words, span: int, gram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the rightmost minimum-hash k-gram per `span`-word window."""
    gram_hashes = words.grams(gram_size)
    min_hashes = gram_hashes.copy()
    min_offsets = np.zeros(len(gram_hashes), np.int16)
    for offset in range(1, span - gram_size + 1):
        np.putmask(
            min_offsets[:-offset], gram_hashes[offset:] <= min_hashes[:-offset], offset
        )
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    window_starts = np.flatnonzero(words.room >= span)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions]


def _find_benchmark_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return one DataFrame of all scanned documents and one of matches aggregated by document."""
    if window < 1:
        raise ValueError("window must be at least 1")
    fingerprint_item = make_text_udf(
        partial(_compute_fingerprints, window, None, None), _FINGERPRINT_SCHEMA
    )
    item_fingerprints_df = (
        benchmark_df.select("item_id", fingerprint_item("text").alias("item"))
        .selectExpr("item_id", "inline(item.prints)")
        .selectExpr(
            "hash", "span", "item_id", "before AS item_before", "onward AS item_onward"
        )
    )
    item_lookup = Lookup(item_fingerprints_df.distinct(), ["hash", "span"])
    spans = [row.span for row in item_lookup.rows.select("span").distinct().collect()]

    # The Bloom filter discards nearly all corpus fingerprints inside the Python worker.
    bloom_filter = broadcast_filter(item_lookup.rows.select("hash"))
    fingerprint_document = make_text_udf(
        partial(_compute_fingerprints, window, spans, bloom_filter), _FINGERPRINT_SCHEMA
    )
    fingerprinted_df = documents_df.select(
        _document_key().alias("document"), fingerprint_document("text").alias("found")
    )
    scanned_df = materialize(fingerprinted_df.select("document", "found.*"))

    candidates_df = scanned_df.selectExpr(
        "document", "n_words AS length", "inline(prints)"
    )
    matches_df = (
        item_lookup.join(candidates_df, "inner")
        .withColumn(
            "start",
            F.expr(f"position - ({_COMMON_PREFIX_LENGTH_SQL.format('before')})"),
        )
        .withColumn(
            "end", F.expr(f"position + ({_COMMON_PREFIX_LENGTH_SQL.format('onward')})")
        )
        .filter("end - start >= span")
        .groupBy("document", "length")
        .agg(
            F.expr(_MATCHED_WORDS_SQL).alias("words"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .selectExpr(
            *("document", "length", "bigint(size(words)) AS n_hit"),
            *(f"{_MATCHED_SPANS_SQL} AS spans", "sort_array(item_ids) AS item_ids"),
        )
    )
    return scanned_df, matches_df


def _document_key() -> Column:
    """Build a join key that distinguishes texts sharing an ID. The struct makes it null-safe."""
    return F.struct("doc_id", F.xxhash64(as_text("text")).alias("text_hash"))


def _is_contaminated(n_hit: Column, n_words: Column, threshold_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * n_words)


def _compute_fingerprints(
    window: int, spans: Sequence[int] | None, known: Broadcast | None, texts: pa.Array
) -> pa.Array:
    """Fingerprint documents for each length in `spans`, pre-filtered by the Bloom filter `known`.

    If `spans` is None, the texts are benchmark items and each uses its own span length.
    """
    words = Words(texts, _WORD_RULE)
    item_spans = np.minimum(words.counts, window)
    chunks = [np.empty((3, 0), np.int64)]
    for span in set(item_spans.tolist()) - {0} if spans is None else spans:
        positions, hashes = winnow(words, span, gram_size=min(span, (window + 1) // 2))
        if spans is None:
            mask = item_spans[words.owners[positions]] == span
        else:
            mask = known.value.may_hold(hashes)
        selected_positions = positions[mask]
        chunks.append(
            np.stack(
                [
                    selected_positions,
                    hashes[mask].view(np.int64),
                    np.full(len(selected_positions), span),
                ]
            )
        )
    table = np.concatenate(chunks, axis=1)
    positions, hashes, span_lengths = table[:, np.argsort(table[0], kind="stable")]

    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    relative_positions = positions - words.offsets[text_indices]
    backward_lengths = np.minimum(
        relative_positions, np.maximum(span_lengths - (window + 1) // 2, 0)
    )
    forward_lengths = np.minimum(words.room[positions], span_lengths)
    fingerprints = make_struct_array(
        hash=hashes,
        span=span_lengths,
        position=relative_positions,
        before=make_list_array(
            words.spelled(-expand_ranges(1 - positions, backward_lengths)),
            backward_lengths,
        ),
        onward=make_list_array(
            words.spelled(expand_ranges(positions, forward_lengths)), forward_lengths
        ),
    )
    fingerprint_counts = np.bincount(text_indices, minlength=len(texts))
    return make_struct_array(
        n_words=words.counts, prints=make_list_array(fingerprints, fingerprint_counts)
    )
