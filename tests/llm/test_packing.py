"""Tests for sequence packing, checked against a brute-force reference and layout invariants."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack,
    pack_documents,
)
from claimloom.llm.token_store import write_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
LABEL_STRATEGY = st.none() | st.integers(0, 4)


def brute_force_packing(chunks, capacity):
    bins, assignments = [], []
    for length, source, cluster in chunks:
        candidates = [
            (capacity - sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if source not in {chunk[1] for chunk in bin_chunks} - {None}
            and cluster not in {chunk[2] for chunk in bin_chunks} - {None}
        ]
        _, bin_id = min(
            (candidate for candidate in candidates if candidate[0] >= length),
            default=(0, len(bins)),
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((length, source, cluster))
        assignments.append(bin_id)
    return assignments


def validate_and_get_fill_ratio(layout, capacity):
    sequences = defaultdict(list)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert 0 < row.length <= capacity - row.offset
        for column in ("source", "cluster"):
            assert row[column] not in {
                chunk[column] for chunk in sequences[row.sequence_id]
            } - {None}
        sequences[row.sequence_id].append(row)
    return sum(row.length for row in layout) / (capacity * len(sequences))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_matches_brute_force(chunks):
    assert pack_best_fit(*zip(*chunks), 10)[0] == brute_force_packing(chunks, 10)


def test_best_fit_skips_conflicting_bins():
    assert pack_best_fit([8, 7, 6, 2], "abca", [1, 2, 3, 2], 10) == (
        [0, 1, 2, 2],
        [0, 0, 0, 6],
    )


def test_handles_source_skew_and_edge_cases_across_packing_groups(spark, monkeypatch):
    monkeypatch.setattr("claimloom.llm.packing.PIECES_PER_LOT", 500)
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 == 0 else f"s{n % 17}", n // 3, rng.randint(1, 130))
        for n in range(2000)
    ]
    rows += [(None, None, None, 30)] * 5 + [
        (-1, "a", 1, 0),
        (-2, "a", 1, None),
        (-3, "b", 2, 5000),
    ]
    items_df = with_conflicting_columns(
        spark.createDataFrame(rows, ITEMS_SCHEMA), "lot", "count", "offset", "start"
    )
    layout = pack(items_df, 100).collect()

    assert validate_and_get_fill_ratio(layout, 100) > 0.97
    expected_chunks = [
        (doc_id, start, min(100, num_tokens - start))
        for doc_id, _, _, num_tokens in rows
        for start in range(0, num_tokens or 0, 100)
    ]
    assert Counter((row.doc_id, row.start, row.length) for row in layout) == Counter(
        expected_chunks
    )
    assert sort_rows(pack(items_df.repartition(5), 100).collect()) == sort_rows(layout)


def test_assembled_sequences_match_layout(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2000), "copy", "copy"]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "string(doc_id % 5) AS source"
    )
    tokens_df = write_store(docs, tmp_path, end_id=2).read()
    layout_df = pack_documents(
        with_conflicting_columns(docs, "cluster", "n_tokens"), capacity=512
    )
    expected_ids = {row.doc_id: row.ids for row in tokens_df.collect()}
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(layout_df, tokens_df).collect()
    }

    chunks = layout_df.orderBy("start").collect()
    reconstructed_ids = defaultdict(list)
    for row in chunks:
        reconstructed_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed_ids == expected_ids
    assert validate_and_get_fill_ratio(chunks, 512) > 0.5


def test_handles_empty_input(spark):
    assert pack(spark.createDataFrame([], ITEMS_SCHEMA)).collect() == []


def test_fill_ratio_is_high_on_sample_data(spark, sample_dir):
    assert (
        validate_and_get_fill_ratio(
            queries.packed_sequences(spark, sample_dir).collect(), 2048
        )
        > 0.98
    )
