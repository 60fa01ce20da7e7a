"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pytest

from claimloom.llm import queries
from claimloom.llm.crosscheck import BENCHMARK_CONTAMINATION_SQL
from claimloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from claimloom.llm.words import WHITE_SPACE, Words, make_translation_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
    generate_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def brute_force_contamination(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        span = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + span])
            for start in range(len(item_words) - span + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + span]) in ngrams:
                hit_positions.update(range(start, start + span))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_brute_force(spark, texts, items, ids=None):
    ids = ids or list(range(len(texts)))
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "n_hit", "document", "item_id", "hash"
    )
    actual = find_contamination(
        docs, with_conflicting_columns(make_benchmark_df(spark, items), "span", "item")
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in zip(ids, texts)
    ]
    assert sort_rows(actual.drop("spans").collect()) == sort_rows(expected)


def test_winnowing_selects_few_ngrams_but_covers_every_window():
    words = Words(
        pa.array([" ".join(generate_words(5000))]),
        make_translation_table(WHITE_SPACE, fold_case=True),
    )
    positions, _ = winnow(words, span=13, gram_size=7)
    assert len(positions) < 0.3 * 5000
    assert max(positions[1:] - positions[:-1]) <= 7


@pytest.mark.usefixtures("large_corpus")
def test_handles_ties_and_near_matches_with_two_word_vocabulary(spark):
    rng = random.Random(1)

    def generate_text(num_words):
        return " ".join(rng.choices(["a", "B,"], [4, 1], k=num_words))

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([9, 11, 12, 13, 13, 14, 20, 40])
    ]
    assert_matches_brute_force(
        spark, [generate_text(rng.randint(0, 90)) for _ in range(150)], items
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = generate_words(30, seed=1)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, " ".join(passage))] * 2,
        (None, "an item without an id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:12] + ["gap"] + passage[12:24]),
        "; ".join(passage[5:18]).upper(),
        " ".join(generate_words(40_000, seed=2) + passage),
        *["An item without an ID."] * 2,
        "another text under the same id",
        " ".join(passage),
    ]
    assert_matches_brute_force(
        spark, texts, items, [*range(len(texts) - 4), 77, 77, 77, None]
    )


def test_reports_match_spans_and_applies_contamination_threshold(spark):
    passage = generate_words(13, seed=3)
    texts = [
        " ".join(generate_words(num_words, seed=4) + passage)
        for num_words in (247, 248)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "document")
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(passage))])
    actual = find_contamination(docs, benchmark_df).orderBy("doc_id").collect()
    assert [(row.spans, row.contaminated) for row in actual] == [
        ([(247, 260)], True),
        ([(248, 261)], False),
    ]
    assert (
        drop_contaminated(docs, benchmark_df).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_merges_overlapping_and_adjacent_matches(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "a b"), (2, "b c"), (3, "d"), (4, "f")]
    )
    actual = find_contamination(
        make_documents_df(spark, ["a b c d e f"]), benchmark_df
    ).first()
    assert (actual.spans, actual.n_hit) == ([(0, 4), (5, 6)], 5)


def test_handles_long_text_with_many_disjoint_matches(spark):
    num_matches = 100_000
    docs = make_documents_df(spark, [" ".join(f"the w{i}" for i in range(num_matches))])
    actual = find_contamination(docs, make_benchmark_df(spark, [(1, "the")])).first()
    assert actual.n_hit == num_matches
    assert actual.spans == [(2 * i, 2 * i + 1) for i in range(num_matches)]


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, ["some words"], [])


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).fetchall()
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert any(row.contaminated for row in actual)
