"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.count_tree import CountTree, find_spanning_edges
from claimloom.llm.similarity_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from claimloom.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
    generate_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {""}


def brute_force_similarity_join(ids, texts, shingle_size, threshold_pct):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]
    min_ids, cluster_sizes = {}, Counter(labels)
    for doc_id, label in zip(ids, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (doc_id, len(shingles), min_ids.get(label), cluster_sizes[label] - 1)
        for doc_id, shingles, label in zip(ids, shingle_sets, labels)
    ]


def assert_matches_brute_force(spark, texts, shingle_size, threshold_pct, ids=None):
    ids = ids or list(range(len(texts)))
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "digest", "row_hash", "component_id"
    )
    actual = cluster_near_duplicates(
        documents_df, shingle_size, threshold_pct
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_similarity_join(ids, texts, shingle_size, threshold_pct)
    )
    return actual


def generate_near_duplicates(count, length, max_edits, seed):
    """Yield variants of one text with random word substitutions and truncation."""
    rng = random.Random(seed)
    for _ in range(count):
        words = generate_words(length, seed)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(length)] = f"edit{rng.randrange(3)}"
        yield " ".join(words[: length - rng.randint(0, max_edits)])


def test_count_tree_prunes_unrelated_sets_without_false_negatives():
    rng = np.random.default_rng(0)
    bases = rng.integers(-(2**62), 2**62, (60, 80))
    token_arrays = [
        np.sort(rng.choice(base, rng.integers(60, 81), False))
        for base in bases.repeat(8, 0)
    ]
    tree = CountTree(token_arrays)
    eligible_mask = np.ones(len(token_arrays), bool)
    assert len(tree.levels) == 3
    token_sets = [set(tokens.tolist()) for tokens in token_arrays]
    for i, probe in enumerate(token_sets):
        similar = {
            j
            for j, other in enumerate(token_sets)
            if len(probe & other) >= 0.8 * len(probe | other)
        }
        same_base = set(range(i // 8 * 8, i // 8 * 8 + 8))
        assert similar <= set(tree.candidates(i, 80, eligible_mask)) <= same_base


def test_clique_yields_spanning_tree_instead_of_all_pairs():
    token_arrays = [np.append(np.arange(100), 1000 + i) for i in range(200)]
    edges = list(
        find_spanning_edges(token_arrays, np.arange(200), np.zeros(200, bool), 85)
    )
    assert len(edges) == 199


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (1, 60)])
def test_clusters_near_threshold_match_brute_force(spark, size, percent):
    texts = [
        text
        for seed, length in enumerate([5, 8, 13, 24, 40, 70, 120, 300] * 4)
        for text in generate_near_duplicates(8, length, 1 + length // 40, seed)
    ]
    actual = assert_matches_brute_force(spark, texts, size, percent)
    assert 32 <= len({row.component_id for row in actual}) < len(set(texts))


@pytest.mark.usefixtures("large_corpus")
def test_cluster_spanning_multiple_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("claimloom.llm.similarity_join.PIECE_WEIGHT", 20_000)
    boilerplate = " ".join(generate_words(40, seed=50))
    texts = [
        *generate_near_duplicates(260, 90, 6, seed=1),
        *["the same text over and over"] * 60,
    ]
    texts += [
        f"{boilerplate} {' '.join(generate_words(seed % 12, seed))}"
        for seed in range(100, 160)
    ]
    assert_matches_brute_force(spark, texts, 4, 85)


def test_edge_cases_and_exact_threshold_match_brute_force(spark):
    long_words = generate_words(30_000, seed=1)
    boundary_words = generate_words(23, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        " ".join(long_words),
        " ".join(long_words[900:]),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
    ]
    texts += ["one", "alone here", "one two"]
    assert_matches_brute_force(
        spark, texts, 4, 85, [*range(len(texts) - 3), None, None, 3]
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    base_words = generate_words(200)
    texts = [
        " ".join(base_words),
        " ".join(base_words[3:]),
        "twice",
        "twice",
        "other",
        None,
        None,
        "other",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, [9, 4, 5, 5, 5, 6, 7, None]),
        "document",
        "stays",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(4, texts[1]), (5, "twice"), (5, "other"), (6, None), (7, None)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.usefixtures("large_corpus")
def test_each_similar_pair_is_listed_once_and_counted(spark, monkeypatch):
    monkeypatch.setattr("claimloom.llm.similarity_join.PIECE_WEIGHT", 20_000)
    texts = [
        *generate_near_duplicates(120, 90, 3, seed=1),
        *generate_near_duplicates(9, 200, 2, seed=2),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = [*[None] * 6, *[7] * 6, *range(12, len(texts))]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "digest", "own", "n_partners"
    )
    actual = find_similar_pairs(documents_df, 4, 85)

    def is_similar(left, right):
        return bool(left) and 100 * len(left & right) >= 85 * len(left | right)

    def sort_nulls_last(doc_ids):
        return sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))

    shingle_sets = [frozenset(get_shingles(text, 4)) for text in texts]
    canonical_ids = {
        shingles: sort_nulls_last(
            doc_id for doc_id, other in zip(ids, shingle_sets) if other == shingles
        )[0]
        for shingles in shingle_sets
    }
    expected_pairs = [
        (
            *sort_nulls_last([canonical_ids[left], canonical_ids[right]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if is_similar(left, right)
    ]
    expected_members = [
        (
            (
                doc_id,
                canonical_ids[shingles],
                sum(is_similar(shingles, other) for other in shingle_sets) - 1,
            )
            if shingles
            else (doc_id, doc_id, 0)
        )
        for doc_id, shingles in zip(ids, shingle_sets)
    ]
    assert len(expected_pairs) > len(canonical_ids)
    assert sort_rows(actual.pairs.collect()) == sort_rows(expected_pairs)
    assert sort_rows(actual.members.collect()) == sort_rows(expected_members)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert [
        df.collect() for df in find_similar_pairs(make_documents_df(spark, []))
    ] == [[], []]


def test_sample_documents_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *load_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.similar_documents(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_similarity_join(ids, texts, 4, 85)
    )
