"""Tests for CRF inference against brute force, and for language identification on unseen text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.crf import forward_backward
from claimloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from claimloom.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

# Synthetic languages. All three share the word "ok".
SYLLABLES = {"aa": "ka ta ma ra na", "bb": "schü brö ung keit", "cc": "жи ло ву ще"}


def generate_language_text(lang, num_words, seed):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(
        f"{word} ok" if i % 7 == 3 else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, 80, seed), lang)
        for lang in SYLLABLES
        for seed in range(150)
    ]
    rows += [(None, "aa"), ("", "bb"), ("unlabelled words", None), ("12345", "dd")]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    expected_marginals = np.zeros_like(scores)
    expected_counts = np.zeros_like(transitions)
    for end, length in zip(np.cumsum(lengths), lengths):
        positions = list(range(end - length, end))
        paths = list(product(range(3), repeat=length))
        log_scores = [
            scores[positions, list(path)].sum()
            + sum(transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            expected_marginals[positions, list(path)] += probability
            for transition in pairwise(path):
                expected_counts[transition] += probability
    marginals, transition_counts = forward_backward(scores, lengths, transitions)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_counts
    )


def test_detects_language_switch_at_word_boundary(spark, model):
    first = generate_language_text("aa", 30, seed=900)
    second = generate_language_text("cc", 9, seed=901)
    row = identify_languages(
        make_documents_df(spark, [f"🙂 {first}. {second}!"]), model
    ).first()
    boundary = 2 + len(first)
    assert row.segments == [
        ("aa", 2, boundary),
        ("cc", boundary + 2, boundary + 2 + len(second)),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(34 / 44, abs=0.02))


def test_transitions_assign_shared_word_to_surrounding_language(spark, model):
    texts = ["kata ok mara", "schüung ok brökeit", "жило ok вуще"]
    rows = (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [[segment.lang for segment in row.segments] for row in rows] == [
        ["aa"],
        ["bb"],
        ["cc"],
    ]


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301\u0301",
        *[generate_language_text("bb", 30_000, seed=902)] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "SCORE", "lang_pred"
    )
    predictions_df = identify_languages(docs, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "fields",
        "a.b c",
        "lang_pred",
        "score",
        "segments",
    ]
    predictions = predictions_df.collect()
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])
    assert [row.lang_pred for row in predictions[-2:]] == ["bb", "bb"]


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(
        with_conflicting_columns(labelled.repartition(3), "passage", "count")
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_keeps_only_texts_mostly_in_one_allowed_language(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, 20, seed=903) for lang in SYLLABLES
    )
    texts = [
        generate_language_text("aa", 20, seed=904),
        generate_language_text("bb", 20, seed=905),
        mixed_text,
        "404",
        None,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "language")
    assert (
        filter_by_language(docs, model).collect() == docs.filter("doc_id < 2").collect()
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [1]


def test_handles_empty_inputs(spark, labelled, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(labelled.limit(0))
    assert (
        identify_languages(make_documents_df(spark, ["kata"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = load_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
