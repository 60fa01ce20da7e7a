"""Tests for text signals against a Python reference and the label model against known accuracies."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.quality import (
    LABELING_RULES,
    assess_quality,
    estimate_accuracies,
    filter_by_quality,
)
from claimloom.llm.text_signals import compute_text_signals
from claimloom.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_PATTERN = re.compile(r"[A-Za-z\x80-\U0010ffff]")
TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a ",
    "B.",
    "\n",
    "é",
    "#",
    "7",
    "\r",
    "a a a a a a a a\n",
]


def brute_force_quality_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_letters": len(LETTER_PATTERN.findall(text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_lines": len(lines),
        "n_closed_lines": sum(
            WORD_PATTERN.findall(line)[-1][-1] in ".!?\"')" for line in lines
        ),
        "n_letter_words": sum(bool(LETTER_PATTERN.search(word)) for word in words),
        "n_short_words": sum(
            len(LETTER_PATTERN.findall(word)) == len(word) <= 3 for word in words
        ),
        "n_stutters": sum(
            word == prev_word for word, prev_word in zip(words[1:], words)
        ),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(deadline=None, max_examples=4)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=40
    )
)
def test_text_signals_match_brute_force(spark, texts):
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        generate_prose(10_000) + "\n" + generate_prose(200),
    ]
    for text, signals in (
        make_documents_df(spark, texts)
        .select("text", compute_text_signals("text"))
        .collect()
    ):
        assert signals.asDict() == brute_force_quality_metrics(text)


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random(200_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], 1, 2) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = estimate_accuracies(
        LABELING_RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.01)


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean = [generate_prose(150, seed) for seed in range(200)]
    unpunctuated = [
        generate_prose(150, seed).replace(".", "") for seed in range(200, 210)
    ]
    # Deliberately corrupted texts: keyword lists, and symbols after every word.
    corrupted = [
        " | ".join(re.findall(r"\w{4,}", generate_prose(150, seed)))
        for seed in range(10)
    ]
    corrupted += [generate_prose(150, seed).replace(" ", "$$$ ") for seed in range(10)]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean + unpunctuated + corrupted), "signals", "kept"
    )
    assert sort_rows(filter_by_quality(docs).collect()) == sort_rows(
        docs.filter("doc_id < 210").collect()
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(
        spark, [generate_prose(30 + seed, seed) for seed in range(200)]
    )
    assert assess_quality(docs).filter("NOT kept").collect() == []


def test_base_rules_at_threshold_boundaries(spark):
    def make_numbered_text(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    phrase = "a b c d e f g h i j k l m n o "
    texts = [
        make_numbered_text(19),
        make_numbered_text(20),
        phrase * 2 + make_numbered_text(70),
        phrase * 2 + make_numbered_text(69),
    ]
    actual = assess_quality(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.base_failed for row in actual] == [True, False, False, True]


def test_rejects_edge_case_rows_and_scores_each_duplicate(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100), generate_prose(100)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "n_words", "signals"
    )
    actual = assess_quality(docs).collect()
    assert sorted(row.kept for row in actual) == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert all(0 <= row.quality_probability <= 1 for row in actual)


def test_handles_empty_input(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
    assert filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_predictions_agree_with_sample_labels(spark, large_dir):
    scored_df = queries.document_quality(spark, large_dir).filter("NOT base_failed")
    labelled_df = scored_df.join(load_table(spark, large_dir, "labels"), "doc_id")
    keep_rates_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rate_by_label = dict(keep_rates_df.collect())
    assert keep_rate_by_label[1] >= 0.995 and keep_rate_by_label[0] <= 0.1
