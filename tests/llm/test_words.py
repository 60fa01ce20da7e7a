"""Tests for the array helpers shared by all text operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import batches
from claimloom.llm.bloom import broadcast_filter
from claimloom.llm.text_signals import compute_text_signals
from claimloom.llm.words import WHITE_SPACE, Words, make_translation_table

TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("aAb\x00é🙂 \n"), max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    tokenized = Words(
        pa.array(texts, pa.string()),
        make_translation_table(WHITE_SPACE, fold_case=True),
    )
    expected = [re.findall("[^ \n]+", text.replace("A", "a")) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.spelled(np.arange(len(tokenized.starts))).to_pylist() == sum(
        expected, []
    )
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in expected
        for i in range(len(words))
    ]
    hashes = tokenized.grams(ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slice_by_bytes_covers_all_texts_without_splitting_them():
    texts = pa.array(["a" * 4, "b" * 4, "c" * 50, "", "d"])
    assert list(batches.slice_by_bytes(texts, 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_groups_can_span_batches():
    record_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])
    ]
    actual = [
        group["key"].to_pylist() for group in batches.groups(record_batches, "key")
    ]
    assert actual == [[1, 1], [2, 2, 2], [3]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(4000).selectExpr(
        "xxhash64(id) AS hashed", "id < 1000 AS is_key"
    )
    bloom = broadcast_filter(hashes_df.filter("is_key").select("hashed")).value
    matches = bloom.may_hold(hashes_df.toArrow()["hashed"].to_numpy())
    assert matches[:1000].all() and matches[1000:].sum() < 3


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF2062' AS string) AS text")
    signals = invalid_df.select(compute_text_signals("text")).first()[0]
    assert (signals.n_words, signals.word_chars) == (2, 3)
