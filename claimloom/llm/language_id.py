"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are character n-grams, prefixes, suffixes and a lexicon lookup. Learned transition
weights let neighbouring words resolve an ambiguous word while still allowing a text to switch
language. Each document is assigned the language with the highest expected share of its words.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    SLICE_BYTES,
    as_text,
    make_list_array,
    lengths_to_offsets,
    expand_ranges,
    sum_segments,
    make_struct_array,
    make_text_udf,
    get_unused_column_name,
    with_struct_fields,
)
from claimloom.llm.crf import forward_backward
from claimloom.workspace import materialize

UNDETERMINED = "und"
# The model is fitted on at most this many passages, of at most 240 characters each.
NUM_TRAINING_PASSAGES = 12_000
MAX_LANGUAGES = 256
# Documents are rejected if no language accounts for at least this share of the words.
MIN_SCORE = 0.5

FEATURE_BITS = 17
LEXICON_BITS = 20
EPOCHS = 2
PASSAGES_PER_STEP = 192
# Labels are document-level, so passages are concatenated to create chains that switch language.
PASSAGES_PER_CHAIN = 3
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5

_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,40}"
_PREDICTION_SCHEMA = """lang_pred string, score double,
    segments array<struct<lang: string, start: long, end: long>>"""
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF model. Its size depends only on the number of languages."""

    languages: list[str]
    # Indexed by word hash: 1 + the index of the word's dominant language, or 0 if it has none.
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, max_passages: int = NUM_TRAINING_PASSAGES
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `max_passages` evenly across languages.

    Passages are sampled by hash from all parts of the texts, so the result is independent of row
    order, partitioning and other columns. Rows without a language or text contribute no passages.
    A model fitted on no data predicts every text as undetermined.
    """
    sample = _sample_passages(labelled_df, max_passages)
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample], np.int64)
    texts = pa.array([passage for _, passage in sample], pa.string())
    model = LanguageModel(
        languages,
        _build_lexicon(texts, labels),
        np.zeros((2**FEATURE_BITS, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    # AdaGrad on the conditional log-likelihood.
    parameters = [
        (model.weights, LEARNING_RATE),
        (model.transitions, TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.ones_like(values) for values, _ in parameters]
    for start in [*range(0, len(texts), PASSAGES_PER_STEP)] * EPOCHS:
        batch = slice(start, start + PASSAGES_PER_STEP)
        gradients = _compute_gradients(model, texts[batch], labels[batch])
        for (values, learning_rate), accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            values += learning_rate * gradient / np.sqrt(accumulator)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` columns, computed only from `text`.

    `score` is the mean posterior of `lang_pred` over the words; ties are broken by language name.
    `segments` are runs of words in the same language, as `[start, end)` code point offsets.
    A text that is null or has no letters is labelled `und`, with score 0 and no segments.
    """
    return with_struct_fields(documents, _prediction_column(documents, model))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all learned) with at least `min_score`."""
    prediction_col = get_unused_column_name(documents, "language")
    is_target_language = F.col(prediction_col).lang_pred.isin(
        model.languages if languages is None else languages
    )
    is_accepted = is_target_language & (F.col(prediction_col).score >= min_score)
    return (
        documents.withColumn(prediction_col, _prediction_column(documents, model))
        .filter(is_accepted)
        .drop(prediction_col)
    )


class _Features:
    """Hashed word features for a batch of texts. A word is a run of letters and combining marks."""

    def __init__(self, texts: pa.Array):
        joined = " ".join(["", *texts.to_pylist(), ""])
        codes = _build_letter_table()[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.lengths = self.ends - self.starts
        self.letter_offsets = lengths_to_offsets(self.lengths)

        # Character n-grams around each letter, zero-padded at word boundaries.
        letter_indices = np.flatnonzero(codes)
        unigrams = _update_hashes(np.uint32(1), codes[letter_indices])
        bigrams = _update_hashes(unigrams, codes[letter_indices + 1])
        trigrams = _update_hashes(bigrams, codes[letter_indices - 1])
        self.of_letters = [
            _hash_to_bucket(ngrams, FEATURE_BITS)
            for ngrams in (unigrams, bigrams, trigrams)
        ]
        self.whole = sum_segments(trigrams, self.letter_offsets, np.uint32)

        self._affixes = []
        for seed, origin, direction in ((2, self.starts, 1), (3, self.ends - 1, -1)):
            affix = _update_hashes(np.uint32(seed), codes[origin])
            for offset in range(1, 4):
                affix = _update_hashes(
                    affix, codes[origin + direction * np.minimum(offset, self.lengths)]
                )
                self._affixes.append(affix)

    def of_words(self, lexicon: np.ndarray) -> list[np.ndarray]:
        lexicon_feature = _update_hashes(
            np.uint32(4),
            lexicon[_hash_to_bucket(self.whole, LEXICON_BITS)].astype(np.uint32),
        )
        return [
            _hash_to_bucket(feature, FEATURE_BITS)
            for feature in (*self._affixes, lexicon_feature)
        ]

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return the log-potential of each language for each word."""
        letter_scores = sum(
            model.weights.take(buckets, axis=0) for buckets in self.of_letters
        )
        word_scores = sum(
            model.weights.take(buckets, axis=0)
            for buckets in self.of_words(model.lexicon)
        )
        return word_scores + sum_segments(
            letter_scores, self.letter_offsets, np.float32
        )


def _update_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    mixed = ((hashes << 21 | hashes >> 11) + codes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 15)


def _hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (32 - bits)).astype(np.intp)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, and the rest to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(codes, np.uint32)


def _sample_passages(
    labelled_df: DataFrame, max_passages: int
) -> list[tuple[str, str]]:
    texts_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    doc_counts = texts_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return []
    quota = max(max_passages // len(doc_counts), 1)

    def sample_by_language(df: DataFrame, hash_col: str, counts: list) -> DataFrame:
        """Sample approximately `quota` rows per language by hashing `hash_col`."""
        count = F.create_map(*(F.lit(value) for pair in counts for value in pair))[
            F.col("lang")
        ]
        return df.filter(F.pmod(F.xxhash64(hash_col), count) < quota)

    passage = F.explode(
        F.regexp_extract_all(as_text("text"), F.lit(_PASSAGE_PATTERN), 0)
    ).alias("passage")
    passages_df = sample_by_language(texts_df, "text", doc_counts).select(
        "lang", passage
    )
    candidates_df = materialize(
        passages_df.filter(F.col("passage").rlike(r"\p{L}")).distinct()
    )
    if not (passage_counts := candidates_df.groupBy("lang").count().collect()):
        return []
    sampled_df = sample_by_language(candidates_df, "passage", passage_counts)
    return sampled_df.orderBy(F.xxhash64("lang", "passage")).take(max_passages)


def _build_lexicon(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Map each word to the language, if any, with at least 3 and at least 90% of its occurrences."""
    occurrences = [np.empty((2, 0), np.int64)]
    for start in range(0, len(texts), PASSAGES_PER_STEP):
        batch = slice(start, start + PASSAGES_PER_STEP)
        features = _Features(texts[batch])
        occurrences.append(
            [
                _hash_to_bucket(features.whole, LEXICON_BITS),
                np.repeat(labels[batch], features.counts),
            ]
        )
    buckets, languages = np.concatenate(occurrences, axis=1)
    pairs, counts = np.unique(buckets * MAX_LANGUAGES + languages, return_counts=True)
    pair_buckets, pair_languages = np.divmod(pairs, MAX_LANGUAGES)
    is_dominant = (counts >= 3) & (counts >= 0.9 * np.bincount(buckets)[pair_buckets])
    lexicon = np.zeros(2**LEXICON_BITS, np.uint16)
    lexicon[pair_buckets[is_dominant]] = pair_languages[is_dominant] + 1
    return lexicon


def _compute_gradients(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weight and transition gradients: observed minus expected counts."""
    features = _Features(passages)
    word_labels = np.repeat(labels, features.counts)
    chain_offsets = np.append(
        features.offsets[:-1:PASSAGES_PER_CHAIN], len(word_labels)
    )
    lengths = np.diff(chain_offsets)
    posteriors, expected = forward_backward(
        features.scores(model), lengths, model.transitions
    )

    residuals = np.eye(len(model.languages))[word_labels] - posteriors
    word_buckets = features.of_words(model.lexicon)
    letter_buckets = features.of_letters
    buckets = np.concatenate(word_buckets + letter_buckets)
    word_indices = np.arange(len(word_labels))
    feature_to_word = [word_indices] * len(word_buckets) + [
        np.repeat(word_indices, features.lengths)
    ] * len(letter_buckets)
    feature_residuals = residuals.T[:, np.concatenate(feature_to_word)]
    weight_gradient = np.column_stack(
        [np.bincount(buckets, row, 2**FEATURE_BITS) for row in feature_residuals]
    )

    observed = np.zeros_like(expected)
    successor_indices = np.flatnonzero(expand_ranges(0, lengths))
    np.add.at(
        observed,
        (word_labels[successor_indices - 1], word_labels[successor_indices]),
        1,
    )
    return weight_gradient.astype(np.float32), observed - expected


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Working memory scales with the number of letters in a slice times the number of languages.
    slice_bytes = 16 * SLICE_BYTES // max(len(model.languages), 8)
    predict_udf = make_text_udf(
        lambda texts: _predict(broadcast_model.value, texts),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )
    return predict_udf("text")


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    label_names = pa.array([*model.languages, UNDETERMINED])
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    features = _Features(pc.if_else(is_classifiable, texts, ""))
    if model.languages:
        posteriors, _ = forward_backward(
            features.scores(model), features.counts, model.transitions
        )
    else:
        posteriors = np.empty((0, 1))
    mean_posteriors = (
        sum_segments(posteriors, features.offsets, np.float64)
        / np.maximum(features.counts, 1)[:, None]
    )

    labels = posteriors.argmax(axis=1)
    text_indices = np.repeat(np.arange(len(texts)), features.counts)
    boundaries = np.flatnonzero(
        np.diff(text_indices * len(label_names) + labels, prepend=-1, append=-1)
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    text_starts = features.text_starts[text_indices[first_words]]
    segments = make_struct_array(
        lang=label_names.take(labels[first_words]),
        start=features.starts[first_words] - text_starts,
        end=features.ends[last_words] - text_starts,
    )
    return make_struct_array(
        lang_pred=label_names.take(
            np.where(
                features.counts > 0,
                mean_posteriors.argmax(axis=1),
                len(label_names) - 1,
            )
        ),
        score=mean_posteriors.max(axis=1).clip(0, 1),
        segments=make_list_array(
            segments, np.bincount(text_indices[first_words], minlength=len(texts))
        ),
    )
