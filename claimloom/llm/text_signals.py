"""Count-based text quality signals, computed in one pass over each text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from claimloom.llm.batches import (
    expand_ranges,
    sum_segments,
    make_struct_array,
    make_text_udf,
)
from claimloom.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ranges,
    mix64,
    make_translation_table,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"')"

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any run of REPEAT_WINDOW words that occurs twice or more",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends in one of SENTENCE_ENDS",
    "n_letter_words": "words with a letter",
    "n_short_words": "words of one to three letters and nothing else, as function words are",
    "n_stutters": "words that equal the word before",
    "n_top_word": "occurrences of the commonest word",
}

_WORD_RULE = make_translation_table(WHITE_SPACE, fold_case=False)
_CONTINUATION, _SYMBOL, _LOWER, _CAPITAL, _DIGIT, _OTHER = range(6)


def compute_text_signals(text: Column | str) -> Column:
    """Return a struct of the `SIGNALS`, all 0 for a null or empty text.

    Words, lines and word n-grams are compared by 64-bit hashes, and only within one text.
    """
    return make_text_udf(
        _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )(text)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _CONTINUATION if byte < 0xC0 else _LOWER
    class_by_chars = {
        SYMBOLS: _SYMBOL,
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _CAPITAL,
        string.digits: _DIGIT,
    }
    return next(
        (
            byte_class
            for chars, byte_class in class_by_chars.items()
            if chr(byte) in chars
        ),
        _OTHER,
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts, _WORD_RULE)
    byte_classes = np.frombuffer(words.source.translate(_BYTE_CLASSES), np.uint8)

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == byte_class), words.byte_offsets
            )
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.offsets)

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return sum_segments(
            byte_mask, np.append(words.starts, len(byte_classes)), np.int32
        )

    char_counts = (
        words.ends - words.starts - count_per_word(byte_classes == _CONTINUATION)
    )
    letter_counts = count_per_word(
        (byte_classes == _LOWER) | (byte_classes == _CAPITAL)
    )
    # Salt hashes per text so that equal values in different texts do not match.
    salts = np.repeat(
        mix64(np.arange(1, len(texts) + 1, dtype=np.uint64)), words.counts
    )
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (words.room > 1)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(char_counts),
        "n_symbols": count_bytes(_SYMBOL),
        "n_repeat_words": sum_per_text(_flag_repeated_ngrams(words, salts)),
        "n_letters": sum_per_text(letter_counts),
        "n_capitals": count_bytes(_CAPITAL),
        "n_digits": count_bytes(_DIGIT),
        "n_letter_words": sum_per_text(letter_counts > 0),
        "n_short_words": sum_per_text(
            (letter_counts == char_counts) & (char_counts <= 3)
        ),
        "n_stutters": sum_per_text(equals_next_word),
        "n_top_word": _top_word_counts(words),
        **_line_counts(words, salts),
    }
    return make_struct_array(**{name: counts[name] for name in SIGNALS})


def _flag_repeated_ngrams(words: Words, salts: np.ndarray) -> np.ndarray:
    ngram_starts = np.flatnonzero(words.room >= REPEAT_WINDOW)
    ngram_hashes = (words.grams(REPEAT_WINDOW) + salts)[ngram_starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = ngram_starts[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    in_repeated_ngram = np.zeros(len(salts), bool)
    in_repeated_ngram[
        expand_ranges(repeat_starts, np.full(len(repeat_starts), REPEAT_WINDOW))
    ] = True
    return in_repeated_ngram


def _top_word_counts(words: Words) -> np.ndarray:
    # Pack the text index into the high bits so that sorting keeps words grouped by text.
    index_bits = max(len(words.counts).bit_length(), 1)
    keys = np.sort(
        words.owners.astype(np.uint64) << (64 - index_bits) | words.hashes >> index_bits
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_counts, words.owners[run_starts], np.diff(run_starts, append=len(keys))
    )
    return max_counts


def _line_counts(words: Words, salts: np.ndarray) -> dict[str, np.ndarray]:
    raw_bytes = np.frombuffer(words.source + bytes(8), np.uint8)
    line_starts = np.append(0, np.flatnonzero(raw_bytes == ord("\n")) + 1)
    word_offsets = np.searchsorted(words.starts, line_starts)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    last_words = word_offsets[nonblank_lines + 1] - 1
    line_hashes = (
        hash_ranges(
            raw_bytes,
            line_starts[nonblank_lines],
            np.diff(line_starts)[nonblank_lines] - 1,
        )
        + salts[last_words]
    )
    _, first_occurrences = np.unique(line_hashes, return_index=True)
    ends_sentence = np.isin(
        raw_bytes[words.ends[last_words] - 1], list(SENTENCE_ENDS.encode())
    )

    def count_per_text(word_indices: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[word_indices], minlength=len(words.counts))

    return {
        "n_lines": count_per_text(last_words),
        "n_dup_lines": count_per_text(last_words)
        - count_per_text(last_words[first_occurrences]),
        "n_closed_lines": count_per_text(last_words[ends_sentence]),
    }
