"""Tokenize a batch of texts into words and word n-grams, as flat NumPy arrays of 64-bit hashes."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import lengths_to_offsets, expand_ranges, sum_segments

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte table that maps ASCII `separators` to spaces and, if `fold_case`, A-Z to a-z."""
    separator_set = set(separators)
    table = bytes(SPACE if byte in separator_set else byte for byte in range(256))
    return table.lower() if fold_case else table


class Words:
    """Tokenized texts, with words indexed across the batch. Text `t` starts at `offsets[t]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.source = b"\n".join([*encoded, b""])
        self.byte_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        # Pad so that a 16-byte read from any position stays in bounds.
        self.data = np.frombuffer(
            self.source.translate(translation_table) + b" " * 16, np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= _HASH_INCREMENT
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                self.room[:-offset] > offset
            )
        return mix64(ngram_hashes)

    def heads(self) -> np.ndarray:
        """Return each word's 16-byte prefix as two uint64s, padded with 0xFF (invalid in UTF-8)."""
        windows = _sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        halves = [
            windows[self.starts + offset]
            | ~_LOW_BYTE_MASKS[(lengths - offset).clip(0, 8)]
            for offset in (0, 8)
        ]
        return np.column_stack(halves)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at `positions` as an Arrow string array."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return gaps_and_words.take(2 * positions + 1).cast(pa.string())


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of any length. `data` must extend eight bytes past the last range."""
    windows = _sliding_uint64_view(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _HASH_INCREMENT
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    offsets = 8 * expand_ranges(1, extra_chunk_counts)
    range_indices = np.repeat(long_indices, extra_chunk_counts)
    chunks = (
        windows[starts[range_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
    )
    chunks += offsets.astype(np.uint64) * _HASH_INCREMENT
    hashes[long_indices] += sum_segments(
        mix64(chunks), lengths_to_offsets(extra_chunk_counts), np.uint64
    )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
