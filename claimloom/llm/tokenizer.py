"""Encode whole texts as token ids, using any tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from claimloom.llm.batches import make_list_array, sum_segments, make_text_udf
from claimloom.llm.words import WHITE_SPACE, Words, mix64, make_translation_table
from claimloom.sources import files
from claimloom.sources.filesystem import Location

DEFAULT_FILE = "word_bpe_49k.json"
# Cache limits per Python worker (about 70 MB): words of up to 16 bytes, and token ids per word.
MAX_CACHED_WORDS = 2**21
MAX_CACHED_IDS = 8

_WORD_TRANSLATION = make_translation_table(WHITE_SPACE, fold_case=False)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PROBE_TEXTS = (
    "The cat's THIRD life, unknowingly. Don't\tstop...\n\n  x1 2024, (ok).\r\n",
    " Émile  naïve e\u0301 \u0301a ΟΔΟΣ 東京\u00a0タワー 🙂, .,a\x0b\x0cb",
)


def read_definition(file: Location | None = None) -> str:
    """Read a tokenizer file, by default `DEFAULT_FILE` in the folder `$TOKENIZER_DIR`."""
    with files.open_file(
        file or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
    ) as stream:
        return stream.read().decode()


def token_count(text: Column | str, definition: str) -> Column:
    """Return the number of tokens in a text, without adding special tokens."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(definition).count(texts), pa.int64())

    return make_text_udf(count_tokens, "long")(text)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that drops whitespace encodes each word independently. Each distinct word is then
    encoded once and cached, which is about ten times faster. Other tokenizers are detected with
    probe texts and fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        slot_fields = [
            ("ids", np.min_scalar_type(self.largest_id), MAX_CACHED_IDS),
            ("head", np.uint64, 2),
        ]
        self._memo = np.zeros(MAX_CACHED_WORDS, [*slot_fields, ("count", np.uint8)])
        self._endings = {suffix: self._whole(suffix) for suffix in ("", ".", ",")}
        self._folds_case = self._whole("Cat") == self._whole("cat")
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *_PROBE_TEXTS,
            *(f"a{token}, {token} {token.upper()}" for token in added_tokens),
        ]
        wordwise_ids = self._wordwise(pa.array(probes)).to_pylist()
        self.by_word = wordwise_ids == [self._whole(probe) for probe in probes]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.by_word:
            return self._wordwise(texts)
        ids = [np.array(self._whole(text), np.int32) for text in texts.to_pylist()]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self.by_word:
            return np.diff(self.encode(texts).offsets)
        words = Words(texts, _WORD_TRANSLATION)
        return sum_segments(self._look_up(words)[0], words.offsets)

    def _wordwise(self, texts: pa.Array) -> pa.ListArray:
        words = Words(texts, _WORD_TRANSLATION)
        counts, is_hit, cached_ids, miss_ids = self._look_up(words)
        ids = np.empty(counts.sum(), np.int32)
        is_cached_token = np.repeat(is_hit, counts)
        ids[is_cached_token] = cached_ids[
            np.arange(MAX_CACHED_IDS) < (counts * is_hit)[:, None]
        ]
        ids[~is_cached_token] = miss_ids
        return make_list_array(ids, sum_segments(counts, words.offsets))

    def _look_up(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's token count, cache hit flag and slot ids, plus the ids of the misses."""
        prefixes = words.heads()
        fits_key = words.ends - words.starts <= 16
        slots = (
            mix64(mix64(prefixes[:, 0]) + prefixes[:, 1]) % MAX_CACHED_WORDS
        ).astype(np.intp)
        cached_entries = self._memo.take(slots)
        key_diff = cached_entries["head"] ^ prefixes
        is_hit = (
            fits_key
            & (cached_entries["count"] > 0)
            & (key_diff[:, 0] | key_diff[:, 1] == 0)
        )

        miss_indices = np.flatnonzero(~is_hit)
        missed_words = words.spelled(miss_indices).dictionary_encode()
        distinct_encodings = pa.array(
            map(self._word, missed_words.dictionary.to_pylist()), _TOKEN_IDS_TYPE
        )
        miss_encodings = distinct_encodings.take(missed_words.indices)
        counts = cached_entries["count"].astype(np.int64)
        miss_ids = miss_encodings.flatten().to_numpy()
        counts[miss_indices] = miss_lengths = miss_encodings.value_lengths().to_numpy()

        # A new word evicts its slot's previous entry. Whole slots are written at once.
        is_cacheable = fits_key[miss_indices] & (miss_lengths <= MAX_CACHED_IDS)
        insert_indices = miss_indices[is_cacheable]
        new_entries = np.zeros(len(insert_indices), self._memo.dtype)
        new_entries["head"], new_entries["count"] = (
            prefixes[insert_indices],
            counts[insert_indices],
        )
        new_entries["ids"][np.arange(MAX_CACHED_IDS) < counts[insert_indices, None]] = (
            miss_ids[is_cacheable.repeat(miss_lengths)]
        )
        self._memo.put(slots[insert_indices], new_entries)
        return counts, is_hit, cached_entries["ids"], miss_ids

    def _word(self, word: str) -> list[int]:
        stem, suffix = (
            (word[:-1], word[-1]) if word.endswith((".", ",")) else (word, "")
        )
        if not (stem.isascii() and stem.isalpha()):
            return self._whole(word)
        # ASCII letters can skip normalization and pre-tokenization, which cost more than the merges.
        tokens = self.tokenizer.model.tokenize(
            stem.lower() if self._folds_case else stem
        )
        return [token.id for token in tokens] + self._endings[suffix]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
