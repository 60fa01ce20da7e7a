"""Test the token store against the tokenizers library and an independent file reader."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import queries
from claimloom.llm.token_store import TokenStore, write_store
from claimloom.llm.tokenizer import Encoder, read_definition
from claimloom.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    ".",
    ",",
    " ",
    "\n",
    "é",
    "\u0301",
    "Σ",
    "7",
    "<|endoftext|>",
    "\u00a0",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_definition())


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_tokenizers_library(encoder, encode, texts):
    assert encoder.by_word
    expected = [encode(text) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == [
        len(token_ids) for token_ids in expected
    ]


def test_whitespace_sensitive_tokenizer_encodes_full_text():
    encoder = Encoder(
        read_definition(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    )
    text = "Two  spaces,\nand a line."
    assert not encoder.by_word
    assert encoder.encode(pa.array([text])).to_pylist() == [
        encoder.tokenizer.encode(text).ids
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000),
        "b twin",
        "a twin",
        "a twin",
        "no id",
    ]
    doc_ids = [*range(100, 100 - len(EDGE_CASE_TEXTS), -1), -5, 7, 7, 7, None]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, doc_ids), "start", "shard", "ids"
    )
    stored_rows = (
        write_store(documents_df, tmp_path / "a store", end_id=2)
        .read()
        .orderBy("start")
        .collect()
    )

    sorted_docs = sorted(
        zip(doc_ids, texts), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    token_arrays = [encode(text) + [2] for _, text in sorted_docs]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert [tuple(row) for row in stored_rows] == list(
        zip((doc_id for doc_id, _ in sorted_docs), offsets, token_arrays)
    )


@pytest.mark.parametrize("text", ["'one row'", "concat(repeat('long start ', 20), id)"])
def test_skewed_doc_id_is_distributed_across_shards(spark, tmp_path, encode, text):
    documents_df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "7 AS doc_id", f"{text} AS text"
    )
    store = write_store(documents_df, tmp_path, end_id=2)
    assert (
        max(count for _, count in store.index.groupBy("shard").count().collect()) <= 400
    )

    stored_rows = store.read().orderBy("start").collect()
    token_arrays = [row.ids for row in stored_rows]
    assert sorted(token_arrays) == sorted(
        encode(row.text) + [2] for row in documents_df.collect()
    )
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_arrays[:-1]), initial=0)
    )


def test_frames_support_random_access_and_dictionary_compression(
    spark, tmp_path, encode
):
    texts = [generate_prose(40, seed) for seed in range(600)]
    store = write_store(make_documents_df(spark, texts), tmp_path, end_id=2)
    entry = store.index.filter("doc_id = 321").first()
    shard = (tmp_path / f"shard-{entry.shard:06d}.bin").read_bytes()
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    frame = shard[entry.offset : entry.offset + entry.n_bytes]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == encode(texts[321]) + [2]
    assert len(frame) < 0.9 * len(zstandard.compress(decompressed))

    selected_rows = store.read(store.index.filter("doc_id IN (3, 5, 6)")).collect()
    assert {row.doc_id: row.ids for row in selected_rows} == {
        n: encode(texts[n]) + [2] for n in (3, 5, 6)
    }

    with pytest.raises(FileExistsError):
        write_store(make_documents_df(spark, texts), tmp_path, end_id=2)
    (tmp_path / "dictionary.zdict").write_bytes(b"deliberately another dictionary")
    with pytest.raises(ValueError, match="does not match"):
        TokenStore(spark, tmp_path)


def test_token_ids_wider_than_16_bits_round_trip(spark, tmp_path, encode):
    store = write_store(make_documents_df(spark, ["hello"]), tmp_path, end_id=70_000)
    assert store.read().first().ids == encode("hello") + [70_000]


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert (
        write_store(make_documents_df(spark, []), tmp_path, end_id=2).read().collect()
        == []
    )


def test_sample_documents_round_trip(spark, sample_dir, encode):
    rows = load_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    token_arrays = [np.array(encode(row.text) + [2], "<u4") for row in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row.doc_id, offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_arrays)
    ]
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )
