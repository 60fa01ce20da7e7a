"""End-to-end tests for the corpus pipeline, using synthetic documents that target each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from claimloom.workspace import materialize
from tests.llm.corpus import generate_prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_prose(30, seed=500)


def write_tables(spark, data_dir, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs = with_conflicting_columns(docs, "language", "signals", "document")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.usefixtures("large_corpus")
def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: generate_prose(200, seed=n) for n in range(60)} | {
        60: generate_prose(30_000, seed=60),
        100: None,
        101: "12345 " * 50,
        102: "",
        200: "Too short.",
        201: generate_prose(200, seed=201).replace(" ", "### "),
        300: generate_prose(200, seed=3),
        301: generate_prose(200, seed=4) + " And a little more.",
        400: f"{generate_prose(200, seed=400)} {QUESTION}",
    }
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 7}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, generate_prose(200, seed=700), None, None, None)]
    docs = write_tables(spark, tmp_path, rows)

    remaining_ids = [row[0] for row in rows]
    dropped_ids_by_stage = [(100, 101, 102), (200, 201), (300, 301, 5), (400,)]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert Counter(row.doc_id for row in result.collect()) == Counter(remaining_ids)
        docs = result
    layout_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.doc_id for row in layout_df.collect()} == set(remaining_ids)


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in layout_df.columns and layout_df.collect() == []
