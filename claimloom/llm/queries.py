"""Queries that apply the text operators to the tables in a data directory."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.decontamination import find_contamination
from claimloom.llm.language_id import fit_language_model, identify_languages
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality import assess_quality
from claimloom.llm.similarity_join import cluster_near_duplicates
from claimloom.llm.style_tree import extract_main_text
from claimloom.llm.token_store import write_store
from claimloom.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from claimloom.shipping import Batches, map_batches
from claimloom.sources.tables import load_table
from claimloom.workspace import scratch_folder

EOS_TOKEN_ID = 2
NUM_FOLDS = 5
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    documents = load_table(spark, data_dir, "documents")
    store = write_store(documents, scratch_folder(spark, "tokens"), EOS_TOKEN_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.read(), _compute_checksums, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    tables = (load_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out about a fifth of them from training."""
    documents = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "lang_pred",
        "score",
        F.size("segments").cast("long").alias("n_segments"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals and whether it passes the quality filter."""
    return assess_quality(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "quality_probability"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% similarity threshold."""
    documents = load_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=4, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(load_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified_df = classify_urls(
        load_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    terms = F.concat_ws(",", "strict_terms", "soft_terms").alias("terms")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _compute_checksums(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = (
            batch["ids"].values.to_numpy().view("<u4"),
            batch["ids"].offsets.to_pylist(),
        )
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        batch_with_counts = batch.append_column(
            "n_tokens", batch["ids"].value_lengths().cast(pa.int64())
        )
        yield batch_with_counts.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
