"""Pipeline that turns raw documents into a packed layout of training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve the
document schema, and each result is written to the shared checkpoint directory before the next
stage reads it, so losing an executor never requires recomputing more than part of one stage.

The first stage drops null and empty texts, and the third deduplicates rows. Texts are never
truncated. Rows are not dropped for having a null id, language or source, extra columns pass
through unchanged regardless of their names, and an empty input produces an empty layout.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.batches import limit_arrow_batch_size
from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.language_id import fit_language_model, filter_by_language
from claimloom.llm.packing import pack_documents
from claimloom.llm.quality import filter_by_quality
from claimloom.llm.similarity_join import drop_near_duplicates
from claimloom.session import build_session
from claimloom.sources.tables import load_table
from claimloom.workspace import materialize, staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not mostly in one language known to the model."""
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rated low quality by labeling rules."""
    limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    return _run_all_stages(load_table(spark, sf_dir, "documents"), sf_dir)


@staged
def _run_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the layout, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
