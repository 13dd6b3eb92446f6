"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last only filter rows, preserving every input column regardless of its name.
Every stage follows the corpus rules of ``barsmith.llm.corpus``: null text is treated as empty, rows with a null id
are dropped, rows are deduplicated by id, and empty input produces empty output.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` saves each stage's output and skips completed stages on restart.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.folders import create_scratch_folder, scratch_scope
from barsmith.llm.corpus import deduplicate_by_id, exclude_documents
from barsmith.llm.dedup.chunk_recipes import find_duplicate_groups
from barsmith.llm.dedup.jaccard_join import find_similarity_groups
from barsmith.llm.dedup.shingles import ShingleSimilarity
from barsmith.llm.filters.decontamination import benchmark_overlaps
from barsmith.llm.queries import quality_model, read_corpus_table, training_pieces
from barsmith.llm.runs import run_stages
from barsmith.session import session_builder
from barsmith.staging import write_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents scored at least 0.5 by a classifier trained on the labelled documents in ``data_dir``."""
    return deduplicate_by_id(docs).where(quality_model(spark, data_dir).score() >= 0.5)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return exclude_documents(docs, find_duplicate_groups(docs).where(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component of near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles)."""
    groups = find_similarity_groups(docs, ShingleSimilarity(words=5, percent=80))
    return exclude_documents(
        docs, groups.where(F.col("doc_id") != F.col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``data_dir``."""
    return exclude_documents(
        docs, benchmark_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and its position in a 4,096-token sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, data_dir)
    scratch_folder = create_scratch_folder(spark, "corpus-pipeline")
    previous_stage = None
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(
                stage(spark, docs, data_dir), scratch_folder.path(name)
            )
        if previous_stage:
            scratch_folder.discard(previous_stage)
        previous_stage = name
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; finished stages in it are not run again",
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    for result in run_stages(spark, STAGES, args.data_dir, args.output):
        print(
            f"{result.name}: {result.rows:,} rows in {result.path}{' (from an earlier run)' * result.was_stored}"
        )


if __name__ == "__main__":
    main()
