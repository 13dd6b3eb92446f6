"""Predefined queries over a corpus folder containing the ``documents``, ``labels`` and ``benchmark`` tables."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.folders import create_scratch_folder
from barsmith.llm.corpus import select_texts
from barsmith.llm.dedup.chunk_recipes import find_duplicate_groups
from barsmith.llm.dedup.jaccard_join import find_similarity_groups
from barsmith.llm.dedup.line_windows import remove_repeated_windows
from barsmith.llm.dedup.shingles import ShingleSimilarity
from barsmith.llm.filters.decontamination import detect_contamination
from barsmith.llm.filters.labels import in_fold
from barsmith.llm.filters.quality import QualityModel, fit_quality_model
from barsmith.llm.filters.toxicity import fit_toxicity_model
from barsmith.llm.layout.encoder import ID_TYPE, Encoder, vocabulary_path
from barsmith.llm.layout.packing import pack_documents
from barsmith.llm.layout.sharding import shard_documents
from barsmith.llm.layout.token_store import write_token_store
from barsmith.llm.privacy.pseudonyms import pseudonymize
from barsmith.sources.datasets import table_path

SURROGATE_KEY = "spark.barsmith.surrogateSecret"
# This key is public, so its surrogates are open to dictionary attacks. Set the config above for sensitive data.
DEMO_KEY = "public demonstration key"

# (holdout fold, number of folds) for each classifier.
QUALITY_FOLD = (1, 3)
TOXICITY_FOLD = (0, 5)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_duplicate_groups(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. One fifth of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return _score_documents(docs, model.score(), is_holdout)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates keyed by ``spark.barsmith.surrogateSecret``."""
    return pseudonymize(
        read_corpus_table(spark, data_dir),
        spark.conf.get(SURROGATE_KEY, DEMO_KEY).encode(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return find_similarity_groups(
        read_corpus_table(spark, data_dir), ShingleSimilarity(words=4, percent=85)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards balanced by byte size, co-locating identical texts."""
    return shard_documents(read_corpus_table(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of whole lines (at least three lines or over 50 words) that occur earlier in the corpus."""
    return remove_repeated_windows(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 4,096-token sequences, with a checksum of its token IDs."""
    return training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store, and read back each document's position, length and checksum."""

    @F.arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype(ID_TYPE)) for ids in token_ids],
            pa.int64(),
        )

    encoder = Encoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    store = write_token_store(
        read_corpus_table(spark, data_dir),
        create_scratch_folder(spark, "token-store").path(),
        encoder,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 13 consecutive words of a benchmark item, allowing up to two substitutions."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. One third of them are held out from training."""
    return _score_documents(
        read_corpus_table(spark, data_dir),
        quality_model(spark, data_dir).score(),
        in_fold(*QUALITY_FOLD),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*QUALITY_FOLD)
    )
    return fit_quality_model(read_corpus_table(spark, data_dir), train_labels)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning the ``packed_pieces`` columns followed by the token ``ids``."""
    encoder = Encoder(docs.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=1)
    pieces = pack_documents(docs, encoder, capacity=4096)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _score_documents(docs: DataFrame, score: Column, is_holdout: Column) -> DataFrame:
    scores = select_texts(docs).select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
