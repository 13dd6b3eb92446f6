"""Helpers for selecting labelled training data for classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, fold_count: int) -> Column:
    """Return whether a row is in ``fold``, assigned by the CRC-32 of its ``doc_id`` string modulo ``fold_count``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count == fold


def get_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``target``, dropping null, non-binary and conflicting labels."""
    non_null = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("double").alias("target")
    ).dropna()
    is_binary = F.col("target").isin(0.0, 1.0)
    return (
        non_null.where(is_binary)
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .where(is_binary)
    )


def sample_training_data(
    texts: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``target``."""
    return texts.join(
        F.broadcast(targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)),
        "doc_id",
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
