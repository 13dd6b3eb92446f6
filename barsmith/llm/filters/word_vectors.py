"""Word vectors built with random indexing (Sahlgren, 2005), and document features pooled from them.

Every word has a sparse random *index vector*, determined by its hash. Its *context vector* is the sum of the index
vectors of its neighbours over the whole corpus. Case is preserved and runs of punctuation count as words, since both
help distinguish prose from low-quality text. The most frequent words get dedicated rows. All others are hashed into
shared rows, so the table size is bounded for any corpus, and a rare or unseen word never collides with a frequent one.
"""

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    sum_corpus_vectors,
    map_slices,
    get_run_indices_and_positions,
)
from barsmith.llm.words import WORD_AND_PUNCTUATION_CLASSES, hash_values, split_words

# The non-zero entries of an index vector. Each entry's position comes from one byte of the word's hash.
_INDEX_SIGNS = (1, -1, 1, -1)
# Smoothing prior: pooling adds this many average words, so that short documents do not get extreme features.
_PRIOR_WORDS = 8


@dataclass(frozen=True)
class WordVectors:
    """Centred, unit-length context vectors: one row per ``frequent`` word hash, followed by the shared rows."""

    table: np.ndarray
    frequent: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def feature_count(self) -> int:
        return 2 * self.table.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's vector mean, standard deviation, norm of the mean and consecutive repeat rate."""
        words = split_words(texts, WORD_AND_PUNCTUATION_CLASSES)
        row_indices = _rows(
            hash_values(words.distinct), self.frequent, len(self.table)
        )[words.codes]
        features = np.zeros((len(texts), self.feature_count), np.float32)
        for doc_features, (start, stop) in zip(
            features, pairwise(words.bounds), strict=True
        ):
            doc_rows = row_indices[start:stop]
            weight = np.float32(1 / (stop - start + _PRIOR_WORDS))
            unique_rows, counts = np.unique(doc_rows, return_counts=True)
            frequencies = counts.astype(np.float32) * weight
            vectors = self.table[unique_rows]
            mean = frequencies @ vectors
            std = np.sqrt(
                np.maximum(frequencies @ np.square(vectors) - np.square(mean), 0)
            )
            repeat_rate = np.count_nonzero(doc_rows[1:] == doc_rows[:-1]) * weight
            doc_features[:] = np.concatenate(
                [mean, std, [np.linalg.norm(mean), repeat_rate]]
            )
        return features


def learn_word_vectors(
    texts: DataFrame,
    shared_rows: int = 1 << 14,
    dimensions: int = 32,
    max_frequent_words: int = 1 << 14,
) -> WordVectors:
    """Sum context vectors over all texts. A right neighbour's index vector is rotated by one to encode word order.

    Up to ``max_frequent_words`` words get a dedicated row, and the rest are hashed into ``shared_rows`` extra rows.
    """
    frequent_hashes = _find_frequent_words(texts, max_frequent_words)
    num_rows = len(frequent_hashes) + shared_rows

    def accumulate_contexts(acc: np.ndarray, batch_texts: pa.Array) -> None:
        words = split_words(batch_texts, WORD_AND_PUNCTUATION_CLASSES)
        hashes = hash_values(words.distinct)
        right_positions = np.flatnonzero(get_run_indices_and_positions(words.bounds)[1])
        left = words.codes[right_positions - 1]
        right = words.codes[right_positions]
        row_starts = _rows(hashes, frequent_hashes, num_rows) * dimensions
        for rotation, (starts, neighbours) in enumerate(
            [(row_starts[right], left), (row_starts[left], right)]
        ):
            for entry, sign in enumerate(_INDEX_SIGNS):
                columns = (
                    (hashes >> np.uint64(8 * entry)).astype(np.uint8).astype(np.int16)
                    + rotation
                ) % dimensions
                np.add.at(acc, starts + columns[neighbours], sign)

    contexts = _normalize_rows(
        sum_corpus_vectors(texts, accumulate_contexts, num_rows * dimensions).reshape(
            num_rows, dimensions
        )
    )
    is_used = contexts.any(axis=1, keepdims=True)
    centroid = contexts.sum(axis=0) / max(1, is_used.sum())
    return WordVectors(
        _normalize_rows((contexts - centroid) * is_used).astype(np.float32),
        frequent_hashes,
    )


def _find_frequent_words(texts: DataFrame, max_words: int) -> np.ndarray:
    """Return the most frequent words' hashes. Words seen once stay in the shared rows to represent unseen words."""

    def count_words(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], WORD_AND_PUNCTUATION_CLASSES)
        return [hash_values(words.distinct).view(np.int64), np.bincount(words.codes)]

    counts = map_slices(texts.select("text"), count_words, "word long, times long")
    repeated = (
        counts.groupBy("word")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") > 1)
    )
    return np.sort(
        repeated.orderBy(F.desc("times"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _rows(hashes: np.ndarray, frequent_hashes: np.ndarray, num_rows: int) -> np.ndarray:
    dedicated_rows = (
        pc.index_in(pa.array(hashes), pa.array(frequent_hashes))
        .fill_null(-1)
        .to_numpy()
    )
    buckets = (hashes >> np.uint64(33)).astype(np.int32) % (
        num_rows - len(frequent_hashes)
    )
    return np.where(dedicated_rows >= 0, dedicated_rows, len(frequent_hashes) + buckets)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
