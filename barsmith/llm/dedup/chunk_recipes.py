"""Exact deduplication using content-defined chunking.

A rolling hash selects chunk boundaries, so identical passages produce identical chunks regardless of their offset.
Chunks are deduplicated and assigned IDs that are verified byte by byte. Documents are then compared by *recipe*, the
ordered list of their chunk IDs. Text is shuffled only once, as size-bounded chunks that are deduplicated map-side.
Later shuffles move only recipes, which are about 1/60 the size of the text.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    lengths_to_bounds,
    map_slices,
    get_run_indices_and_positions,
)
from barsmith.llm.corpus import select_texts
from barsmith.llm.words import WHITE_SPACE
from barsmith.operators.skew import salted_join
from barsmith.staging import broadcast_if_small, materialize

# The rolling hash maps each byte through a random lookup table, then mixes over a window that doubles with each span.
_GEAR = hashlib.shake_128(b"gear").digest(256)
_SPANS = (1, 2, 4, 8)
_MULTIPLIER = np.uint16(40503)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting text into chunks of about ``average`` bytes.

    Every chunk except a text's last is between a quarter of and four times that size. Shorter fingerprints give
    smaller recipes and more collisions to resolve, but do not change the result.
    """

    average: int = 1024
    fingerprint_bytes: int = 16

    def __post_init__(self):
        if not (4 <= self.average <= 1 << 16 and 1 <= self.fingerprint_bytes <= 16):
            raise ValueError(
                "chunks average 4 to 65,536 bytes, and fingerprints have 1 to 16"
            )

    def chunks(self, content: bytes) -> list[bytes]:
        min_size = self.average // 4
        max_size = self.average * 4
        hashes = np.frombuffer(content.translate(_GEAR), np.uint8).astype(np.uint16)
        for span in _SPANS:
            hashes[span:] += (hashes[:-span] ^ (hashes[:-span] >> 7)) * _MULTIPLIER
        candidate_offsets = (
            np.flatnonzero(
                hashes * _MULTIPLIER < (1 << 16) // (self.average - min_size)
            )
            + 1
        )
        bounds = [0]
        for offset in [*candidate_offsets.tolist(), len(content)]:
            bounds.extend(range(bounds[-1] + max_size, offset, max_size))
            if offset - bounds[-1] >= min_size or bounds[-1] < offset == len(content):
                bounds.append(offset)
        return [content[start:stop] for start, stop in pairwise(bounds)]

    def fingerprint(self, chunk: bytes) -> bytes:
        return xxhash.xxh3_128_digest(chunk)[: self.fingerprint_bytes]


def find_duplicate_groups(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    ignored_chars: bytes = WHITE_SPACE,
) -> DataFrame:
    """Group exact duplicates and return each document's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared and hashed after removing the ASCII characters in ``ignored_chars``. Each group keeps the
    document with the most code points, breaking ties by lowest ``doc_id``. Null, empty and blank texts form one group.
    Null or duplicate IDs, other columns and empty tables follow the corpus rules.
    """
    recipes = materialize(
        build_chunk_recipes(select_texts(docs), chunking, ignored_chars), "recipes"
    )
    sort_key = F.struct(-F.col("code_points"), "doc_id")
    groups = recipes.groupBy("recipe").agg(
        F.min_by("doc_id", sort_key).alias("keep_id"), F.count("*").alias("group_size")
    )
    members = salted_join(recipes.drop("code_points"), groups, ["recipe"])
    is_kept = F.col("doc_id") == F.col("keep_id")
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def build_chunk_recipes(
    texts: DataFrame, chunking: ChunkingConfig, ignored_chars: bytes
) -> DataFrame:
    """Return ``doc_id``, ``code_points``, ``text_sha256`` and ``recipe`` for each document.

    Recipes are equal if and only if the normalized texts are. A chunk's ID is its fingerprint plus a variant number
    that resolves fingerprint collisions. A recipe holds the ordered fingerprints and the positions of chunks with a
    nonzero variant.
    """

    def normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
        return [
            text.translate(None, ignored_chars)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]

    def fingerprint_docs(batch: pa.RecordBatch) -> list:
        normalized = normalize_texts(batch)
        digests = [hashlib.sha256(content).hexdigest() for content in normalized]
        fingerprints = [
            b"".join(map(chunking.fingerprint, chunking.chunks(content)))
            for content in normalized
        ]
        return [batch["doc_id"], pc.utf8_length(batch["text"]), digests, fingerprints]

    def explode_chunks(batch: pa.RecordBatch) -> list:
        chunks_per_doc = [
            chunking.chunks(content) for content in normalize_texts(batch)
        ]
        doc_indices, positions = get_run_indices_and_positions(
            lengths_to_bounds(list(map(len, chunks_per_doc)))
        )
        chunks = [chunk for doc_chunks in chunks_per_doc for chunk in doc_chunks]
        return [
            batch["doc_id"].take(doc_indices),
            positions,
            list(map(chunking.fingerprint, chunks)),
            chunks,
        ]

    fingerprinted = map_slices(
        texts,
        fingerprint_docs,
        "doc_id long, code_points long, text_sha256 string, fingerprints binary",
    )
    chunks = map_slices(
        texts,
        explode_chunks,
        "doc_id long, position long, fingerprint binary, chunk binary",
    )
    recipe = F.struct(
        "fingerprints", F.coalesce("variants", F.array()).alias("variants")
    )
    with_variants = fingerprinted.join(
        _find_fingerprint_collisions(chunks), "doc_id", "left"
    )
    return with_variants.select(
        "doc_id", "code_points", "text_sha256", recipe.alias("recipe")
    )


def _find_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by content and list, per document, those whose fingerprint collides with an earlier one."""
    variant = (
        F.row_number().over(
            Window.partitionBy("fingerprint").orderBy("doc_id", "position")
        )
        - 1
    )
    distinct_chunks = chunks.groupBy("fingerprint", "chunk").agg(
        F.min(F.struct("doc_id", "position")).alias("first")
    )
    ranked = distinct_chunks.select("fingerprint", "first.*").select(
        "doc_id", "position", variant.alias("variant")
    )
    collisions = broadcast_if_small(ranked.where(F.col("variant") > 0), "chunk-clashes")
    if collisions.isEmpty():
        occurrences = collisions
    else:
        colliding_chunks = chunks.join(collisions, ["doc_id", "position"]).select(
            "chunk", "variant"
        )
        occurrences = salted_join(chunks, colliding_chunks, ["chunk"])
    return occurrences.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "variant"))).alias("variants")
    )
