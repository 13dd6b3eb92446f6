"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

The corpus is hash-partitioned on ``doc_id``. Each partition (*lane*) is one task that encodes, chunks and packs in a
single pass. Only text is shuffled, once; the larger token ids are not.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    Slices,
    lengths_to_bounds,
    unflatten_strings,
    map_partitions,
    get_run_indices_and_positions,
)
from barsmith.llm.corpus import task_count, select_texts
from barsmith.llm.layout.encoder import ID_TYPE, Encoder


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of the bitset is set when some bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.opened = self.still_open = 0
        self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Put a chunk into the fullest bin that fits it, and return the bin id and the chunk's offset.

        If no bin fits, open a new one, first closing the fullest bin if the limit would be exceeded.
        """
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.still_open == self.limit and length < self.capacity:
                self._take(_lowest_bit(self._bitset))
            free_slots, bin_id = self.capacity, self.opened
            self.opened += 1
        if remaining := free_slots - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.still_open += 1
        return bin_id, self.capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self.still_open -= 1
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    open_bins: int = 512,
    lanes: int | None = None,
) -> DataFrame:
    """Return a row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are split, into full chunks and a remainder. ``ids`` are little-endian
    unsigned 32-bit integers. A null or empty text yields a chunk with only the end id. Chunks are packed one batch at
    a time, longest first with ties broken by ``doc_id``, so task retries are deterministic. ``lanes`` is the partition
    count, estimated from the corpus and cluster size by default. Null or duplicate ids, extra columns and empty tables
    follow the corpus rules.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError(
            "a sequence holds at least one token, and at least one is open"
        )
    texts = select_texts(docs)

    def pack_partition(batches: Slices) -> Iterator[list]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"])
            doc_indices, chunk_indices = get_run_indices_and_positions(
                lengths_to_bounds(-(-np.diff(bounds) // capacity))
            )
            chunk_bounds = np.append(
                bounds[doc_indices] + chunk_indices * capacity, len(ids)
            )
            lengths = np.diff(chunk_bounds)
            packing_order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[packing_order] = [
                bins.place(length) for length in lengths[packing_order].tolist()
            ]
            sequence_ids = batch["lane"][0].as_py() << 32 | placements[:, 0]
            chunk_tokens = unflatten_strings(ids, chunk_bounds * ID_TYPE.itemsize)
            yield [
                batch["doc_id"].take(doc_indices),
                chunk_indices,
                chunk_indices * capacity,
                lengths,
                chunk_tokens,
                sequence_ids,
                placements[:, 1],
            ]

    partitioned = texts.repartition(
        lanes or task_count(texts), "doc_id"
    ).sortWithinPartitions("doc_id")
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return map_partitions(
        partitioned.withColumn("lane", F.spark_partition_id()), pack_partition, schema
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = {
        "ids": ids,
        "doc_ids": F.col("parts.doc_id"),
        "offsets": F.col("parts.offset"),
    }
    return chunks.groupBy("sequence_id").agg(parts).withColumns(columns).drop("parts")
