"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

A *seed* is a hash of the words at a mask's 1 positions; its 0 positions are wildcards. Corpus seeds are prefiltered
with a Bloom filter and joined with the benchmark seeds, then each hit is verified by comparing the surrounding words.
The corpus is scanned once, and only its hits are shuffled.

A common phrase such as "which of the following is true of" produces a seed shared by many items and clean documents.
Hits on these *frequent* seeds are first filtered by full-window keys, to avoid comparing them with every item.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import evaluate_once
from barsmith.llm.batches import Slices, map_partitions
from barsmith.llm.corpus import select_texts, sanitize_text
from barsmith.llm.words import combine_hashes, split_normalized_words, hash_windows
from barsmith.operators.skew import salted_join
from barsmith.staging import Stage, materialize, workspace

# Bloom filter bits per seed, capped at 64 MiB in total. Saturation lets more rows into the join but drops no matches.
BITS_PER_SEED, MOST_FILTER_BITS = 512, 1 << 29
_PROBE_SHIFTS = (0, 17, 34)
_SEEDS_PER_BATCH = 1 << 15
# A seed is frequent if its count in the benchmark exceeds this threshold. Affects the query plan, never the result.
CROWD = 256


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: ``window`` consecutive words must equal an item's, with at most ``substitutions`` mismatches.

    Words are alphanumeric and case-insensitive. The ``masks`` are validated to leave at least one seed intact for any
    placement of the substitutions. Items shorter than the window must match exactly and in full, and items shorter
    than the shortest mask never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if self.window > 32 or not all(
            mask.startswith("1") and mask.endswith("1") for mask in self.masks
        ):
            raise ValueError(
                "a window has at most 32 words, and a mask begins and ends with 1"
            )
        seeds = [
            {start + i for i in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(
                    f"the masks miss a passage with substitutions at {substituted}"
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def completions(self, offsets: list[int]) -> Iterator[tuple[range, list[int]]]:
        """Yield (window, offsets that must match) for each possible match around a seed, relative to its start."""
        for length in range(offsets[-1] + 1, self.window + 1):
            for window in (
                range(-lookback, length - lookback)
                for lookback in range(length - offsets[-1])
            ):
                remaining = [offset for offset in window if offset not in offsets]
                required = max(
                    0, len(remaining) - self.substitutions * (length == self.window)
                )
                yield from (
                    (window, sorted([*offsets, *extra]))
                    for extra in combinations(remaining, required)
                )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the spans where documents overlap the ``benchmark``, a table of ``item_id`` and ``text``.

    Returns one row per alignment: ``doc_id``, ``item_id``, and the span from its first to its last matching window as
    ``doc_start``, ``item_start`` (zero-based word offsets) and ``n_words``. Null and empty texts on either side never
    match. Items with null or duplicate ids are still matched. Null or duplicate document ids, extra columns and empty
    tables follow the corpus rules.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    with workspace(docs.sparkSession, "decontamination") as stage:
        item_seeds = stage(
            _extract_seeds(items, "item", config, lambda seeds: np.arange(len(seeds)))
        )
        doc_seeds = stage(
            _extract_seeds(
                select_texts(docs), "doc", config, _build_bloom_filter(item_seeds)
            )
        )
        doc_seeds = _prune_frequent_seed_hits(doc_seeds, item_seeds, config, stage)
        windows = _matching_windows(
            salted_join(doc_seeds, item_seeds, ["seed", "mask"]), config
        )
        first_start = F.min(F.array_min("starts"))
        last_start = F.max(F.array_max("starts"))
        spans = windows.groupBy("doc_id", "item_id", "shift").agg(
            first_start.alias("doc_start"),
            (first_start - F.col("shift")).alias("item_start"),
            (last_start - first_start + F.max("length")).alias("n_words"),
        )
        return materialize(spans.drop("shift"), "benchmark-overlaps")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``longest_overlap`` in words, and matched ``item_ids``."""
    overlaps = benchmark_overlaps(docs, benchmark, config).groupBy("doc_id")
    summary = overlaps.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("n_words").alias("longest"),
    )
    return (
        select_texts(docs)
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
            F.coalesce("items", F.array()).alias("item_ids"),
        )
    )


def _extract_seeds(
    texts: DataFrame,
    side: str,
    config: MatchConfig,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the seeds that pass the filter, with their mask, text id and length, position and context word hashes."""
    masks, radius = config.places, config.window - 1

    def extract_partition(slices: Slices):
        for batch in slices:
            words = split_normalized_words(batch["text"])
            hashes = words.hashes()
            lengths = np.diff(words.bounds)
            for mask_idx, offsets in enumerate(masks):
                seeds = hash_windows(hashes, offsets, seed=mask_idx).view(np.int64)
                selected = seed_filter(seeds)
                for starts in np.split(
                    selected, range(_SEEDS_PER_BATCH, len(selected), _SEEDS_PER_BATCH)
                ):
                    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
                    in_bounds = starts + offsets[-1] < words.bounds[text_idx + 1]
                    starts = starts[in_bounds]
                    text_idx = text_idx[in_bounds]
                    windows = hashes.view(np.int64).take(
                        starts[:, None] + np.arange(-radius, radius + 1), mode="clip"
                    )
                    context = pa.FixedSizeListArray.from_arrays(
                        windows.reshape(-1), windows.shape[1]
                    )
                    ids = batch[f"{side}_id"].take(text_idx)
                    mask = np.full(len(starts), mask_idx)
                    yield [
                        seeds[starts],
                        mask,
                        ids,
                        lengths[text_idx],
                        starts - words.bounds[text_idx],
                        context,
                    ]

    schema = f"seed long, mask long, {side}_id long, {side}_length long, {side}_place long, {side}_context array<long>"
    return map_partitions(texts, extract_partition, schema)


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter as a function that returns the indices of the seeds that may be in the benchmark."""
    bit_count = min(MOST_FILTER_BITS, BITS_PER_SEED << item_seeds.count().bit_length())
    probes = F.array(
        *(
            F.shiftright("seed", shift).bitwiseAND(bit_count - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    by_cell = item_seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    nonzero_cells = by_cell.agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")
    ).toArrow()
    bitset = np.zeros(bit_count // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitset = item_seeds.sparkSession.sparkContext.broadcast(bitset)

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        indices = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds >> shift) & (bit_count - 1)
            passed = np.flatnonzero(
                (broadcast_bitset.value[bit >> 6] >> (bit & 63)) & 1
            )
            seeds, indices = seeds[passed], indices[passed]
        return indices

    return filter_seeds


def _prune_frequent_seed_hits(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: MatchConfig, stage: Stage
) -> DataFrame:
    """Drop hits on frequent seeds whose context matches no item. The cost is linear in the number of hits."""
    frequent_seeds = stage(
        item_seeds.groupBy("seed").count().where(F.col("count") > CROWD).select("seed")
    )
    if frequent_seeds.isEmpty():
        return doc_seeds
    candidates = stage(salted_join(doc_seeds, frequent_seeds, ["seed"]))
    join_keys = ["doc_id", "doc_place", "mask"]
    item_keys = (
        _build_window_keys(
            salted_join(item_seeds, frequent_seeds, ["seed"]), "item", config
        )
        .select("key")
        .distinct()
    )
    confirmed = salted_join(
        _build_window_keys(candidates, "doc", config), item_keys, ["key"]
    )
    infrequent_hits = salted_join(doc_seeds, frequent_seeds, ["seed"], "left_anti")
    return stage(
        infrequent_hits.unionByName(candidates.join(confirmed, join_keys, "left_semi"))
    )


def _build_window_keys(seeds: DataFrame, side: str, config: MatchConfig) -> DataFrame:
    """Hash the words that must match into a join ``key``, for each seed completion that fits within its text."""
    completions = [list(config.completions(offsets)) for offsets in config.places]
    radius = config.window - 1

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask in np.unique(batch["mask"]):
                rows = batch.filter(batch["mask"].to_numpy() == mask)
                hashes = (
                    rows[f"{side}_context"]
                    .flatten()
                    .to_numpy()
                    .view(np.uint64)
                    .reshape(len(rows), -1)
                    .T
                )
                starts = rows[f"{side}_place"].to_numpy()
                lengths = rows[f"{side}_length"].to_numpy()
                hits = rows.select([f"{side}_id", f"{side}_place", "mask"])
                for completion_idx, (window, offsets) in enumerate(completions[mask]):
                    is_valid = (starts + window.start >= 0) & (
                        starts + window.stop <= lengths
                    )
                    if side == "item":
                        is_valid &= np.minimum(lengths, config.window) == len(window)
                    keys = combine_hashes(
                        hashes[np.add(offsets, radius)], len(rows), seed=completion_idx
                    )
                    yield hits.append_column(
                        "key", pa.array(keys.view(np.int64))
                    ).filter(is_valid)

    return seeds.mapInArrow(
        generate_keys, f"{side}_id long, {side}_place long, mask long, key long"
    )


def _matching_windows(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep the hits in matching windows, with the windows' ``starts`` and ``length`` and the alignment ``shift``."""
    length = F.least("item_length", F.lit(config.window)).cast("int")
    min_matches = length - F.when(
        length == config.window, config.substitutions
    ).otherwise(0)
    # One bit per context word, with the last word in the least significant bit.
    is_equal = F.zip_with(
        "doc_context", "item_context", lambda left, right: (left == right).cast("long")
    )
    match_bits = F.aggregate(
        is_equal, F.lit(0).cast("long"), lambda acc, bit: acc * 2 + bit
    )
    max_lookback = F.least("doc_place", "item_place")
    max_lookahead = F.least(
        *(F.col(f"{side}_length") - F.col(f"{side}_place") for side in ("doc", "item"))
    )

    def is_match(lookback):
        window_bits = F.call_function(
            "shiftright", F.col("agreement"), lookback + config.window - length
        )
        match_count = F.bit_count(
            window_bits % F.call_function("shiftleft", F.lit(1).cast("long"), length)
        )
        return (
            (lookback <= max_lookback)
            & (length - lookback <= max_lookahead)
            & (match_count >= min_matches)
        )

    lookbacks = F.filter(F.sequence(F.lit(0), length - 1), is_match)
    starts = F.transform(lookbacks, lambda lookback: F.col("doc_place") - lookback)
    shift = F.col("doc_place") - F.col("item_place")
    compared = hits.withColumn("agreement", evaluate_once(match_bits)).withColumns(
        {"shift": shift, "length": length}
    )
    verified = compared.select(
        "doc_id", "item_id", "shift", "length", evaluate_once(starts).alias("starts")
    )
    return verified.where(F.size("starts") > 0)
