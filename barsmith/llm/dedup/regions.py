"""Recursively partition the regions of the Jaccard join until each part fits in one task, then join each part.

A *member* row assigns a ``doc_id`` to a ``region`` as a probe, a target or both. It represents ``copies`` documents
with the same shingle set and uses ``load`` units of task memory. ``earlier`` lists its initial pivots that precede this
region's pivot. Two documents that share one of these are compared in that region and are not counted again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import Slices, map_partitions
from barsmith.llm.dedup.shingles import (
    ShingleSimilarity,
    jaccard_distances,
    intersection_sizes,
)
from barsmith.llm.dedup.voronoi import (
    TOLERANCE,
    MAX_SPLIT_COST_RATIO,
    get_candidate_cell_mask,
    join_region,
    find_component_roots,
)
from barsmith.operators.skew import salted_join
from barsmith.session import get_shuffle_parallelism
from barsmith.staging import Stage

# Per-document overhead on top of its shingles: one row and one column of the task's adjacency matrix.
LOAD_PER_DOCUMENT = 512

_MEMBER_COLUMNS = (
    "region",
    "doc_id",
    "copies",
    "load",
    "earlier",
    "is_probe",
    "is_target",
    "is_dense",
)


@dataclass(frozen=True)
class RegionLimits:
    """Partitioning limits: ``pivots`` pivots per split, and about ``task_load`` each of probes and targets per task."""

    pivots: int = 8
    task_load: int = 1 << 19

    def blocks(self, load: str) -> Column:
        return F.ceil(F.col(load) / self.task_load)

    def own_block(self, load: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), self.blocks(load))


def find_linked_members(
    docs: DataFrame, similarity: ShingleSimilarity, limits: RegionLimits, stage: Stage
) -> DataFrame:
    """Run the similarity join on documents with ``text``, ``n_shingles``, ``copies`` and initial ``pivots``.

    Returns rows of ``doc_id``, a ``root`` it is connected to, and a partial ``n_links`` count. Together, the rows
    preserve the connected components and their counts sum to each document's total. Linked pairs are never emitted.
    """
    texts = docs.select("doc_id", "text")
    members = docs.select(
        "*", F.posexplode("pivots").alias("place", "pivot")
    ).withColumns(
        {
            "region": F.col("pivot").cast("string"),
            "load": F.col("n_shingles") + LOAD_PER_DOCUMENT,
            "earlier": F.slice("pivots", 1, F.col("place")),
            "is_probe": F.lit(True),
            "is_target": F.lit(True),
            "is_dense": F.lit(False),
        }
    )
    needs_split = (F.col("target_load") > limits.task_load) & ~F.col("is_dense")
    leaf_regions, results = [], []
    while True:
        members = stage(_with_region_loads(members.select(*_MEMBER_COLUMNS)))
        leaf_regions.append(members.where(~needs_split))
        if members.where(needs_split).isEmpty():
            break
        assignments = stage(
            _place(members.where(needs_split), texts, similarity, limits)
        )
        assignments = stage(
            salted_join(assignments, _evaluate_region_splits(assignments), ["region"])
        )
        dense_members = assignments.where(~F.col("splits"))
        members = (
            _assign_voronoi_cells(assignments.where("splits"))
            .select(*_MEMBER_COLUMNS)
            .union(_build_boundary_regions(dense_members).select(*_MEMBER_COLUMNS))
        )
        results.append(_link_core_members(dense_members))
    results.append(
        _join_tiles(
            _assign_tiles(reduce(DataFrame.union, leaf_regions), limits),
            texts,
            similarity,
            limits,
        )
    )
    return reduce(DataFrame.union, results)


def _build_load_aggregates() -> list[Column]:
    return [
        F.sum(F.when(F.col(f"is_{role}"), F.col("load"))).alias(f"{role}_load")
        for role in ("probe", "target")
    ]


def _with_region_loads(members: DataFrame) -> DataFrame:
    """Add each region's ``probe_load`` and ``target_load``. Regions missing either have no pairs and are dropped."""
    return salted_join(
        members,
        members.groupBy("region").agg(*_build_load_aggregates()).dropna(),
        ["region"],
    )


def _place(
    members: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    limits: RegionLimits,
) -> DataFrame:
    """Sample pivots from each region's probes and add every member's ``cell``, ``windows`` and ``core``.

    Distances are computed in blocks, with the pivots replicated to each block. ``core`` is the first pivot's ID for
    members within half the radius of it, which are all linked by the triangle inequality, and null otherwise.
    """
    sample_hash = F.xxhash64("region", "doc_id")
    buckets = members.where("is_probe").groupBy(
        "region", F.pmod(sample_hash, F.lit(limits.pivots))
    )
    pivots = buckets.agg(
        F.min_by(F.struct(*members.columns), sample_hash).alias("pivot")
    ).select("pivot.*")
    block_ids = F.explode(F.sequence(F.lit(0), limits.blocks("target_load") - 1))
    replicated_pivots = pivots.select(
        *_MEMBER_COLUMNS, block_ids.alias("tile"), F.lit(True).alias("is_pivot")
    )
    blocks = members.select(
        *_MEMBER_COLUMNS,
        limits.own_block("target_load").alias("tile"),
        F.lit(False).alias("is_pivot"),
    )

    def assign_cells(slices: Slices) -> Iterator[list]:
        for block in _iter_tile_members(slices, similarity):
            pivots, member_rows = [row for row in block if row["is_pivot"]], [
                row for row in block if not row["is_pivot"]
            ]
            distances = jaccard_distances(
                [row["set"] for row in pivots], [row["set"] for row in member_rows]
            ).T
            cells = distances.argmin(axis=1)
            candidate_mask = get_candidate_cell_mask(distances, similarity.radius)
            first_pivot, near_mask = (
                pivots[0],
                distances[:, 0] < similarity.radius / 2 - TOLERANCE,
            )
            cores = [
                (
                    first_pivot["doc_id"]
                    if is_near and row["earlier"] == first_pivot["earlier"]
                    else None
                )
                for row, is_near in zip(member_rows, near_mask, strict=True)
            ]
            yield [
                *([row[name] for row in member_rows] for name in _MEMBER_COLUMNS),
                cells,
                list(map(np.flatnonzero, candidate_mask)),
                cores,
            ]

    schema = f"{members.select(*_MEMBER_COLUMNS).schema.toNullable().toDDL()}, cell long, windows array<long>, core long"
    return map_partitions(
        _partition_by_tile(blocks.union(replicated_pivots), texts), assign_cells, schema
    )


def _assign_voronoi_cells(assignments: DataFrame) -> DataFrame:
    """Expand members into Voronoi subregions, as probes in their own cell and targets in all their ``windows``."""
    return assignments.withColumn("window", F.explode("windows")).withColumns(
        {
            "parent": F.col("region"),
            "region": F.concat_ws("/", "region", "window"),
            "is_probe": F.col("is_probe") & (F.col("window") == F.col("cell")),
        }
    )


def _evaluate_region_splits(assignments: DataFrame) -> DataFrame:
    """Return each region's core document count and whether splitting reduces its join cost enough (``splits``)."""
    cost = F.col("probe_load").cast("double") * F.col("target_load")
    core_copies = F.sum(F.when(F.col("core").isNotNull(), F.col("copies"))).alias(
        "core_copies"
    )
    region_loads = assignments.groupBy("region").agg(
        *_build_load_aggregates(), core_copies
    )
    cell_loads = (
        _assign_voronoi_cells(assignments)
        .groupBy("parent", "region")
        .agg(*_build_load_aggregates())
    )
    split_costs = cell_loads.groupBy(F.col("parent").alias("region")).agg(
        F.sum(cost).alias("work_left")
    )
    should_split = F.col("work_left") <= MAX_SPLIT_COST_RATIO * cost
    return region_loads.join(split_costs, "region").select(
        "region", "core_copies", should_split.alias("splits")
    )


def _link_core_members(dense_members: DataFrame) -> DataFrame:
    """Link core members without pairwise comparison, so large near-duplicate clusters take linear time."""
    n_links = F.when(
        F.size("earlier") == 0, F.col("core_copies") - F.col("copies")
    ).otherwise(0)
    core_probes = dense_members.where(F.col("core").isNotNull() & F.col("is_probe"))
    return core_probes.select(
        "doc_id", F.col("core").alias("root"), n_links.alias("n_links")
    )


def _build_boundary_regions(dense_members: DataFrame) -> DataFrame:
    """Build subregions for an unsplit region's remaining pairs: boundary (``rim``) vs. all, and core vs. boundary."""
    in_core = F.col("core").isNotNull()
    is_probe = F.col("is_probe")
    boundary_cols = {
        "region": F.concat("region", F.lit("/rim")),
        "is_probe": is_probe & ~in_core,
    }
    core_cols = {
        "region": F.concat("region", F.lit("/core")),
        "is_probe": is_probe & in_core,
        "is_target": ~in_core,
    }
    return (
        dense_members.withColumns(boundary_cols)
        .union(dense_members.withColumns(core_cols))
        .withColumn("is_dense", F.lit(True))
    )


def _assign_tiles(members: DataFrame, limits: RegionLimits) -> DataFrame:
    """Assign members to tiles, one per (probe block, target block) pair. Nearly all regions fit in a single tile."""
    n_rows = limits.blocks("probe_load")
    n_cols = limits.blocks("target_load")
    row = limits.own_block("probe_load")
    column = limits.own_block("target_load")
    probe_tiles = F.when(
        F.col("is_probe"), F.sequence(row * n_cols, (row + 1) * n_cols - 1)
    ).otherwise(F.array())
    target_tiles = F.when(
        F.col("is_target"), F.sequence(column, n_rows * n_cols - 1, n_cols)
    ).otherwise(F.array())
    tile = F.col("tile")
    roles = {
        "is_probe": F.col("is_probe")
        & tile.between(row * n_cols, (row + 1) * n_cols - 1),
        "is_target": F.col("is_target") & (tile % n_cols == column),
    }
    tiled = members.withColumn(
        "tile", F.explode(F.array_union(probe_tiles, target_tiles))
    )
    return tiled.withColumns(roles).select(*_MEMBER_COLUMNS, "tile")


def _join_tiles(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    limits: RegionLimits,
) -> DataFrame:
    pivot_count = limits.pivots

    def join_partition(slices: Slices) -> Iterator[list]:
        for tile in _iter_tile_members(slices, similarity):
            ids, copies, is_probe, is_target = (
                np.array([row[name] for row in tile])
                for name in ("doc_id", "copies", "is_probe", "is_target")
            )
            sets = [row["set"] for row in tile]
            adjacency = np.zeros((len(tile), len(tile)), bool)
            probes = np.flatnonzero(is_probe)
            targets = np.flatnonzero(is_target)
            for block_probes, block_targets, links in join_region(
                sets, probes, targets, similarity, pivot_count
            ):
                adjacency[np.ix_(block_probes, block_targets)] = links
            np.fill_diagonal(adjacency, False)
            if adjacency.any():
                earlier_pivots = [np.array(row["earlier"], np.int64) for row in tile]
                adjacency &= intersection_sizes(earlier_pivots, earlier_pivots) == 0
                roots = ids[find_component_roots(len(tile), *np.nonzero(adjacency))]
                n_links = adjacency @ copies
                should_emit = (roots != ids) | (n_links > 0)
                yield [ids[should_emit], roots[should_emit], n_links[should_emit]]

    return map_partitions(
        _partition_by_tile(tiles, texts),
        join_partition,
        "doc_id long, root long, n_links long",
    )


def _partition_by_tile(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join members to their texts, then repartition and sort so that each tile's rows are contiguous.

    Texts are shuffled instead of shingle sets because they are half the size.
    """
    partitioned = salted_join(members, texts, ["doc_id"]).repartition(
        get_shuffle_parallelism(texts.sparkSession), "region", "tile"
    )
    return partitioned.sortWithinPartitions("region", "tile", "doc_id")


def _iter_tile_members(
    slices: Slices, similarity: ShingleSimilarity
) -> Iterator[list[dict]]:
    """Yield the rows of one tile at a time, with ``text`` replaced by its shingle ``set``."""
    rows = (
        row | {"set": shingles}
        for batch in slices
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(),
            similarity.sets(batch["text"]),
            strict=True,
        )
    )
    return (
        list(tile)
        for _, tile in groupby(rows, lambda row: (row["region"], row["tile"]))
    )
