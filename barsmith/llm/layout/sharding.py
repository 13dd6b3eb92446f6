"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013), using only Spark SQL functions.

Linked documents start evenly distributed. In each iteration, every document finds the shard with most of its neighbours
and moves there if the quotas allow. Neighbours never move in the same iteration, so every iteration reduces the edge
cut. Unlinked documents are then used to even out shard sizes. Quotas are enforced over a bounded number of ``doc_id``
hash buckets, and only per-bucket totals are collected to the driver.
"""

import json
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.corpus import select_texts
from barsmith.llm.layout.quotas import (
    Move,
    select_moves_within_quotas,
    assign_balanced_shards,
)
from barsmith.operators.skew import salted_join
from barsmith.staging import Stage, materialize, workspace

MAX_SHARDS = 512
BUCKETS_PER_SHARD = 512


def shard_documents(
    docs: DataFrame, shards: int = 16, links: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Shards are balanced by size. Duplicate texts are linked, including null and empty ones, and ``links`` may add more
    id pairs. Linked documents are co-located unless that would overload their shard. Null or duplicate ids, extra
    columns and empty tables follow the corpus rules.
    """
    content = F.col("text").cast("binary")
    doc_metadata = select_texts(docs).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    with workspace(docs.sparkSession, "equal-texts") as stage:
        nodes = stage(doc_metadata)
        groups = nodes.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        duplicates = salted_join(
            nodes, groups.where(F.col("copies") > 1), ["digest"]
        ).select("doc_id", "first")
        return partition_graph(
            nodes.drop("digest"),
            duplicates if links is None else duplicates.union(links),
            shards,
        )


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    least_gain: float = 0.001,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (contiguous from 0 per shard) to ``nodes`` with a unique ``doc_id`` and a ``size``.

    ``links`` has two id columns; duplicate edges, self-loops and unknown or null endpoints are ignored. No move takes a
    shard more than the fraction ``slack`` beyond the mean size. The loop stops once an iteration reduces the edge cut
    by at most ``least_gain`` times the number of edges.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"there are 1 to {MAX_SHARDS} shards")
    with workspace(nodes.sparkSession, "sharding") as stage:
        edges = stage(_symmetrize_edges(links))
        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        bucketed = stage(
            nodes.join(degrees, "doc_id", "left").withColumn(
                "lot", _hash_bucket(shards * BUCKETS_PER_SHARD)
            )
        )
        is_linked = F.col("degree").isNotNull()
        totals = (
            bucketed.groupBy(is_linked, "lot")
            .agg(F.sum("size"), F.sum("degree"))
            .collect()
        )
        linked_sizes, unlinked_sizes = (
            {bucket: size for linked, bucket, size, _ in totals if linked == expected}
            for expected in (True, False)
        )

        initial_assignments, loads = assign_balanced_shards(linked_sizes, [0] * shards)
        labels = bucketed.where(is_linked).withColumn(
            "shard", _lookup_bucket_shard(initial_assignments)
        )
        unlinked_total = sum(unlinked_sizes.values())
        mean_load = (sum(loads) + unlinked_total) / shards
        edge_count = sum(row[3] or 0 for row in totals) / 2
        for iteration in count():
            proposals = _propose_moves(labels, edges, shards, iteration, stage)
            move_totals = proposals.groupBy("move", "shard", "target").agg(
                F.sum("size"), F.sum("gain")
            )
            moves = {row.move: Move(*row) for row in move_totals.collect()}
            accepted, loads = select_moves_within_quotas(
                moves.values(),
                loads,
                mean_load * (1 - slack) - unlinked_total,
                mean_load * (1 + slack),
            )
            if accepted:
                labels = stage(_apply_moves(labels, proposals, accepted))
            if (
                sum(moves[bucket].gain for bucket in accepted)
                <= least_gain * edge_count
            ):
                break

        unlinked = bucketed.where(~is_linked).withColumn(
            "shard",
            _lookup_bucket_shard(assign_balanced_shards(unlinked_sizes, loads)[0]),
        )
        return materialize(
            _with_slots(labels.unionByName(unlinked)).select(
                *nodes.columns, "shard", "slot"
            ),
            "shards",
        )


def _hash_bucket(num_buckets: int, salt: int = -1) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(num_buckets)).cast("int")


def _lookup_bucket_shard(shards: dict[int, int]) -> Column:
    shard_lookup = [
        shards.get(bucket, 0) for bucket in range(max(shards, default=0) + 1)
    ]
    return F.from_json(F.lit(json.dumps(shard_lookup)), "array<int>")[F.col("lot")]


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    pairs = links.toDF("one", "other").where(F.col("one") != F.col("other"))
    return pairs.select(
        F.stack(F.lit(2), "one", "other", "other", "one").alias("doc_id", "neighbour")
    ).distinct()


def _propose_moves(
    labels: DataFrame, edges: DataFrame, shards: int, iteration: int, stage: Stage
) -> DataFrame:
    """Return non-conflicting document moves to a ``target`` shard with positive ``gain``, bucketed by ``move``.

    When two neighbours are both candidates, the one with the lower degree has priority, with ties broken by hash.
    """
    neighbour_shards = salted_join(
        edges, labels.select(F.col("doc_id").alias("neighbour"), "shard"), ["neighbour"]
    )
    edge_counts = neighbour_shards.groupBy("doc_id", "shard").agg(
        F.count("*").alias("links")
    )
    counts_by_doc = edge_counts.groupBy("doc_id").agg(
        F.collect_list(F.struct("links", "shard")).alias("pulls")
    )
    best_target = F.array_max("pulls")
    local_edge_count = F.get(
        F.filter("pulls", lambda entry: entry["shard"] == F.col("shard")), 0
    )["links"]
    scored = labels.join(counts_by_doc, "doc_id").select(
        "doc_id",
        "size",
        "shard",
        best_target["shard"].alias("target"),
        (best_target["links"] - F.coalesce(local_edge_count, F.lit(0))).alias("gain"),
        F.struct("degree", F.xxhash64("doc_id", F.lit(iteration)), "doc_id").alias(
            "turn"
        ),
    )
    candidates = stage(scored.where(F.col("gain") > 0))
    conflicts = salted_join(
        edges,
        candidates.select(F.col("doc_id").alias("neighbour"), "turn"),
        ["neighbour"],
    )
    top_conflict = conflicts.groupBy("doc_id").agg(F.min("turn").alias("rival"))
    proposals = candidates.join(top_conflict, "doc_id", "left").where(
        F.col("rival").isNull() | (F.col("turn") < F.col("rival"))
    )
    buckets_per_pair = BUCKETS_PER_SHARD // shards
    move_id = (
        F.col("shard") * shards + F.col("target")
    ) * buckets_per_pair + _hash_bucket(buckets_per_pair, iteration)
    return stage(
        proposals.select(
            "doc_id", "size", "shard", "target", "gain", move_id.alias("move")
        )
    )


def _apply_moves(
    labels: DataFrame, proposals: DataFrame, accepted: list[int]
) -> DataFrame:
    targets = proposals.where(f"move IN ({', '.join(map(str, accepted))})").select(
        "doc_id", "target"
    )
    return (
        labels.join(targets, "doc_id", "left")
        .withColumn("shard", F.coalesce("target", "shard"))
        .drop("target")
    )


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's documents bucket by bucket, so that no task sorts a whole shard."""
    bucketed = sharded.withColumn("part", _hash_bucket(BUCKETS_PER_SHARD, salt=-2))
    row_count = F.col("count")
    preceding_rows = (
        F.sum(row_count).over(Window.partitionBy("shard").orderBy("part")) - row_count
    )
    offsets = (
        bucketed.groupBy("shard", "part")
        .count()
        .select("shard", "part", preceding_rows.alias("first_slot"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "part"]).withColumn(
        "slot", F.col("first_slot") + local_index
    )
