"""Exact metric-space self-join of a corpus on the Jaccard similarity of word shingles.

Documents are deduplicated by shingle set and grouped into regions around pivots (``neighbourhoods``). Each region is
recursively partitioned into the Voronoi cells of new pivots, replicating documents near cell boundaries. Spark splits
a region until it fits in one task (``regions``), and splitting then continues within that task (``voronoi``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.corpus import select_texts
from barsmith.llm.dedup.neighbourhoods import (
    assign_initial_pivots,
    build_shingle_profiles,
)
from barsmith.llm.dedup.regions import RegionLimits, find_linked_members
from barsmith.llm.dedup.shingles import ShingleSimilarity
from barsmith.operators.components import find_component_roots
from barsmith.operators.skew import salted_join
from barsmith.staging import materialize, staged, workspace


def find_similarity_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Group near-duplicates and return each document's ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the lowest ``doc_id`` in the connected component. The similarity threshold is inclusive. Texts
    without words, including null and empty ones, are never linked, even to each other. ``limits`` affects only the
    execution plan, not the result. Null or duplicate IDs, other columns and empty tables follow the corpus rules.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "jaccard-join") as stage:
        profiles = stage(build_shingle_profiles(texts, similarity))
        by_set = profiles.where(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "needed", "n_rare"
        )
        min_doc_id = F.min("doc_id").alias("doc_id")
        distinct_sets = stage(
            by_set.agg(min_doc_id, F.count("*").alias("copies")).drop(
                "needed", "n_rare"
            )
        )
        pivots = assign_initial_pivots(
            by_set.agg(min_doc_id, F.any_value("signature").alias("signature")), stage
        )
        with staged(
            distinct_sets.drop("digest").join(pivots, "doc_id"), "neighbours"
        ) as neighbours:
            candidates = stage(texts.join(neighbours.join_side(), "doc_id"))
        linked_members = stage(
            find_linked_members(candidates, similarity, limits, stage)
        )
        return materialize(
            _expand_to_documents(profiles, distinct_sets, linked_members),
            "similarity-groups",
        )


def _expand_to_documents(
    profiles: DataFrame, distinct_sets: DataFrame, linked_members: DataFrame
) -> DataFrame:
    """Join each distinct shingle set's component and link count back to all documents with that set."""
    roots = find_component_roots(
        linked_members.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    link_counts = linked_members.groupBy("doc_id").agg(
        F.sum("n_links").alias("n_links")
    )
    set_results = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
    )
    return salted_join(
        profiles.select("doc_id", "n_shingles", "digest"),
        set_results,
        ["digest"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
