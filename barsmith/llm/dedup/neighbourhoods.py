"""Initial partitioning for the Jaccard join: group documents around pivots with which they share a rare shingle.

Random pivots cannot partition a whole corpus, since nearly every document is at distance 1 from all of them and would
be replicated to every cell. The initial pivots are instead chosen by prefix filtering, which has no false negatives:

1. A count sketch over all documents orders shingles from rare to common. A document's *signature* is a prefix of its
   set in this order, long enough to share ``needed`` signature shingles with any linked document.
2. Signature shingles are counted exactly. Each document drops the shingles unique to it, then its ``needed - 1`` most
   frequent ones. Linked documents retain their rarest shared shingle; most documents retain none and are pruned.
3. Each remaining shingle's pivot is the lowest ``doc_id`` containing it. Its documents are assigned to that region.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.batches import sum_corpus_vectors, map_slices
from barsmith.llm.dedup.shingles import ShingleSimilarity
from barsmith.operators.skew import salted_join
from barsmith.staging import Stage

SKETCH_CELLS = 1 << 20
# Extend the minimum prefix by one shingle per this many in the set, so chance matches do not produce candidates.
SPARE_ONE_IN = 20
# A shingle is common if its sketch count exceeds the median by this many documents, or by the noise margin if larger.
COMMON_EXCESS = 256
_NOISE_DEVIATIONS = 8


def build_shingle_profiles(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return each document's ``n_shingles``, shingle set ``digest``, ``signature``, ``needed`` and ``n_rare``.

    The first ``n_rare`` shingles of the signature have sketch counts below the threshold for common shingles.
    """

    def update_sketch(cells: np.ndarray, batch_texts: pa.Array) -> None:
        np.add.at(
            cells, np.concatenate(similarity.sets(batch_texts)) & (SKETCH_CELLS - 1), 1
        )

    counts = sum_corpus_vectors(texts, update_sketch, SKETCH_CELLS)
    median_count = np.median(counts)
    common_threshold = median_count + max(
        COMMON_EXCESS, _NOISE_DEVIATIONS * np.sqrt(median_count)
    )
    sketch = texts.sparkSession.sparkContext.broadcast(counts)

    def build_profile(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        min_overlap = similarity.least_overlap(len(shingles))
        estimates = sketch.value[shingles & (SKETCH_CELLS - 1)]
        prefix_indices = np.argsort(estimates, kind="stable")[
            : size - min_overlap + 1 + size // SPARE_ONE_IN
        ]
        n_rare = np.count_nonzero(estimates[prefix_indices] < common_threshold)
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            shingles[prefix_indices],
            1 + min_overlap // SPARE_ONE_IN,
            n_rare,
        )

    def profile_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *map(
                list,
                zip(*map(build_profile, similarity.sets(batch["text"])), strict=True),
            ),
        ]

    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, needed int, n_rare int"
    return map_slices(texts, profile_batch, schema)


def assign_initial_pivots(profiles: DataFrame, stage: Stage) -> DataFrame:
    """Return the sorted ``pivots`` of each ``doc_id`` that has any, given the profiles of distinct shingle sets.

    Linked documents share at least one pivot.
    """
    postings = stage(_get_candidate_shingles(profiles))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("holders")
    )
    assignments = salted_join(
        postings, shingle_stats.where(F.col("holders") > 1).drop("holders"), ["shingle"]
    )
    return assignments.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("pivot")).alias("pivots")
    )


def _get_candidate_shingles(profiles: DataFrame) -> DataFrame:
    postings = profiles.select(
        "doc_id",
        "needed",
        "n_rare",
        F.posexplode("signature").alias("place", "shingle"),
    )
    # Common shingles are treated as present in every document and need no exact count, so salt them to avoid skew.
    salted = postings.select(
        "doc_id",
        "needed",
        "shingle",
        F.expr("IF(place < n_rare, NULL, doc_id) AS salt"),
    )
    with_counts = salted.withColumn(
        "holders", F.count("*").over(Window.partitionBy("shingle", "salt"))
    )
    is_common = F.col("salt").isNotNull()
    rarest_first = F.sort_array(
        F.collect_list(F.struct(is_common, "holders", "shingle"))
    )["shingle"]
    by_document = with_counts.where(is_common | (F.col("holders") > 1)).groupBy(
        "doc_id", "needed"
    )
    shared_shingles = by_document.agg(rarest_first.alias("shared"))
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - F.col("needed") + 1, F.lit(0))
    )
    return shared_shingles.select("doc_id", F.explode(prefix).alias("shingle"))
