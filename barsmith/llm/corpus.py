"""The input contract for corpus operators: a table with ``doc_id`` and ``text`` columns.

All operators follow these *corpus rules*:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one whose text sorts last.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName
from barsmith.session import get_shuffle_parallelism
from barsmith.staging import broadcast_if_small

# Bytes of text per task when repartitioning the corpus: large enough to justify a task, small enough to sort.
MIN_TASK_BYTES = 8 << 20
MAX_TASK_BYTES = 256 << 20


def sanitize_text(column: ColumnOrName = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with all columns. Only rows with duplicate IDs are shuffled."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids, "repeated-ids")
    join_condition = valid_docs["doc_id"] == duplicate_ids["doc_id"]
    duplicates = valid_docs.join(duplicate_ids, join_condition, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduped = duplicates.groupBy("row.doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("chosen")
    )
    return valid_docs.join(duplicate_ids, join_condition, "left_anti").union(
        deduped.select("chosen.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns according to the corpus rules."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded``, with all columns."""
    docs = deduplicate_by_id(docs)
    ids = broadcast_if_small(excluded.select("doc_id"), "unwanted-ids")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def task_count(texts: DataFrame) -> int:
    """Estimate the number of tasks to use from the total text size."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(
        get_shuffle_parallelism(texts.sparkSession), total_bytes // MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(total_bytes / MAX_TASK_BYTES))
