"""Parquet storage for a tokenized corpus, supporting document lookups, token range reads and metadata-only scans.

``tokens/`` holds one row per document in ascending ``doc_id`` order. Its list column ``token_ids`` is dictionary
encoded, so an id takes only as many bits as the vocabulary in use requires, and the counters are delta encoded. Row
groups and pages are small, and their indexes enable data skipping on ``doc_id`` or position. ``manifest/`` has one row
per file with its global token offset; it is written last and marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.batches import Slices, map_partitions
from barsmith.llm.corpus import task_count, select_texts
from barsmith.llm.layout.encoder import Encoder
from barsmith.staging import write_parquet

# Limits the size of the manifest, since a single task computes its offsets and readers broadcast it.
MAX_FILES = 1 << 20

_TOKENS_SCHEMA = (
    "doc_id long, file_no int, file_start long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "file_no int, first_doc_id long, last_doc_id long, file_tokens long, tokens_before long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings for the token files.

    If ``dictionary`` is false, token ids are delta encoded too. By default, ``files`` is estimated from the corpus and
    cluster size.
    """

    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    dictionary: bool = True
    files: int | None = None

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            "parquet.writer.version": "v2",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # A single row can fill a page.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
            "parquet.dictionary.page.size": str(4 << 20),
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.dictionary
            ).lower(),
        }


class TokenStore:
    """Reader for an existing token store. A document's ``start`` is the token count of all preceding documents."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

        Filters on ``doc_id`` are pushed down to the page indexes, and pruning ``token_ids`` skips all token pages.
        """
        start = F.col("tokens_before") + F.col("file_start")
        with_offsets = self._rows.join(F.broadcast(self.manifest), "file_no")
        return with_offsets.select(
            "doc_id", start.alias("start"), "n_tokens", "token_ids"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` rows that overlap the token range ``[start, stop)``, trimmed to that range."""
        file_begin = F.col("tokens_before")
        file_end = F.col("tokens_before") + F.col("file_tokens")
        files = self.manifest.where((file_begin < stop) & (file_end > start))
        first_id, last_id = files.agg(
            F.min("first_doc_id"), F.max("last_doc_id")
        ).first()
        begin = F.greatest("start", F.lit(start))
        end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        candidates = self.documents().where(F.col("doc_id").between(first_id, last_id))
        first_id, last_id = (
            candidates.where(begin < end).agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        ids = F.slice(
            "token_ids",
            (begin - F.col("start") + 1).cast("int"),
            (end - begin).cast("int"),
        )
        in_range = self.documents().where(F.col("doc_id").between(first_id, last_id))
        return in_range.select(
            "doc_id",
            begin.alias("start"),
            (end - begin).alias("n_tokens"),
            ids.alias("token_ids"),
        )


def write_token_store(
    docs: DataFrame, path: str, encoder: Encoder, layout: FileLayout = FileLayout()
) -> TokenStore:
    """Encode all documents into a new token store, failing if one already exists.

    A null or empty text yields only the end id, and long texts are never split across rows. Null or duplicate ids,
    extra columns and empty tables follow the corpus rules. Texts are sorted before encoding to avoid shuffling tokens.
    """
    texts = select_texts(docs)

    def encode_partition(batches: Slices) -> Iterator[list]:
        file_offset = 0
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"])
            token_ids = pa.LargeListArray.from_arrays(bounds, ids)
            yield [
                batch["doc_id"],
                batch["file_no"],
                file_offset + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]
            file_offset += len(ids)

    num_files = min(layout.files or task_count(texts), MAX_FILES)
    ordered = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encoded = map_partitions(
        ordered.withColumn("file_no", F.spark_partition_id()),
        encode_partition,
        _TOKENS_SCHEMA,
    )
    stored = write_parquet(encoded, f"{path}/tokens", layout.writer_options())
    file_stats = stored.groupBy("file_no").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("file_tokens"),
    )
    tokens_before = F.sum("file_tokens").over(Window.orderBy("file_no")) - F.col(
        "file_tokens"
    )
    write_parquet(
        file_stats.withColumn("tokens_before", tokens_before), f"{path}/manifest"
    )
    return TokenStore(docs.sparkSession, path)
