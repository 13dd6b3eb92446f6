"""Convert between text files and numbered lines (``file_name``, ``line_no``, ``line_text``).

A file may be stored whole or as consecutive part files in a ``file_name=<name>/`` partition folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.folders import Folder
from barsmith.staging import broadcast_if_small, materialize

_SPLIT_KEY = ("file_name", "part", "split_start")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number the lines of every file in ``folder`` without forcing a whole file into one task.

    Lines are numbered within each input split, and a first pass counts them to find each split's starting line.
    They are materialized between the passes because two scans may split the files differently.
    """
    is_partitioned = any(
        name.startswith("file_name=") for name in Folder(spark, folder).names()
    )
    schema = "value string, file_name string" if is_partitioned else "value string"
    source_file = F.col("_metadata.file_name")
    lines_df = (
        spark.read.schema(schema)
        .text(folder, lineSep="\n")
        .select(
            (
                F.coalesce("file_name", F.lit(""))
                if is_partitioned
                else _decode_file_name(source_file)
            ).alias("file_name"),
            source_file.alias("part"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
        )
    )
    lines_df = materialize(lines_df, "file-lines")
    file_window = Window.partitionBy("file_name").orderBy(
        F.length("part"), "part", "split_start"
    )
    preceding_line_count = F.sum("line_count").over(file_window) - F.col("line_count")
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("line_count"))
        .select(
            *_SPLIT_KEY, (preceding_line_count + 1 - F.col("first_id")).alias("shift")
        )
    )
    joined_df = lines_df.join(
        broadcast_if_small(splits_df, "file-splits"), list(_SPLIT_KEY), "left"
    )
    return joined_df.select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Restore files from an archive table of their lines into a new folder. Large files are split into part files."""
    (
        lines_df.dropDuplicates(["file_name", "line_no"])
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(folder, lineSep="\n")
    )


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a URI-encoded name from file metadata, preserving plus signs that ``url_decode`` would turn into spaces."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
