"""CSV exports for downstream consumers that do not use this library."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.folders import Folder, ManagedFolder

# Quote all fields to preserve empty, padded and multi-line values.
_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SCHEMA_FILE = "_schema"


def export_csv(df: DataFrame, parent_dir: str, name: str) -> DataFrame:
    """Overwrite ``parent_dir/name`` with ``df`` as CSV and read it back. All columns must be non-null strings.

    Files are written to a staging folder, which is renamed on completion. Any previous export is moved to a hidden
    sibling folder.
    """
    spark = df.sparkSession
    root = Folder(spark, parent_dir)
    staging_folder = ManagedFolder(spark, parent_dir, f"_{name}")
    if root.exists(name) and not root.exists(f"{name}/{_SCHEMA_FILE}"):
        raise FileExistsError(
            f"{root.path(name)} is not an export and will not be replaced"
        )
    df.write.options(**_CSV_OPTIONS).csv(staging_folder.path())
    staging_folder.write_text(_SCHEMA_FILE, df.schema.toNullable().toDDL())
    if root.exists(name):
        root.rename(name, f"{staging_folder.name}-superseded")
    root.rename(staging_folder.name, name)
    return read_export(spark, root.path(name))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(Folder(spark, path).read_text(_SCHEMA_FILE))
        .csv(path)
        .fillna("")
    )
