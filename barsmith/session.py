"""Spark session setup for command-line jobs, and context managers for temporary settings and caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark defaults to legacy INT96 Parquet timestamps, which take twice as long to write and have no statistics.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder that leaves master, memory and shuffle sizing to ``spark-submit``. Results do not depend on it."""
    return (
        SparkSession.builder.appName(app_name).config(
            "spark.sql.session.timeZone", "UTC"
        )
        # Capturing a column expression's Python call site costs more than building it, and recurs every micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is preserved, so partitions are recomputed after executor loss."""
    # Without this, AQE cannot coalesce small shuffle partitions in a cached plan, and each becomes an output file.
    with session_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
