"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.skew import salted_join
from barsmith.staging import materialize, workspace


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum node of its component as ``root``.

    Roots themselves get no row. Each step shortens all paths at once, so even long chains converge quickly, and its
    result is written to shared storage. Joins are salted to handle skew, since one node may appear in most edges.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with workspace(edges.sparkSession, "links") as stage:
        directed_edges = stage(
            directed_edges.where(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(directed_edges):
            directed_edges = stage(_large_star(stage(_small_star(directed_edges))))
        return materialize(directed_edges, "roots")


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = salted_join(edges, _min_root_per_node(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, _min_root_per_node(edges, "node"), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
