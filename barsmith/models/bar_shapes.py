"""K-means clustering of bar shapes by the position of open and close within the low-high range."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY
from barsmith.operators.history import sound_bars
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import materialize

LEVELS = ("open_level", "close_level")
# A uniform grid over the unit square. Every iteration lowers the cost, so the result is never worse than this grid.
INITIAL_CENTROIDS = tuple(
    (x, y) for x in (1 / 8, 3 / 8, 5 / 8, 7 / 8) for y in (1 / 4, 3 / 4)
)

_CELLS_PER_SIDE = 64
_WARM_UP_STEPS = 100
_MIN_IMPROVEMENT = 0.002


def build_shape_features(history: DataFrame) -> DataFrame:
    """Normalize the open and close of each valid, non-flat bar to the range from its low (0) to its high (1)."""
    low = F.col("low_price")
    price_range = F.col("high_price") - F.col("low_price")
    levels = (
        ((F.col(name.replace("level", "price")) - low) / price_range).alias(name)
        for name in LEVELS
    )
    return sound_bars(history).where(price_range > 0).select(*BAR_KEY, *levels)


def cluster_shapes(history: DataFrame, output: str) -> DataFrame:
    """Fit and save eight ``centres`` (one per distinct shape if there are fewer) and assign each bar to a cluster."""
    shapes = materialize(build_shape_features(history), "bar-shapes")
    centroids = _refine_centroids(shapes, _warm_start_centroids(shapes))
    lookup = F.array(
        *(
            _centroid_literal(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        )
    )
    write_snapshot(
        history.sparkSession.range(1, numPartitions=1).select(F.inline(lookup)),
        f"{output}/centres",
    )
    return shapes.withColumn(
        "centre", lookup[_find_nearest_centroid(centroids)["cluster_id"]]
    ).select(*shapes.columns, "centre.*")


def _centroid_literal(cluster_id: int, centroid: tuple[float, float]) -> Column:
    names = ("cluster_id", "centre_open", "centre_close")
    return F.struct(
        *(
            F.lit(value).alias(name)
            for value, name in zip((cluster_id, *centroid), names, strict=True)
        )
    )


def _find_nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""
    x, y = map(F.col, LEVELS)
    candidates = (
        F.struct(
            ((x - cx) * (x - cx) + (y - cy) * (y - cy)).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, (cx, cy) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _warm_start_centroids(shapes: DataFrame) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on a fixed-size histogram, which avoids nearly all full scans of the bars."""
    bin_keys = (F.floor(F.col(name) * _CELLS_PER_SIDE) for name in LEVELS)
    histogram = (
        shapes.groupBy(*bin_keys).agg(*map(F.avg, LEVELS), F.count("*")).collect()
    )
    bins = np.array(sorted(histogram), dtype=float).reshape(-1, 5)
    points = bins[:, 2:4]
    weights = bins[:, 4]
    centroids = np.array(INITIAL_CENTROIDS)
    for _ in range(_WARM_UP_STEPS):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        previous_centroids = centroids.copy()
        for label in np.unique(labels):
            centroids[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
        if np.array_equal(previous_centroids, centroids):
            break
    return [tuple(centroid) for centroid in centroids.tolist()]


def _refine_centroids(
    shapes: DataFrame, centroids: list[tuple[float, float]]
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on all bars until convergence, reseeding empty clusters with distant points."""
    # Clamp to [min, max] so that rounding error cannot shift the mean of identical shapes.
    mean = F.array(
        *(F.least(F.greatest(F.avg(name), F.min(name)), F.max(name)) for name in LEVELS)
    )
    while True:
        clusters = (
            shapes.select(*LEVELS, _find_nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster_id")
            .agg(
                F.count("*").alias("size"),
                F.sum("nearest.distance").alias("cost"),
                mean.alias("mean"),
                F.array(*(F.max_by(name, "nearest.distance") for name in LEVELS)).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        empty_ids = sorted(
            set(range(len(centroids))) - {cluster.cluster_id for cluster in clusters}
        )
        splittable = sorted(
            (cluster for cluster in clusters if cluster.cost > 0),
            key=lambda cluster: -cluster.cost,
        )
        improvement = sum(
            c.size * np.sum(np.subtract(c.mean, centroids[c.cluster_id]) ** 2)
            for c in clusters
        )
        if empty_ids and splittable:
            updates = {
                cluster_id: cluster.farthest
                for cluster_id, cluster in zip(empty_ids, splittable, strict=False)
            }
        elif improvement > _MIN_IMPROVEMENT * sum(cluster.cost for cluster in clusters):
            updates = {cluster.cluster_id: cluster.mean for cluster in clusters}
        else:
            return [
                centroid
                for cluster_id, centroid in enumerate(centroids)
                if cluster_id not in empty_ids
            ] or centroids
        centroids = [
            tuple(updates.get(cluster_id, centroid))
            for cluster_id, centroid in enumerate(centroids)
        ]
