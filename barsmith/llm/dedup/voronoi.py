"""Voronoi partitioning in Jaccard space, and a recursive similarity join for regions that fit in a single task.

Based on Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008). A region consists of *probes*, the documents to
find matches for, and *targets*, a candidate set that contains every match of those probes.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from barsmith.llm.dedup.shingles import ShingleSimilarity, jaccard_distances

# Splitting replicates targets, so only split if at most this fraction of the region's comparisons remains.
MAX_SPLIT_COST_RATIO = 0.75
# Absorbs floating-point error in distances, always erring toward more comparisons.
TOLERANCE = 1e-9


def get_candidate_cell_mask(pivot_distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of the Voronoi cells that may contain a match for each document.

    If x is within ``radius`` of a y whose nearest pivot is q, then d(x, q) <= d(y, q) + radius <= d(y, p) + radius
    <= d(x, p) + 2 radius for every pivot p, by the triangle inequality.
    """
    return (
        pivot_distances
        <= pivot_distances.min(axis=1, keepdims=True) + 2 * radius + TOLERANCE
    )


def join_region(
    sets: Sequence[np.ndarray],
    probes: np.ndarray,
    targets: np.ndarray,
    similarity: ShingleSimilarity,
    pivot_count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (probes, targets, matches) such that every matching pair appears in exactly one block.

    ``probes`` and ``targets`` are indices into ``sets``. Falls back to an all-pairs comparison if the region has no
    more probes than pivots, or if its documents are too close together for the pivots to separate.
    """
    probe_sets = [sets[probe] for probe in probes]
    target_sets = [sets[target] for target in targets]
    if len(probes) > pivot_count and len(targets):
        pivots = [
            probe_sets[index]
            for index in np.linspace(0, len(probes) - 1, pivot_count).astype(int)
        ]
        probe_dists, target_dists = np.split(
            jaccard_distances(pivots, probe_sets + target_sets).T, [len(probes)]
        )
        cells = probe_dists.argmin(axis=1)
        cell_radii = np.zeros(pivot_count)
        np.maximum.at(cell_radii, cells, probe_dists.min(axis=1))
        # A match's distance to the pivot is also bounded by that of the cell's furthest probe plus the join radius.
        in_range = target_dists <= cell_radii + similarity.radius + TOLERANCE
        candidates = get_candidate_cell_mask(target_dists, similarity.radius) & in_range
        if candidates.sum(axis=0)[cells].sum() <= MAX_SPLIT_COST_RATIO * len(
            probes
        ) * len(targets):
            for cell in np.unique(cells):
                yield from join_region(
                    sets,
                    probes[cells == cell],
                    targets[candidates[:, cell]],
                    similarity,
                    pivot_count,
                )
            return
    yield probes, targets, similarity.links(probe_sets, target_sets)


def find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
