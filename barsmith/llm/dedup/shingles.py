"""Word shingling and exact pairwise comparison of bounded batches of shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsmith.llm.batches import lengths_to_bounds, get_run_indices_and_positions
from barsmith.llm.words import (
    NON_SPACE_CLASSES,
    sorted_unique,
    split_words,
    hash_windows,
)

# Elements found in at least one in this many sets are counted by matrix multiplication, rarer ones by inverted index.
_DENSE_ONE_IN = 16


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two documents are *linked* if their ``words``-word shingle sets have Jaccard similarity of at least ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words yields one shingle,
    and a text with no words yields none. Shingles are stored as 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is from 1 to 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked documents."""
        return (100 - self.percent) / 100

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size shares with any linked set."""
        return -(-size * self.percent // 100)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts), NON_SPACE_CLASSES)
        # Zero-pad each text so that short texts still produce a full shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], self.words - 1), 0
        )
        shingles = hash_windows(padded, range(self.words)).view(np.int64)
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + np.arange(len(texts)) * (self.words - 1)
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        return [
            sorted_unique(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of the left-right pairs that meet the threshold, using exact integer arithmetic."""
        intersection, union = _intersection_and_union_sizes(left, right)
        return 100 * intersection >= self.percent * union


def jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise Jaccard distances between non-empty sets."""
    intersection, union = _intersection_and_union_sizes(left, right)
    return (union - intersection) / union


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Working memory is linear in the total size of the sets."""
    n_sets = len(left) + len(right)
    set_indices, _ = get_run_indices_and_positions(
        lengths_to_bounds([len(members) for members in (*left, *right)])
    )
    _, elements, frequencies = np.unique(
        np.concatenate([*left, *right]), return_inverse=True, return_counts=True
    )
    is_dense = frequencies * _DENSE_ONE_IN >= n_sets
    dense_mask = is_dense[elements]
    matrix = np.zeros(
        (n_sets, is_dense.sum()),
        np.float32 if len(frequencies) < 1 << 24 else np.float64,
    )
    matrix[set_indices[dense_mask], np.cumsum(is_dense)[elements[dense_mask]] - 1] = 1
    sizes = (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    if dense_mask.all():
        return sizes

    set_indices = set_indices[~dense_mask]
    elements = elements[~dense_mask]
    row_bounds = np.searchsorted(set_indices, np.arange(len(left) + 1))
    right_slice = slice(row_bounds[-1], None)
    postings = set_indices[right_slice][np.argsort(elements[right_slice])] - len(left)
    posting_bounds = lengths_to_bounds(
        np.bincount(elements[right_slice], minlength=len(frequencies))
    )
    for row, (start, stop) in enumerate(pairwise(row_bounds)):
        row_elements = elements[start:stop]
        run_indices, positions = get_run_indices_and_positions(
            lengths_to_bounds(
                posting_bounds[row_elements + 1] - posting_bounds[row_elements]
            )
        )
        sizes[row] += np.bincount(
            postings[posting_bounds[row_elements][run_indices] + positions],
            minlength=len(right),
        )
    return sizes


def _intersection_and_union_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    intersection = intersection_sizes(left, right)
    return (
        intersection,
        np.add.outer(*(np.fromiter(map(len, side), np.int64) for side in (left, right)))
        - intersection,
    )
