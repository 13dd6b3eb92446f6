"""Selection of terms that discriminate one document class from the rest, and a linear classifier over them.

A *term* is either a normalised word or a stem such as ``insu*``, which matches every word with that prefix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import (
    lengths_to_bounds,
    map_slices,
    get_run_indices_and_positions,
)
from barsmith.llm.filters.labels import sigmoid
from barsmith.llm.words import split_normalized_words, sorted_unique

STEM_LENGTHS = (4, 5)
# Minimum precision (over distinct texts) and support (in positive documents) for a term to be discriminative.
LEAST_PRECISION, LEAST_DOCUMENTS = 0.8, 1.5

_L1, _L2, _SETTLED = 0.1, 0.02, 1e-3


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length. A stem is null if the word is too short."""
    words = words.cast(pa.string())

    def extract_stems(size: int) -> pa.Array:
        return pc.if_else(
            pc.less(pc.utf8_length(words), size),
            None,
            pc.utf8_replace_slice(words, size, 1 << 30, "*"),
        )

    return [words, *map(extract_stems, STEM_LENGTHS)]


def _distinct_pairs(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_unique((text_idx << 32 | codes)[codes >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def find_terms(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``texts`` and ``terms`` of every distinct (text, term) match, ordered by text."""
    words = split_normalized_words(texts)
    vocab = pa.array(terms, pa.string())
    codes = np.array(
        [
            pc.index_in(forms, vocab).fill_null(-1)
            for forms in _extract_terms(words.distinct)
        ],
        np.int64,
    )
    hits = np.flatnonzero((codes.max(axis=0) >= 0)[words.codes])
    return _distinct_pairs(
        np.searchsorted(words.bounds, hits, "right") - 1, codes[:, words.codes[hits]]
    )


@dataclass(frozen=True)
class TermEvidence:
    """Discriminative ``terms``, ranked best first, with a posting list of example indices for each in ``holders``.

    An example is a distinct text. ``targets`` holds the mean target of its documents and ``copies`` their count.
    """

    terms: list[str]
    holders: list[np.ndarray]
    targets: np.ndarray
    copies: np.ndarray


def collect_term_evidence(examples: DataFrame) -> TermEvidence:
    """Collect term statistics from a bounded sample of ``doc_id``, ``text`` and ``target`` (the class probability).

    All discriminative terms are kept. Duplicate texts count once toward a term's precision and rank, so common words in
    a heavily duplicated text do not appear predictive. Duplicates do count toward support, so that text can still be
    learned.
    """
    deduplicated = examples.groupBy(F.sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id"),
        F.avg("target").alias("target"),
        F.count("*").alias("copies"),
    )
    texts = examples.drop("target").join(
        F.broadcast(deduplicated.select("doc_id", "target", "copies")), "doc_id"
    )

    def count_terms(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        targets = batch["target"].to_numpy()
        terms = pa.concat_arrays(_extract_terms(words.distinct)).dictionary_encode()
        codes = (
            terms.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        )
        text_idx, term_idx = _distinct_pairs(
            get_run_indices_and_positions(words.bounds)[0], codes[:, words.codes]
        )
        support = np.bincount(
            term_idx, (targets * batch["copies"].to_numpy())[text_idx]
        )
        return [
            terms.dictionary,
            np.bincount(term_idx),
            np.bincount(term_idx, targets[text_idx]),
            support,
        ]

    counts = map_slices(
        texts, count_terms, "term string, texts long, in_class double, support double"
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "in_class", "support"))
    )
    margin = F.col("in_class") - LEAST_PRECISION * F.col("texts")
    discriminative = totals.where((F.col("support") >= LEAST_DOCUMENTS) & (margin >= 0))
    scores = discriminative.select("term", F.round(margin, 6).alias("merit")).toArrow()
    terms = scores.sort_by([("merit", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()

    def match_terms(batch: pa.RecordBatch) -> list:
        text_idx, term_idx = find_terms(batch["text"], terms)
        per_text = pa.LargeListArray.from_arrays(
            lengths_to_bounds(np.bincount(text_idx, minlength=len(batch))), term_idx
        )
        return [batch["doc_id"], batch["target"], batch["copies"], per_text]

    matches = map_slices(
        texts, match_terms, "doc_id long, target double, copies long, found array<int>"
    )
    table = matches.toArrow().sort_by("doc_id")
    text_idx = pc.list_parent_indices(table["found"]).to_numpy()
    term_idx = pc.list_flatten(table["found"]).to_numpy()
    end_offsets = np.cumsum(np.bincount(term_idx, minlength=len(terms)))
    postings = np.split(text_idx[np.argsort(term_idx, kind="stable")], end_offsets)[:-1]
    return TermEvidence(
        terms, postings, table["target"].to_numpy(), table["copies"].to_numpy()
    )


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic model over term presence: a text's log odds are the bias plus the weights of the terms it contains."""

    weights: dict[str, float]
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx = find_terms(texts, list(self.weights))
        weights = np.fromiter(self.weights.values(), np.float64)
        return sigmoid(self.bias + np.bincount(text_idx, weights[term_idx], len(texts)))


def fit_linear_classifier(evidence: TermEvidence) -> LinearClassifier:
    """Fit elastic-net logistic regression on soft targets, running coordinate descent until the loss converges.

    Term weights are non-negative, so surrounding a passage with benign text never lowers its score. Top-ranked terms
    are updated first, leaving no residual for words that merely co-occur with them.
    """
    targets = evidence.targets
    columns = [np.arange(len(targets)), *evidence.holders]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(targets))
    loss = np.inf
    while True:
        for column_idx, rows in enumerate(columns):
            predicted = sigmoid(logits[rows])
            is_term = column_idx > 0
            gradient = (
                (predicted - targets[rows]).sum()
                + _L2 * weights[column_idx]
                + _L1 * is_term
            )
            step = min(1.0, max(-1.0, -gradient / (predicted @ (1 - predicted) + _L2)))
            step = max(step, -weights[column_idx]) if is_term else step
            weights[column_idx] += step
            logits[rows] += step
        penalty = _L1 * weights[1:].sum() + _L2 / 2 * weights @ weights
        previous_loss = loss
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + penalty
        if previous_loss - loss <= _SETTLED * loss:
            active = {
                term: weight
                for term, weight in zip(
                    evidence.terms, weights[1:].tolist(), strict=True
                )
                if weight
            }
            return LinearClassifier(active, float(weights[0]))
