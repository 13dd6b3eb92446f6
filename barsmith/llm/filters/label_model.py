"""A generative label model that converts votes into probabilistic labels (Ratner et al., NeurIPS 2016).

Given the latent label, each voter (labelling function) depends on at most one other, so correlated voters are not
double-counted. Expectation maximisation estimates the vote rates and the dependency structure, a Chow-Liu tree, from
vote pattern counts alone. Known labels, if any, anchor the fit: all unlabelled documents are used, but down-weighted
so that the model cannot mistake an entire subgroup of positives for correlated voter errors (Nigam et al., 2000).
"""

from dataclasses import dataclass

import numpy as np

from barsmith.llm.filters.labels import sigmoid

# Bounds the number of distinct vote patterns collected to the driver.
MAX_VOTERS = 20

# Prior pseudo-counts, indexed by label and then vote. Assumes that voters rarely flag clean text.
_PRIOR_COUNTS = np.array([[1.9, 0.1], [1.0, 1.0]])
_CONVERGENCE_TOLERANCE = 1e-7
# If there are labels, total unlabelled weight is capped at this fraction of their count, or at the minimum if larger.
_UNLABELLED_SHARE = 0.2
_LEAST_UNLABELLED_WEIGHT = 200


@dataclass(frozen=True)
class LabelModel:
    """``rates[label, voter, parent vote]`` is the probability of a positive vote. The first voter has no parent."""

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    # Each voter's precision, and the correlations between voters conditional on the label.
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_clean, log_toxic = self.log_joint(_unpack_bits(patterns, len(self.parents)))
        return sigmoid(log_toxic - log_clean)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_priors = np.log([[1 - self.prevalence], [self.prevalence]])
        return log_priors + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, voter_count: int
) -> LabelModel:
    """Fit the model to document ``counts`` per vote pattern and label. A NaN label means unlabelled."""
    votes = _unpack_bits(patterns, voter_count)
    is_unlabelled = np.isnan(labels)
    if labelled_count := counts[~is_unlabelled].sum():
        max_weight = max(_LEAST_UNLABELLED_WEIGHT, _UNLABELLED_SHARE * labelled_count)
        counts = np.where(
            is_unlabelled,
            counts * max_weight / max(max_weight, counts[is_unlabelled].sum()),
            counts,
        )
    posteriors = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)
    log_likelihood = -np.inf
    while True:
        model = _maximize_likelihood(
            votes, counts * np.array([1 - posteriors, posteriors])
        )
        log_clean, log_toxic = model.log_joint(votes)
        posteriors = np.where(is_unlabelled, sigmoid(log_toxic - log_clean), labels)
        log_p = np.where(
            is_unlabelled,
            np.logaddexp(log_clean, log_toxic),
            np.where(labels == 1, log_toxic, log_clean),
        )
        previous = log_likelihood
        log_likelihood = counts @ log_p
        if log_likelihood - previous <= _CONVERGENCE_TOLERANCE * abs(log_likelihood):
            return model


def _unpack_bits(patterns: np.ndarray, width: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(width) & 1).astype(np.int8)


def _maximize_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where ``weights[label]`` is each pattern's expected number of documents with that label."""
    voters = np.arange(votes.shape[1])
    one_hot = np.array([1 - votes, votes], np.float32)
    # Document counts indexed by [label, voter, other voter, other voter's vote, voter's vote].
    joint = np.einsum("yn,anj,bni->yijab", weights, one_hot, one_hot, optimize=True)
    marginal = joint[:, :, 0].sum(axis=2)
    expected = np.einsum(
        "yja,yib,y->yijab",
        marginal,
        marginal,
        1 / _clip_to_epsilon(weights.sum(axis=1)),
    )
    mutual_info = (
        joint * np.log(_clip_to_epsilon(joint) / _clip_to_epsilon(expected))
    ).sum(axis=(0, 3, 4))
    parents = _build_max_spanning_tree(mutual_info)

    smoothed = marginal + _PRIOR_COUNTS[:, None]
    marginal_rates = smoothed[..., 1:] / smoothed.sum(axis=2, keepdims=True)
    parent_joint = joint[:, voters, parents] * (voters > 0)[:, None, None]
    covariances = (joint - expected)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(_clip_to_epsilon(covariances.diagonal()))
    return LabelModel(
        prevalence=float((weights[1].sum() + 1) / (weights.sum() + 2)),
        parents=parents,
        rates=(parent_joint[..., 1] + marginal_rates) / (parent_joint.sum(axis=3) + 1),
        accuracies=smoothed[1, :, 1] / smoothed[..., 1].sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.int64)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(~in_tree, in_tree), edge_weights, -np.inf)
        child, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _clip_to_epsilon(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 1e-12)
