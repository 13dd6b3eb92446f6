"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from barsmith.llm.filters.labels import sigmoid

# One in this many examples is held out from training and used to fit the temperature.
CALIBRATION_ONE_IN = 5

_STEPS = 1500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.standardized(features) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, targets: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> Network:
    """Train and calibrate a network, deterministically for a given row order. With no rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    feature_count = features.shape[1]
    features = features.astype(np.float64)
    scaling_data = features if len(targets) else np.zeros((1, feature_count))
    mean = scaling_data.mean(axis=0)
    std = scaling_data.std(axis=0)
    hidden_weights = rng.normal(0, feature_count**-0.5, (feature_count, hidden_units))
    network = Network(
        mean,
        std + 1e-3,
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    )
    calibration_idx, train_idx = np.split(
        rng.permutation(len(targets)), [len(targets) // CALIBRATION_ONE_IN]
    )
    if len(train_idx):
        _train_with_adam(network, features[train_idx], targets[train_idx], rng)
    if len(calibration_idx):
        logits = network.logits(features[calibration_idx])
        return replace(
            network, temperature=fit_temperature(logits, targets[calibration_idx])
        )
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's soft targets keep it finite on separable data."""
    positives = targets.sum()
    soft_targets = np.where(
        targets > 0,
        (positives + 1) / (positives + 2),
        1 / (len(targets) - positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - soft_targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    network: Network,
    features: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the network in place on log loss, using Adam with a learning rate that decays linearly to zero."""
    parameters = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(targets), size=_BATCH_ROWS)
        hidden = network.hidden(features[batch])
        errors = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - targets[batch]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            network.standardized(features[batch]).T @ hidden_errors
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * network.output_weights,
            errors.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
