"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdamW training and cross-validated calibration."""

    hidden_units: int = 32
    steps: int = 1_500
    batch_size: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.3
    calibration_folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.scale
        return (
            np.maximum(inputs @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_with_adam(
    features: np.ndarray, targets: np.ndarray, config: TrainingConfig
) -> Network:
    rng, (num_examples, num_features) = (
        np.random.default_rng(config.seed),
        features.shape,
    )
    prior_odds = (targets.sum() + 1) / (num_examples - targets.sum() + 1)
    params = hidden_weights, hidden_bias, output_weights, output_bias = (
        rng.normal(0, 1 / np.sqrt(num_features), (num_features, config.hidden_units)),
        np.zeros(config.hidden_units),
        np.zeros(config.hidden_units),
        np.log([prior_odds]),
    )
    if num_examples == 0 or np.ptp(targets) == 0:
        return Network(np.zeros(num_features), np.ones(num_features), params)

    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    standardised = (features - centre) / scale
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    decays = config.weight_decay, 0, config.weight_decay, 0
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(num_examples, size=config.batch_size)
        inputs = standardised[batch_indices]
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        logit_grad = (
            _sigmoid(hidden @ output_weights + output_bias) - targets[batch_indices]
        ) / len(batch_indices)
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for param, gradient, (exp_avg, exp_avg_sq), decay in zip(
            params, gradients, moments, decays
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + decay * param)
    return Network(centre, scale, params)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits.

    Targets are smoothed as in Platt (1999) to avoid overconfidence on separable data.
    """
    positives = targets.sum()
    negatives = len(targets) - targets.sum()
    smoothed = targets * (positives + 1) / (positives + 2) + (1 - targets) / (
        negatives + 2
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(np.logaddexp(0, scaled) - smoothed * scaled)

    return float(min(np.geomspace(0.25, 16, 121), key=log_loss))


def train_network(
    features: np.ndarray, targets: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Train on targets in [0, 1], then fit the temperature on out-of-fold predictions.

    With no examples or only one class, the network always predicts the smoothed positive rate.
    """
    network = _fit_with_adam(features, targets, config)
    if len(targets) < config.calibration_folds or np.ptp(targets) == 0:
        return network
    folds = np.arange(len(targets)) % config.calibration_folds
    held_out_logits = np.zeros(len(targets))
    for fold in range(config.calibration_folds):
        is_train = folds != fold
        held_out_logits[~is_train] = _fit_with_adam(
            features[is_train], targets[is_train], config
        ).logits(features[~is_train])
    return replace(network, temperature=fit_temperature(held_out_logits, targets))
