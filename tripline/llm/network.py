"""Two-layer binary classifier calibrated with temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np

CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.2, 20, 201)
BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, one ReLU hidden layer and one temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's standardised inputs, hidden activations and uncalibrated logit."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.layers(features)[-1] / self.temperature)


def _gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    inputs, hidden, logits = network.layers(features)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
    return {
        "hidden_weights": inputs.T @ hidden_grads
        + WEIGHT_DECAY * network.hidden_weights,
        "hidden_bias": hidden_grads.sum(axis=0),
        "output_weights": logit_grads @ hidden + WEIGHT_DECAY * network.output_weights,
        "output_bias": logit_grads.sum(keepdims=True),
    }


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Platt's soft targets prevent it from tending to 0 when every prediction is correct.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return TEMPERATURES[
        (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1).argmin()
    ]


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    units: int = 32,
    steps: int = 1500,
    seed: int = 0,
) -> Network:
    """Train with Adam, holding out every fifth row for calibration.

    With no training data, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, units))
    initial_params = hidden_weights, np.zeros(units), np.zeros(units), np.zeros(1)
    network = Network(np.zeros(num_features), np.ones(num_features), *initial_params)
    if not len(labels):
        return network
    holdout_mask = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~holdout_mask)
    network = replace(
        network, centre=features.mean(axis=0), scale=features.std(axis=0) + 0.01
    )
    first_moment, second_moment = {}, {}
    for step in range(1, steps + 1):
        batch_indices = rng.choice(train_indices, BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in _gradients(
            network, features[batch_indices], labels[batch_indices]
        ).items():
            first_moment[name] = 0.9 * first_moment.get(name, 0) + 0.1 * gradient
            second_moment[name] = (
                0.999 * second_moment.get(name, 0) + 0.001 * gradient**2
            )
            getattr(network, name)[:] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    if not holdout_mask.any():
        return network
    logits = network.layers(features[holdout_mask])[-1]
    return replace(network, temperature=best_temperature(logits, labels[holdout_mask]))
