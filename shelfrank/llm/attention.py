"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018), with analytic gradients."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.ragged import Ragged

_ENCODING, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 600, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 3e-4


class _ForwardPass(NamedTuple):
    """Per-instance activations and per-bag outputs of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Scores bags, which are the rows of a ``Ragged`` of feature vectors. Bags must be non-empty."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, bags: Ragged, labels: np.ndarray, seed: int = 0) -> Self:
        """Minimise the bag-level log loss with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = bags.values.shape[1]
        shapes = {
            "encoder": (num_features, _ENCODING),
            "content": (_ENCODING, _ATTENTION),
            "gate": (_ENCODING, _ATTENTION),
            "attention": (_ATTENTION,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(_ENCODING),
            "head": np.zeros(_ENCODING),
            "head_bias": np.zeros(1),
        }
        feature_mean = bags.values.sum(axis=0, dtype=np.float32) / max(
            len(bags.values), 1
        )
        model = cls(
            feature_mean,
            {name: value.astype(np.float32) for name, value in weights.items()},
        )
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, _STEPS + 1 if len(bags) else 0):
            batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                gradient = gradient + _WEIGHT_DECAY * model.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def forward(self, bags: Ragged) -> _ForwardPass:
        """Encode each instance, pool each bag with gated attention, and score the pooled vectors."""
        weights = self.weights
        encoded = np.tanh(
            (bags.values - self.centre) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bags.starts), bags.lengths)
        )
        attention /= np.repeat(np.add.reduceat(attention, bags.starts), bags.lengths)
        pooled = np.add.reduceat(attention[:, None] * encoded, bags.starts)
        scores = _sigmoid(pooled @ weights["head"] + weights["head_bias"])
        return _ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight."""
        weights, bag_indices = self.weights, bags.owners()
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_head_logit = ((scores - labels) / len(bags)).astype(scores.dtype)
        d_pooled = d_head_logit[bag_indices, None] * weights["head"]
        d_attention_logit = attention * (
            (encoded - pooled[bag_indices]) * d_pooled
        ).sum(axis=1)
        d_product = d_attention_logit[:, None] * weights["attention"]
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": (bags.values - self.centre).T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attention_logit,
            "head": pooled.T @ d_head_logit,
            "head_bias": d_head_logit.sum(keepdims=True),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
