"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded as
h = tanh(W x), where x is its feature vector plus one extra input: the sum of the learned weights of
its hashed words. Its attention is a softmax, over the bag, of w . (tanh(V h) * sigmoid(U h)). The
score is a logistic function of the attention-weighted mean of h.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from labtrail.llm.blocks import lengths_to_offsets
from labtrail.llm.passages import WORD_BUCKETS

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.999
_EPSILON = 1e-8
# Keeps the sum of a passage's word weights on the same scale as its features.
_WORD_SCALE = 1 / 16


@dataclass(frozen=True)
class Training:
    """Network and optimizer hyperparameters."""

    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 800
    # A mini-batch has `batch_bags` bags, or fewer if it reaches `batch_passages` passages first.
    batch_bags: int = 64
    batch_passages: int = 2_048
    learning_rate: float = 0.02
    weight_decay: float = 2e-4
    # Stronger regularization, so a word only gains weight if it predicts many documents' labels.
    word_decay: float = 2e-3
    seed: int = 0

    def decay(self, layer: str) -> float:
        """Return a layer's weight decay. Attention has none, or it would flatten before it learns."""
        dense_decay = dict.fromkeys(("encode", "classify"), self.weight_decay)
        return (dense_decay | {"words": self.word_decay}).get(layer, 0.0)


class Pass(NamedTuple):
    """Forward-pass activations for a batch of bags. The first five have one row per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A weight matrix per layer, with biases in the last row, plus the `words` weight vector."""

    layers: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, num_features: int, config: Training, log_odds: float = 0.0
    ) -> Self:
        """Create a randomly initialized network that predicts `log_odds` for every bag."""
        hidden_dim = config.hidden_units
        attention_dim = config.attention_units
        shapes = {
            "encode": (num_features + 1, hidden_dim),
            "signal": (hidden_dim, attention_dim),
            "gate": (hidden_dim, attention_dim),
            "attend": (attention_dim, 1),
        }
        rng = np.random.default_rng(config.seed)
        layers = {
            name: np.vstack(
                [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
            )
            for name, (fan_in, fan_out) in shapes.items()
        }
        layers["classify"] = np.vstack([np.zeros((hidden_dim, 1)), [log_odds]])
        return cls(layers | {"words": np.zeros(WORD_BUCKETS)})

    @classmethod
    def fit(
        cls, bags: Sequence[np.ndarray], labels: np.ndarray, config: Training
    ) -> Self:
        """Minimize bag-level log loss with Adam, decaying the learning rate linearly to zero."""
        model = cls.untrained(bags[0]["features"].shape[1], config)
        moment1 = dict.fromkeys(model.layers, 0.0)
        moment2 = dict.fromkeys(model.layers, 0.0)
        rng = np.random.default_rng(config.seed)
        sizes = np.array([len(bag) for bag in bags])
        all_passages = np.concatenate(bags)
        offsets = lengths_to_offsets(sizes)
        for step in range(1, config.steps + 1):
            batch = rng.choice(
                len(bags), min(config.batch_bags, len(bags)), replace=False
            )
            batch = batch[lengths_to_offsets(sizes[batch])[:-1] < config.batch_passages]
            indices = [
                np.arange(offsets[bag_idx], offsets[bag_idx + 1]) for bag_idx in batch
            ]
            passages = all_passages.take(np.concatenate(indices))
            gradients = model.gradients(
                passages, lengths_to_offsets(sizes[batch]), labels[batch]
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            lr *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            for name, weights in model.layers.items():
                gradient = gradients[name] + config.decay(name) * weights
                moment1[name] += (1 - _MOMENTUM) * (gradient - moment1[name])
                moment2[name] += (1 - _SQUARE_MOMENTUM) * (gradient**2 - moment2[name])
                weights -= lr * moment1[name] / (np.sqrt(moment2[name]) + _EPSILON)
        return model

    def run(self, passages: np.ndarray, offsets: np.ndarray) -> Pass:
        """Run the forward pass on `passages`, which `offsets` splits into non-empty bags."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        word_scores = _WORD_SCALE * self.layers["words"].take(passages["words"]).sum(
            axis=1
        )
        inputs = np.column_stack([passages["features"], word_scores])
        encoded = np.tanh(self._apply("encode", inputs))
        signal = np.tanh(self._apply("signal", encoded))
        gate = _sigmoid(self._apply("gate", encoded))
        logits = self._apply("attend", signal * gate)
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes, axis=0)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), sizes, axis=0
        )
        pooled = np.add.reduceat(attention * encoded, starts)
        scores = _sigmoid(self._apply("classify", pooled))[:, 0]
        return Pass(inputs, encoded, signal, gate, attention, pooled, scores)

    def gradients(
        self, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean log loss over the bags and return each layer's gradient."""
        inputs, encoded, signal, gate, attention, pooled, scores = self.run(
            passages, offsets
        )
        bag_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
        d_classify = ((scores - labels) / len(labels))[:, None]
        d_pooled = self._back("classify", d_classify)[bag_ids]
        d_attend = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1, keepdims=True
        )
        d_gated = self._back("attend", d_attend)
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_via_attention = self._back("signal", d_signal) + self._back("gate", d_gate)
        d_encode = (attention * d_pooled + d_via_attention) * (1 - encoded**2)
        inputs_and_deltas = {
            "encode": (inputs, d_encode),
            "signal": (encoded, d_signal),
            "gate": (encoded, d_gate),
            "attend": (signal * gate, d_attend),
            "classify": (pooled, d_classify),
        }
        words = passages["words"]
        d_word_sum = _WORD_SCALE * self._back("encode", d_encode)[:, -1]
        d_words = np.bincount(
            words.ravel(), np.repeat(d_word_sum, words.shape[1]), WORD_BUCKETS
        )
        d_words[0] = 0
        return {"words": d_words} | {
            name: np.vstack([layer_inputs.T @ deltas, deltas.sum(axis=0)])
            for name, (layer_inputs, deltas) in inputs_and_deltas.items()
        }

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[layer][:-1] + self.layers[layer][-1]

    def _back(self, layer: str, deltas: np.ndarray) -> np.ndarray:
        return deltas @ self.layers[layer][:-1].T


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
