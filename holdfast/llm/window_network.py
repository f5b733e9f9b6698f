"""A small neural network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """A softmax classifier with one ReLU layer over the embeddings of `radius` tokens per side.

    Parameters are stored in one flat vector so that replicas trained by tasks can be averaged.
    """

    n_inputs: int
    n_classes: int
    radius: int
    embedding_size: int
    hidden_size: int

    def initial(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict `class_priors` regardless of context."""
        size = sum(map(math.prod, self._shapes))
        parameters = np.random.default_rng(0).normal(0, 0.2, size).astype(np.float32)
        *_, w_output, b_output = self._layers(parameters)
        w_output[:], b_output[:] = 0, np.log(class_priors)
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the target class for each row of context ids."""
        logits = self._forward(parameters, contexts)[-1]
        return logits[np.arange(len(labels)), labels] - np.log(
            np.exp(logits).sum(axis=1)
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        embeddings, w_hidden, _, w_output, _ = self._layers(parameters)
        inputs, activations, logits = self._forward(parameters, contexts)
        grad_logits = np.exp(logits)
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_hidden = grad_logits @ w_output.T * (activations > 0)
        flat_indices = contexts[:, :, None] * self.embedding_size + np.arange(
            self.embedding_size
        )
        gradients = [
            np.bincount(
                flat_indices.ravel(),
                (grad_hidden @ w_hidden.T).ravel(),
                embeddings.size,
            ),
            *((inputs.T @ grad_hidden).ravel(), grad_hidden.sum(axis=0)),
            *((activations.T @ grad_logits).ravel(), grad_logits.sum(axis=0)),
        ]
        return np.concatenate(gradients, dtype=parameters.dtype) / len(labels)

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_inputs, self.embedding_size),
            *(
                (2 * self.radius * self.embedding_size, self.hidden_size),
                (self.hidden_size,),
            ),
            *((self.hidden_size, self.n_classes), (self.n_classes,)),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _forward(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers(parameters)
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), len(w_hidden))
        activations = np.maximum(inputs @ w_hidden + b_hidden, 0)
        logits = activations @ w_output
        logits += b_output
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, activations, logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with the paper's default decay rates."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters.copy()
        self._rate, self._steps = learning_rate, 0
        self._mean, self._square = np.zeros((2, len(parameters)), parameters.dtype)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # Add an epsilon so the moments of unused embeddings don't decay into slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)
