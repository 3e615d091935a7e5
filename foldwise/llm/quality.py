"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each document is split into overlapping chunks. The embedded bytes of each chunk pass through a convolution, max pooling
and a hidden layer to produce a logit, and the mean logit over all chunks determines the document's probability. The
model reads every byte and does not depend on a tokenizer or language.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foldwise.llm.batches import enumerate_groups, get_text_buffers
from foldwise.llm.classifiers import Adam, LabelledSample, TextClassifier, sigmoid

PADDING = 256
_CHUNKS_PER_BLOCK = 16


@dataclass(frozen=True)
class ByteConvNet:
    """Architecture and training hyperparameters. Training runs ``steps`` batches of ``batch_size`` whole documents."""

    chunk_bytes: int = 256
    overlap: int = 16
    embedding_size: int = 8
    filter_width: int = 4
    filters: int = 32
    hidden_units: int = 24
    steps: int = 400
    batch_size: int = 24
    learn_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.filter_width - 1 <= self.overlap < self.chunk_bytes:
            raise ValueError(
                "Chunks must overlap by at least the filter width less one, and by less than their size."
            )

    def fit(self, sample: LabelledSample) -> QualityModel:
        """Train by minimising log loss. If the sample lacks either class, the model predicts the smoothed label mean."""
        rng = np.random.default_rng(self.seed)
        model = QualityModel(self, self._initial_weights(rng, sample.log_odds))
        optimiser = Adam(model.weights)
        for step in range(self.steps if len(np.unique(sample.labels)) == 2 else 0):
            batch_indices = rng.integers(len(sample.labels), size=self.batch_size)
            gradients = model.gradients(
                sample.texts.take(batch_indices), sample.labels[batch_indices]
            )
            optimiser.step(gradients, self.learn_rate * (1 - step / self.steps))
        return model

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol matrix with one row per chunk, and the index of each chunk's source text.

        The last chunk is aligned with the end of its text, so only texts shorter than a chunk are padded. An empty text
        yields one chunk of padding.
        """
        data, offsets = get_text_buffers(texts)
        last_start = np.maximum(np.diff(offsets) - self.chunk_bytes, 0)
        stride = self.chunk_bytes - self.overlap
        text_indices, chunk_indices = enumerate_groups(-(-last_start // stride) + 1)
        starts = offsets[text_indices] + np.minimum(
            chunk_indices * stride, last_start[text_indices]
        )
        symbols = sliding_window_view(
            np.pad(data.astype(np.uint16), (0, self.chunk_bytes)), self.chunk_bytes
        )[starts]
        symbols[
            np.arange(self.chunk_bytes) >= (offsets[text_indices + 1] - starts)[:, None]
        ] = PADDING
        return symbols, text_indices

    def _initial_weights(
        self, rng: np.random.Generator, log_odds: float
    ) -> dict[str, np.ndarray]:
        patch_size = self.filter_width * self.embedding_size
        weights = {
            "embedding": rng.normal(0, 0.5, (PADDING + 1, self.embedding_size)),
            "filters": rng.normal(0, patch_size**-0.5, (patch_size, self.filters)),
            "filter_bias": np.full(self.filters, -1.0),
            "hidden": rng.normal(
                0, self.filters**-0.5, (self.filters, self.hidden_units)
            ),
            "hidden_bias": np.zeros(self.hidden_units),
            "output": np.zeros(self.hidden_units),
            "output_bias": np.array([log_odds]),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class QualityModel(TextClassifier):
    """A fitted ``ByteConvNet``."""

    network: ByteConvNet
    weights: dict[str, np.ndarray]

    def logits(self, texts: pa.Array) -> np.ndarray:
        symbols, text_indices = self.network.chunks(texts)
        return self._combine(self._hidden(self._pool(symbols, np.max)), text_indices)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss. In each chunk, only bytes selected by max pooling contribute."""
        weights, network = self.weights, self.network
        symbols, text_indices = network.chunks(texts)
        max_positions = self._pool(symbols, np.argmax)
        max_symbols = sliding_window_view(symbols, network.filter_width, 1)[
            np.arange(len(symbols))[:, None], max_positions
        ]
        patches = (
            weights["embedding"]
            .take(max_symbols, 0)
            .reshape(len(symbols), network.filters, -1)
        )
        pooled = np.einsum("cfp,pf->cf", patches, weights["filters"])
        hidden = self._hidden(pooled)

        grad_logits = (sigmoid(self._combine(hidden, text_indices)) - labels) / len(
            labels
        )
        grad_chunk_logits = (grad_logits / np.bincount(text_indices))[text_indices]
        grad_hidden = np.outer(grad_chunk_logits, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T
        # The embedding gradient only needs one sum per (symbol, filter, position within the filter).
        n_taps = network.filters * network.filter_width
        bin_indices = max_symbols.reshape(-1, n_taps).astype(
            np.intp
        ) * n_taps + np.arange(n_taps)
        grad_sums = np.bincount(
            bin_indices.ravel(),
            grad_pooled.repeat(network.filter_width),
            (PADDING + 1) * n_taps,
        )
        return {
            "embedding": grad_sums.reshape(PADDING + 1, -1)
            @ weights["filters"].T.reshape(-1, network.embedding_size),
            "filters": np.einsum(
                "cfp,cf->pf", patches, grad_pooled.astype(patches.dtype)
            ),
            "filter_bias": grad_pooled.sum(0),
            "hidden": (pooled + weights["filter_bias"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(0),
            "output": grad_chunk_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _pool(
        self, symbols: np.ndarray, reduce_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Convolve the chunks one block at a time, and reduce each filter's activations across positions."""
        width, pooled = self.network.filter_width, []
        for start in range(0, len(symbols), _CHUNKS_PER_BLOCK):
            windows = sliding_window_view(
                symbols[start : start + _CHUNKS_PER_BLOCK].T, width, 0
            )
            patches = (
                self.weights["embedding"]
                .take(windows, 0)
                .reshape(-1, len(self.weights["filters"]))
            )
            pooled.append(
                reduce_fn(
                    (patches @ self.weights["filters"]).reshape(*windows.shape[:2], -1),
                    axis=0,
                )
            )
        return np.concatenate(pooled)

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(
            (pooled + self.weights["filter_bias"]) @ self.weights["hidden"]
            + self.weights["hidden_bias"]
        )

    def _combine(self, hidden: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_indices, hidden @ self.weights["output"])
            / np.bincount(text_indices)
            + self.weights["output_bias"]
        )
