"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) effectively regularizes the n-grams that naive Bayes finds discriminative less
than the rest. A feature value saturates from 0 towards 1 as the density of its n-gram increases, so repeating one word
has little effect.

Each text is scored over several *views*: the full text and overlapping windows. The scores are max-pooled, so a toxic
passage is detected no matter how much benign text surrounds it. Training uses the same pooling, so the model learns to
keep even the highest-scoring window of a long benign text below the decision threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import counts_to_offsets, get_text_buffers, iter_text_slices
from foldwise.llm.classifiers import (
    SLICE_BYTES,
    Adam,
    LabelledSample,
    TextClassifier,
    sigmoid,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramClassifier:
    """Feature extraction and training for hashed n-grams of ``shortest`` to ``longest`` lowercase characters.

    The regression uses at most ``max_features`` n-grams, selected from those whose absolute log-count ratio exceeds
    ``min_ratio`` by at least ``min_evidence`` standard errors. Without this feature selection, the noisy weights of
    the many rare n-grams in a long text would add up and decide the prediction. An n-gram that occurs once per
    ``half_density`` characters has a feature value of 0.5. Windows are twice as long as ``stride``, and a shorter text
    is treated as a single window.
    """

    shortest: int = 3
    longest: int = 7
    hash_bits: int = 22
    half_density: int = 250
    stride: int = 750
    smoothing: float = 1.0
    min_ratio: float = 0.5
    min_evidence: float = 1.0
    max_features: int = 1000
    penalty: float = 1.0
    steps: int = 300
    learn_rate: float = 0.05

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.hash_bits <= 26):
            raise ValueError(
                "N-grams need lengths from 1 up, and hashes from 1 to 26 bits."
            )

    def fit(self, sample: LabelledSample) -> ToxicityModel:
        """Fit a model by minimizing the log loss with an L2 penalty and balanced class weights.

        If the sample does not contain both classes, the model predicts the mean label for every text.
        """
        if len(np.unique(sample.labels)) < 2:
            return ToxicityModel(self, np.zeros(0, int), np.zeros(0), sample.log_odds)
        features, ratios = self._telling_ratios(sample)
        naive_bayes = ToxicityModel(self, features, ratios, sample.log_odds)
        coo_chunks = []
        view_offsets = self.first_views(sample.texts)
        for bounds in iter_text_slices(sample.texts, SLICE_BYTES):
            views, columns, values = naive_bayes.weighted_cells(sample.texts[bounds])
            coo_chunks.append((views + view_offsets[bounds.start], columns, values))
        weights, bias = self._regress(
            *map(np.concatenate, zip(*coo_chunks)), len(features), sample
        )
        return ToxicityModel(
            self, features[weights > 0], (weights * ratios)[weights > 0], bias
        )

    def ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each n-gram length, the text index and n-gram hash at every position.

        Positions refer to the concatenated texts, each padded with a space at both ends. The text index is -1 where
        the n-gram would run past the end of its text. Line breaks are treated as spaces.
        """
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points = np.frombuffer(
            str(get_text_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        ).clip(min=0x20)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), _padded_lengths(texts)
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for length in range(1, self.longest + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                start_text_ids = text_ids[: len(hashes)]
                yield np.where(
                    start_text_ids == text_ids[length - 1 :], start_text_ids, -1
                ), hashes >> (32 - self.hash_bits)

    def first_views(self, texts: pa.Array) -> np.ndarray:
        """Return the offsets that delimit each text's views. The full text comes first, followed by its windows."""
        return counts_to_offsets(
            np.maximum(-(-_padded_lengths(texts) // self.stride), 2)
        )

    def _telling_ratios(self, sample: LabelledSample) -> tuple[np.ndarray, np.ndarray]:
        """Select features and return their hashes and the log ratios of their toxic to non-toxic document rates."""
        counts = np.zeros(2 << self.hash_bits, np.int32)
        for bounds in iter_text_slices(sample.texts, SLICE_BYTES):
            ngrams = self.ngrams(sample.texts[bounds])
            text_ids, hashes, _ = _count_pairs(
                (text_ids[text_ids >= 0], hashes[text_ids >= 0])
                for text_ids, hashes in ngrams
            )
            np.add.at(
                counts,
                (sample.labels[bounds].astype(int)[text_ids] << self.hash_bits)
                + hashes,
                np.int32(1),
            )
        counts = counts.reshape(2, -1)
        candidates = np.flatnonzero(counts[0] + counts[1] > 1)
        class_sizes = np.bincount(sample.labels.astype(int)).astype(np.float32)[:, None]
        smoothed = (
            counts[:, candidates].astype(np.float32)
            + self.smoothing * class_sizes / class_sizes.mean()
        )
        ratios = np.diff(np.log(smoothed / class_sizes), axis=0)[0]
        z_scores = (np.abs(ratios) - self.min_ratio) / np.sqrt(
            (1 / smoothed).sum(axis=0)
        )
        significant = np.flatnonzero(z_scores >= self.min_evidence)
        selected = significant[
            np.argsort(-z_scores[significant], kind="stable")[: self.max_features]
        ]
        return candidates[selected], ratios[selected].astype(float)

    def _regress(
        self,
        views: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        n_features: int,
        sample: LabelledSample,
    ) -> tuple[np.ndarray, float]:
        """Fit the logistic regression on the scaled features and return its weights and bias.

        Weights are constrained to be non-negative, so they can zero out a ratio but not flip its sign.
        """
        weights, bias = np.zeros(n_features), np.zeros(1)
        sample_weights = np.where(sample.labels == 1, np.exp(-sample.log_odds), 1)
        optimizer = Adam({"weights": weights, "bias": bias})
        view_offsets = self.first_views(sample.texts)
        n_views = np.diff(view_offsets)
        for step in range(self.steps):
            scores = np.bincount(views, weights[columns] * values, view_offsets[-1])
            max_scores = np.maximum.reduceat(scores, view_offsets[:-1])
            errors = sample_weights * (sigmoid(max_scores + bias) - sample.labels)
            is_max = scores == max_scores.repeat(n_views)
            view_gradients = (
                errors / np.add.reduceat(is_max, view_offsets[:-1])
            ).repeat(n_views) * is_max
            gradient = (
                np.bincount(columns, view_gradients[views] * values, n_features)
                + self.penalty * weights
            )
            optimizer.step(
                {"weights": gradient, "bias": errors.sum()},
                self.learn_rate * (1 - step / self.steps),
            )
            np.maximum(weights, 0, out=weights)
        return weights, float(bias[0])


@dataclass(frozen=True)
class ToxicityModel(TextClassifier):
    """A fitted ``NgramClassifier``: the selected n-gram hashes and their log-odds weights."""

    classifier: NgramClassifier
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        views, _, values = self.weighted_cells(texts)
        view_offsets = self.classifier.first_views(texts)
        return (
            np.maximum.reduceat(
                np.bincount(views, values, view_offsets[-1]), view_offsets[:-1]
            )
            + self.bias
        )

    def weighted_cells(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted view-by-feature matrix of the texts in sparse COO format: (rows, columns, values)."""
        stride = self.classifier.stride
        view_offsets = self.classifier.first_views(texts)
        lengths = _padded_lengths(texts)

        def iter_view_feature_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for text_ids, hashes in self.classifier.ngrams(texts):
                positions = np.flatnonzero(
                    (self._columns.take(hashes) >= 0) & (text_ids >= 0)
                )
                text_ids = text_ids[positions]
                columns = self._columns.take(hashes[positions])
                full_text_view = view_offsets[text_ids]
                yield full_text_view, columns
                for view in (
                    full_text_view
                    + (positions - counts_to_offsets(lengths)[text_ids]) // stride
                    + [[0], [1]]
                ):
                    in_bounds = (view > full_text_view) & (
                        view < view_offsets[text_ids + 1]
                    )
                    yield view[in_bounds], columns[in_bounds]

        views, columns, counts = _count_pairs(iter_view_feature_pairs())
        view_lengths = np.full(view_offsets[-1], 2 * stride)
        view_lengths[view_offsets[:-1]] = np.maximum(lengths, 2 * stride)
        half_saturation = view_lengths[views] / self.classifier.half_density
        return (
            views,
            columns,
            self.weights[columns] * counts / (counts + half_saturation),
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        hash_to_column = np.full(
            1 << self.classifier.hash_bits,
            -1,
            np.min_scalar_type(-len(self.features) - 1),
        )
        hash_to_column[self.features] = np.arange(len(self.features))
        return hash_to_column


def _padded_lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy() + 2


def _count_pairs(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (first, second) pairs across all chunks of parallel arrays, with their counts."""
    packed = np.sort(
        np.concatenate(
            [(first.astype(np.int64) << 32) + second for first, second in chunks]
        )
    )
    starts = np.flatnonzero(np.diff(packed, prepend=-1))
    return (
        packed[starts] >> 32,
        packed[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(packed)),
    )
