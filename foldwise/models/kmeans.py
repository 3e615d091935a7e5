"""K-means clustering that is independent of row order and fits several values of k in the same passes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.functions.algebra import squared_distances
from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.models.base import Learner, Share
from foldwise.models.blocks import Block, Procedure, run_on_block, sample_rows
from foldwise.operators.summing import PrioritySample

MAX_PASSES = 1000
_INIT_SAMPLE_ROWS = 2048

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeans(Learner):
    """Runs Lloyd's algorithm on all rows until the cluster assignments stop changing.

    Centres are initialised from the best of ``restarts`` k-means++ runs on a small deterministic sample. Predicted
    cluster ids start at 1.
    """

    k: int
    restarts: int = 10
    seed: int = DEFAULT_SEED

    @classmethod
    def procedures(
        cls, candidates: Sequence[KMeans], workload: Share
    ) -> list[Procedure]:
        return [
            _fit_kmeans(index, candidate) for index, candidate in enumerate(candidates)
        ]


@dataclass(frozen=True)
class KMeansFit:
    """Rows are assigned to the nearest of ``centres``. The other arrays hold statistics of the resulting clusters."""

    candidates: Sequence[int]
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    within_ss: np.ndarray

    def predict(self, block: Block) -> np.ndarray:
        return _assign_clusters(self.centres, block)[None, :, None] + 1.0


def _assign_clusters(centres: np.ndarray, block: Block) -> np.ndarray:
    return squared_distances(block.matrix, centres).argmin(axis=1)


def _fit_kmeans(candidate_index: int, learner: KMeans) -> Procedure:
    rows = (yield partial(sample_rows, _INIT_SAMPLE_ROWS)).rows
    sample = Block(*rows.shape, numbers=rows)
    rng = np.random.default_rng(learner.seed)
    sample_fits = [
        run_on_block(
            _run_lloyd(candidate_index, _init_kmeans_plus_plus(rows, learner.k, rng)),
            sample,
        )
        for _ in range(learner.restarts)
    ]
    return (
        yield from _run_lloyd(
            candidate_index, min(sample_fits, key=lambda fit: fit.within_ss.sum()).means
        )
    )


def _init_kmeans_plus_plus(
    rows: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres with probability proportional to the squared distance to the nearest chosen centre."""
    centres, min_distances = [], np.ones(len(rows))
    for _ in range(k):
        centres.append(
            rows[
                (
                    rng.choice(len(rows), p=min_distances / min_distances.sum())
                    if min_distances.any()
                    else 0
                )
            ]
        )
        new_distances = ((rows - centres[-1]) ** 2).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, new_distances)
            if len(centres) > 1
            else new_distances
        )
    return np.array(centres)


def _run_lloyd(candidate_index: int, centres: np.ndarray) -> Procedure:
    previous = None
    for _ in range(MAX_PASSES):
        sizes, offset_sums, squared_error_sums, n_reassigned, farthest = yield partial(
            _compute_cluster_sums, centres, previous
        )
        shift = offset_sums / np.maximum(sizes, 1)[:, None]
        fit = KMeansFit(
            [candidate_index],
            centres,
            centres + shift,
            sizes,
            np.maximum(squared_error_sums - (shift * offset_sums).sum(axis=1), 0),
        )
        previous = centres
        centres = fit.means.copy()
        if not sizes.all() and farthest.priority[0] < 0:
            centres[sizes.argmin()] = farthest.rows[0]
        elif not n_reassigned:
            break
    else:
        log.warning(
            "K-means stopped after %d passes, while %d rows still moved.",
            MAX_PASSES,
            n_reassigned,
        )
    return fit


def _compute_cluster_sums(
    centres: np.ndarray, previous: np.ndarray | None, block: Block
) -> tuple:
    assignments = _assign_clusters(centres, block)
    offsets = block.matrix - centres[assignments]
    squared_errors = (offsets**2).sum(axis=1)
    membership = (assignments == np.arange(len(centres))[:, None]).astype(float)
    n_reassigned = (
        block.size
        if previous is None
        else np.count_nonzero(assignments != _assign_clusters(previous, block))
    )
    farthest_index = [squared_errors.argmax()]
    sizes = np.bincount(assignments, minlength=len(centres))
    return (
        sizes,
        membership @ offsets,
        membership @ squared_errors,
        n_reassigned,
        PrioritySample(
            1, -squared_errors[farthest_index], block.matrix[farthest_index]
        ),
    )
