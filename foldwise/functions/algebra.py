"""Dense linear algebra on small matrices of sums already aggregated by Spark."""

from __future__ import annotations

import numpy as np

# A column is linearly dependent on earlier ones if they leave at most this fraction of its sum of squares unexplained.
ALIAS_TOLERANCE = 1e-11
# Eigenvalues below this fraction of the largest eigenvalue are treated as zero.
RANK_TOLERANCE = 1e-11


def find_independent_columns(grams: np.ndarray) -> np.ndarray:
    """Given Gram matrices (..., p, p), return a mask of the columns that are linearly independent of earlier ones."""
    residual = grams.astype(float)
    n_columns = grams.shape[-1]
    is_independent = np.zeros(grams.shape[:-1], bool)
    for j in range(n_columns):
        pivot = residual[..., j, j]
        is_independent[..., j] = (pivot > ALIAS_TOLERANCE * grams[..., j, j]) & (
            grams[..., j, j] > 0
        )
        row = residual[..., j, j + 1 :]
        scaled = row / np.where(is_independent[..., j], pivot, np.inf)[..., None]
        residual[..., j + 1 :, j + 1 :] -= scaled[..., :, None] * row[..., None, :]
    return is_independent


def invert_submatrices(grams: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Invert each matrix on the rows and columns selected by ``mask``, with zeros elsewhere."""
    scale = np.sqrt(np.where(mask, np.diagonal(grams, axis1=-2, axis2=-1), np.inf))
    scales = scale[..., :, None] * scale[..., None, :]
    return (
        np.linalg.inv(grams / scales + np.eye(grams.shape[-1]) * ~mask[..., None, :])
        / scales
    )


def top_eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` non-zero eigenvalues in descending order, with their unit eigenvectors as columns.

    Signs are chosen so that each vector's largest-magnitude entry is positive. Ties go to the first such entry.
    """
    if not len(symmetric_matrix):
        return np.zeros(0), np.zeros((0, 0))
    values, vectors = np.linalg.eigh(symmetric_matrix)
    order = np.argsort(-values)[:count]
    order = order[values[order] > RANK_TOLERANCE * max(values.max(), 0)]
    values = values[order]
    vectors = vectors[:, order]
    max_abs_indices = (
        np.abs(vectors) >= np.abs(vectors).max(axis=0) * (1 - 1e-9)
    ).argmax(axis=0)
    return values, vectors * np.sign(vectors[max_abs_indices, np.arange(len(values))])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``a`` and ``b`` with one matrix product."""
    centre = b.mean(axis=0)
    a, b = a - centre, b - centre
    a_augmented = np.column_stack([a, np.einsum("ij,ij->i", a, a), np.ones(len(a))])
    sq_distances = a_augmented @ np.vstack(
        [-2 * b.T, np.ones(len(b)), np.einsum("ij,ij->i", b, b)]
    )
    return np.abs(sq_distances, out=sq_distances)
