"""Deduplication of rows with identical bin codes in every column, which no tree can distinguish."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldwise.models.blocks import Block

_MAX_DISTINCT_FRACTION = 0.7


def deduplicate_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of ``codes``, shaped (columns, rows), and each input row's index among them."""
    key = np.zeros(codes.shape[1], np.int64)
    n_keys = 1
    for column in codes:
        n_codes = int(column.max(initial=0)) + 1
        if n_keys * n_codes >= 2**63:
            key, n_keys = np.unique(key, return_inverse=True)[1], len(key)
        key = key * n_codes + column
        n_keys = n_keys * n_codes
    unique_keys, inverse = np.unique(key, return_inverse=True)
    representative_rows = np.empty(len(unique_keys), np.intp)
    representative_rows[inverse] = np.arange(len(inverse))
    return codes.take(representative_rows, axis=1), inverse


@dataclass
class MergedBlock(Block):
    """A block with ``size`` distinct rows of ``codes``.

    Targets, seeds and weights keep one value per original row. ``place`` maps each original row to its codes.
    """

    place: np.ndarray | None = None


def merged(block: Block) -> Block:
    """Deduplicate the block's codes, or return it unchanged if there are too few duplicates to benefit."""
    codes, inverse = deduplicate_codes(block.codes)
    if codes.shape[1] > _MAX_DISTINCT_FRACTION * block.size:
        return block
    per_row_fields = {
        "target": block.target,
        "seed": block.seed,
        "weight": block.weight,
        "place": inverse,
    }
    return MergedBlock(codes.shape[1], codes=codes, **per_row_fields)
