"""Best-split search over histograms of sums, histograms of integer counts, or a node's sorted rows.

All methods use the same gain formula and tie-breaking, so they produce the same trees. Channel 0 of a sum is the row
weight (the Hessian when boosting). The other channels are weighted targets; for class indicators, their squared error
is the Gini impurity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwise.models.trees.layout import BinLayout

# Values within this ratio of each other count as tied, so that results do not depend on summation order.
TIE_RATIO = 1 - 1e-9
GRID_STEPS = 2.0**36
# In single precision, a split tied with the best one always scores above this fraction of the best score.
_SHORTLIST_RATIO = np.float32(1 - 1e-5)


class CandidateNodes(NamedTuple):
    """The nodes to split, with their sums, permutation index in ``BinLayout.draw_ranks``, and per-tree limits."""

    totals: np.ndarray
    order: np.ndarray
    mtry: np.ndarray
    min_child_weight: np.ndarray


class BestSplits(NamedTuple):
    """For each node, the first valid ``split`` with the highest ``gain``, and the sums on its ``left`` side."""

    split: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def round_to_grid(values: np.ndarray) -> np.ndarray:
    """Round values of magnitude near 1 to a fixed-point grid, so that sums within a task are exact in any order."""
    return np.rint(values * GRID_STEPS) / GRID_STEPS


def find_splits_from_histograms(
    layout: BinLayout, nodes: CandidateNodes, left_sums: np.ndarray, ridge: float
) -> BestSplits:
    """Find the best splits by ridge-penalised squared error, from left-side sums shaped (channels, nodes, splits)."""
    is_sampled = layout.draw_ranks.take(nodes.order, axis=0) < nodes.mtry[:, None]
    score = _scores(
        left_sums,
        nodes.totals.T[:, :, None],
        is_sampled,
        nodes.min_child_weight[:, None],
        ridge,
    )
    split = (score >= score.max(axis=1, keepdims=True) * TIE_RATIO).argmax(axis=1)
    weight = nodes.totals[:, 0] + 2 * ridge
    node = np.arange(len(split))
    gain = score[node, split] * weight
    if ridge:
        gain -= (
            (nodes.totals[:, 1:] ** 2).sum(axis=1) * ridge / (weight * (weight - ridge))
        )
    return BestSplits(split, gain, left_sums[:, node, split].T)


def find_splits_from_rows(
    layout: BinLayout,
    nodes: CandidateNodes,
    node: np.ndarray,
    bins: np.ndarray,
    quantized: np.ndarray,
) -> BestSplits:
    """Find the best splits from entries, given each one's ``node``, bin per column and fixed-point channel values.

    Only sampled columns are sorted and only non-empty bins are scored, so small nodes are cheap regardless of the
    number of bins.
    """
    entry_bits = len(node).bit_length()
    bin_bits = len(layout.column).bit_length()
    sampled_columns = (
        layout.column_ranks.take(nodes.order, axis=0) < nodes.mtry[:, None]
    )
    flat_index = np.flatnonzero(sampled_columns.take(node, axis=0))
    if not len(flat_index):
        return _create_empty_splits(nodes)
    keys = ((node << (bin_bits + entry_bits)) + np.arange(len(node))).take(
        flat_index // bins.shape[1]
    )
    keys += bins.take(flat_index) << entry_bits
    keys.sort()
    entry = keys & ((1 << entry_bits) - 1)
    keys >>= entry_bits
    run_ends = np.flatnonzero(_mark_run_boundaries(keys)[1:])
    keys = keys.take(run_ends)
    split_node = keys >> bin_bits
    split = keys & ((1 << bin_bits) - 1)

    # All nodes share one prefix sum. It may overflow and wrap around, but its differences remain exact.
    prefix_sums = np.zeros((len(quantized), len(run_ends) + 1), np.int64)
    for values, sums in zip(quantized, prefix_sums):
        values.take(entry).cumsum().take(run_ends, out=sums[1:], mode="clip")
    is_segment_start = (
        _mark_run_boundaries(split_node)[:-1]
        | _mark_run_boundaries(layout.run.take(split))[:-1]
    )
    left_sums = (
        prefix_sums[:, 1:]
        - prefix_sums.take(
            np.maximum.accumulate(np.arange(len(run_ends)) * is_segment_start), axis=1
        )
    ) / GRID_STEPS

    is_sampled = True
    if layout.nominal.any():
        is_sampled = layout.draw_ranks.take(
            (nodes.order * len(layout.column)).take(split_node) + split
        ) < nodes.mtry.take(split_node)
    return _select_first_best(nodes, split_node, split, left_sums, is_sampled)


def pack_counts(channels: np.ndarray, max_cases: float) -> np.ndarray:
    """Pack case and event counts into the low and high halves of one integer, so that a single sum adds both."""
    cases, events = channels.astype(np.uint32 if max_cases < 2**16 else np.uint64)
    return cases | events << 4 * events.itemsize


def unpack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half_bits = 4 * counts.itemsize
    return counts & (1 << half_bits) - 1, counts >> half_bits


def find_splits_from_counts(
    layout: BinLayout, nodes: CandidateNodes, left_counts: np.ndarray
) -> BestSplits:
    """Find the best splits from left-side counts in ``pack_counts`` format, shaped (nodes, splits).

    All splits are screened with integer and single-precision arithmetic, and only those near the best are rescored in
    double precision.
    """
    cases, events = unpack_counts(left_counts)
    total_cases, total_events = nodes.totals.T.astype(left_counts.dtype)[:, :, None]
    signed_dtype = np.dtype(f"i{left_counts.itemsize}")
    # The products may overflow, but their difference is exact: it is at most a quarter of the squared case count.
    deviation = cases * total_events
    deviation -= np.multiply(events, total_cases, out=events)
    weight_product = np.multiply(total_cases - cases, cases, out=cases).view(
        signed_dtype
    )
    allowed = layout.draw_ranks.take(nodes.order, axis=0) < nodes.mtry[:, None]
    min_cases = np.ceil(nodes.min_child_weight)
    if min_cases.max() > 1:
        allowed &= (
            weight_product
            >= ((nodes.totals[:, 0] - min_cases) * min_cases).astype(signed_dtype)[
                :, None
            ]
        )
    approx_score = deviation.view(signed_dtype).astype(np.float32)
    approx_score *= approx_score
    approx_score *= allowed
    approx_score /= np.maximum(weight_product, 1, out=weight_product).astype(np.float32)
    shortlist = np.flatnonzero(
        approx_score > approx_score.max(axis=1, keepdims=True) * _SHORTLIST_RATIO
    )
    return _select_first_best(
        nodes,
        *np.divmod(shortlist, left_counts.shape[1]),
        np.array(unpack_counts(left_counts.take(shortlist)), float),
        True,
    )


def _create_empty_splits(nodes: CandidateNodes) -> BestSplits:
    return BestSplits(
        np.zeros(len(nodes.order), np.intp),
        np.zeros(len(nodes.order)),
        np.zeros_like(nodes.totals),
    )


def _select_first_best(
    nodes: CandidateNodes,
    split_node: np.ndarray,
    split: np.ndarray,
    left_sums: np.ndarray,
    is_sampled: np.ndarray | bool,
) -> BestSplits:
    """Select each node's first top-scoring split from candidates sorted by node and then by split index."""
    best_splits = _create_empty_splits(nodes)
    if not len(split_node):
        return best_splits
    totals = np.ascontiguousarray(nodes.totals.T)
    score = _scores(
        left_sums,
        totals.take(split_node, axis=1),
        is_sampled,
        nodes.min_child_weight.take(split_node),
        0.0,
    )
    starts = np.flatnonzero(_mark_run_boundaries(split_node)[:-1])
    tie_threshold = np.maximum.reduceat(score, starts) * TIE_RATIO
    tied = np.flatnonzero(
        score >= tie_threshold.repeat(np.diff(starts, append=len(score)))
    )
    best = tied[_mark_run_boundaries(split_node.take(tied))[:-1]]
    split_node = split_node.take(best)
    best_splits.split[split_node], best_splits.left[split_node] = (
        split.take(best),
        left_sums.take(best, axis=1).T,
    )
    best_splits.gain[split_node] = score.take(best) * totals[0].take(split_node)
    return best_splits


def _scores(
    left_sums: np.ndarray,
    totals: np.ndarray,
    is_sampled: np.ndarray | bool,
    min_child_weight: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Return each split's gain per unit of node weight, or 0 if it is not sampled or violates ``min_child_weight``."""
    weight = totals[0] + 2 * ridge if ridge else totals[0]
    min_weight = min_child_weight + ridge if ridge else min_child_weight
    left_weight = left_sums[0] + ridge if ridge else left_sums[0]
    weight_product = weight - left_weight
    weight_product *= left_weight
    min_weight_product = (weight - min_weight) * min_weight
    allowed = weight_product >= min_weight_product
    allowed &= is_sampled
    score = None
    for channel in range(1, len(left_sums)):
        deviation = left_weight * (totals[channel] / weight)
        deviation -= left_sums[channel]
        deviation *= deviation
        score = deviation if score is None else score + deviation
    score *= allowed
    score /= np.maximum(weight_product, min_weight_product, out=weight_product)
    return score


def _mark_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a trailing True for the end of the array."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary
