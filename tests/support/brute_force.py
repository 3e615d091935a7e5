"""Single-machine reference implementations of the library's methods, written for clarity and sharing no code with it."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

assert_close = np.testing.assert_allclose


def mask_infinite(data: pd.DataFrame | pd.Series):
    return data.mask(data.isin([np.inf, -np.inf]))


def with_intercept(x) -> np.ndarray:
    x = np.asarray(x, float)
    return np.column_stack([np.ones(len(x)), x])


def standardised(x: pd.DataFrame, by: pd.DataFrame | None = None) -> pd.DataFrame:
    by = x if by is None else by
    return ((x - by.mean()) / by.std()).loc[:, by.nunique() > 1]


def fit_least_squares(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares coefficients (intercept first) and their covariance matrix."""
    x = with_intercept(x)
    y = np.asarray(y, float)
    pseudoinverse = np.linalg.pinv(x)
    residuals = y - x @ (pseudoinverse @ y)
    return pseudoinverse @ y, pseudoinverse @ pseudoinverse.T * (
        residuals @ residuals
    ) / max(len(y) - x.shape[1], 1)


def fit_logistic(x, successes, trials=1.0) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood coefficients (intercept first) and their covariance matrix."""
    x = with_intercept(x)
    successes = np.asarray(successes, float)
    log_odds = np.log((successes + 0.5) / (trials - successes + 0.5))
    for _ in range(60):
        probs = sigmoid(np.clip(log_odds, -30, 30))
        sqrt_weights = np.sqrt(trials * probs * (1 - probs))
        pseudoinverse = np.linalg.pinv(x * sqrt_weights[:, None])
        coefficients = pseudoinverse @ (
            sqrt_weights * log_odds + (successes - trials * probs) / sqrt_weights
        )
        log_odds = x @ coefficients
    return coefficients, pseudoinverse @ pseudoinverse.T


def sigmoid(x):
    return (1 + np.tanh(np.asarray(x) / 2)) / 2


def normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value by numerically integrating the density, substituting t = sqrt(dof) * tan(angle)."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 200_001)
    constant = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * constant * np.trapezoid(np.abs(np.cos(angles)) ** (dof - 1), angles)


def student_t_critical_value(dof: int) -> float:
    low, high = 0.0, 20.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if student_t_p_value(middle, dof) > 0.05 else (low, middle)
        )
    return high


def holm_adjust(p_values: pd.Series) -> pd.Series:
    sorted_p = p_values.dropna().sort_values()
    return (
        (sorted_p * np.arange(len(sorted_p), 0, -1))
        .cummax()
        .clip(upper=1)
        .reindex(p_values.index)
    )


def auc(is_event, score) -> float:
    is_event = np.asarray(is_event, bool)
    ranks = pd.Series(np.asarray(score, float)).rank().to_numpy()
    n_events = is_event.sum()
    return (ranks[is_event].sum() - n_events * (n_events + 1) / 2) / (
        n_events * (len(ranks) - n_events)
    )


def hand_till_auc(y_true, probabilities, classes) -> float:
    y_true = np.asarray(y_true)
    probabilities = np.vstack(probabilities)
    pairwise_aucs = []
    for class_index, label in enumerate(classes):
        for other_label in set(y_true) - {label} if label in y_true else ():
            pair_mask = np.isin(y_true, [label, other_label])
            pairwise_aucs.append(
                auc(y_true[pair_mask] == label, probabilities[pair_mask, class_index])
            )
    return float(np.mean(pairwise_aucs))


def rmse(y_true, y_pred) -> float:
    return float(np.sqrt(np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2)))


def distances(a, b) -> np.ndarray:
    b = np.asarray(b, float)
    return np.array([np.linalg.norm(b - row, axis=1) for row in np.asarray(a, float)])


def neighbourhood_overlap(original, embedded, k: int, n_queries: int = 300) -> float:
    """Return the mean fraction of a point's k nearest neighbours that the embedding preserves."""
    neighbours = [
        np.argsort(distances(points[:n_queries], points))[:, 1 : k + 1]
        for points in map(np.asarray, (original, embedded))
    ]
    return float(np.mean([len(set(a) & set(b)) / k for a, b in zip(*neighbours)]))


def assign_quartiles(values: pd.Series) -> pd.Series:
    return sum(
        (values > quartile).astype(int)
        for quartile in values.quantile([0.25, 0.5, 0.75])
    )


def assert_three_quarters_train(is_train: pd.Series, strata) -> None:
    for _, stratum in is_train.groupby(strata):
        assert stratum.sum() == 3 * len(stratum) // 4


def assert_balanced_folds(folds: pd.Series, strata, n_folds: int) -> None:
    for _, stratum in folds.groupby(strata):
        sizes = stratum.value_counts().reindex(range(1, n_folds + 1), fill_value=0)
        assert sizes.sum() == len(stratum) and sizes.max() - sizes.min() <= 1


def fit_ridge_logistic(x, is_event, ridge: float) -> np.ndarray:
    """Minimise the summed log loss plus ``ridge`` times the squared slopes, using dense Newton steps."""
    x = with_intercept(x)
    y = np.asarray(is_event, float)
    penalty = 2 * ridge * (np.arange(x.shape[1]) > 0)
    coefficients = np.zeros(x.shape[1])
    for _ in range(10):
        probs = sigmoid(x @ coefficients)
        hessian = (x.T * (probs * (1 - probs))) @ x + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian, (probs - y) @ x + penalty * coefficients
        )
    return coefficients


def has_finite_mle(x: pd.DataFrame, is_event) -> bool:
    """Return whether the logistic MLE is unique and finite. Under separation, its variances grow without bound."""
    x = standardised(x)
    if np.linalg.matrix_rank(with_intercept(x), tol=1e-8) <= x.shape[1]:
        return False
    return np.diag(fit_logistic(x, is_event)[1]).max() < 1e8


def fit_pruned_tree(
    pdf: pd.DataFrame, outcome: str, predictors: list[str], min_n: int, max_depth: int
) -> pd.DataFrame:
    """Fit a regression tree by trying every midpoint, recording the cost complexity at which each split is pruned."""
    nodes, node_sse = {}, {}

    def compute_sse(y: np.ndarray) -> float:
        return ((y - y.mean()) ** 2).sum()

    def grow(node: int, node_pdf: pd.DataFrame) -> None:
        y = node_pdf[outcome].to_numpy()
        depth = node.bit_length() - 1
        nodes[node], node_sse[node] = {
            "depth": depth,
            "n": len(y),
            "pred": y.mean(),
            "split_column": None,
        }, compute_sse(y)
        gains = {}
        for name in predictors if len(y) >= min_n and depth < max_depth else ():
            x = node_pdf[name].to_numpy()
            values = np.unique(node_pdf[name])
            for threshold in (values[1:] + values[:-1]) / 2:
                gains[name, threshold] = (
                    node_sse[node]
                    - compute_sse(y[x < threshold])
                    - compute_sse(y[x >= threshold])
                )
        if (best_gain := max(gains.values(), default=0)) > 1e-12 * node_sse[1]:
            name, threshold = next(
                split for split, gain in gains.items() if gain >= best_gain * (1 - 1e-9)
            )
            nodes[node] |= {"split_column": name, "threshold": threshold}
            grow(2 * node, node_pdf[node_pdf[name] < threshold])
            grow(2 * node + 1, node_pdf[node_pdf[name] >= threshold])

    grow(1, pdf)
    split_nodes = {node for node in nodes if 2 * node in nodes}

    def get_subtree(node: int) -> list[int]:
        return (
            [node, *get_subtree(2 * node), *get_subtree(2 * node + 1)]
            if node in split_nodes
            else [node]
        )

    def compute_effective_alpha(node: int) -> float:
        leaf_sse = [
            node_sse[descendant]
            for descendant in get_subtree(node)
            if descendant not in split_nodes
        ]
        return (node_sse[node] - sum(leaf_sse)) / (len(leaf_sse) - 1) / node_sse[1]

    while split_nodes:
        alpha, weakest_link = min(
            (compute_effective_alpha(node), node) for node in split_nodes
        )
        for node in split_nodes.intersection(get_subtree(weakest_link)):
            nodes[node]["pruned_at"] = alpha
            split_nodes.remove(node)
    return pd.DataFrame.from_dict(nodes, "index").sort_index().reset_index(names="node")
