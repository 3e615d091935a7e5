"""Inspect fitted workflows: coefficients, confidence intervals, feature importance, tree rules and clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.distributions import two_sided_p_value
from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.sql import (
    aggregate,
    array,
    derive,
    project,
    quote,
    quote_all,
    text,
)
from foldwise.models.encoding import N_CODES, Encoding
from foldwise.models.trees.layout import BinLayout
from foldwise.models.trees.nodes import Trees
from foldwise.operators.regression import fit_statistics
from foldwise.operators.sampling import with_shuffled_rank
from foldwise.runtime import materialize_with_min_partitions
from foldwise.selection.predictions import LOSS_METRICS, Predictions
from foldwise.selection.workflow import FittedWorkflow
from foldwise.sources.tables import create_local_table


def has_unique_fit(fitted: FittedWorkflow) -> bool:
    """Return whether an unpenalised regression has a unique, finite estimate for every term."""
    return any(
        fit.estimated.all() and not fit.separated for fit in fitted.model.whole_fit
    )


def coefficient_tests(fitted: FittedWorkflow) -> DataFrame:
    """Return an unpenalised regression's coefficients and significance tests, plus ``odds_ratio`` if logistic.

    Terms that are collinear with earlier terms get null statistics.
    """
    terms = ["intercept", *fitted.model.encoding.terms]
    estimates = std_errors = statistics = p_values = np.full(len(terms), np.nan)
    for fit in fitted.model.whole_fit:
        uncentring = np.eye(len(terms))
        uncentring[0, 1:] = -fit.centre
        estimates = np.where(fit.estimated, uncentring @ fit.coefficients, np.nan)
        std_errors = np.where(
            fit.estimated,
            np.sqrt(np.abs(np.diag(uncentring @ fit.covariance @ uncentring.T))),
            np.nan,
        )
        statistics = estimates / np.where(std_errors > 0, std_errors, np.nan)
        p_values = two_sided_p_value(statistics, fit.freedom)
    schema = "term string, estimate double, std_error double, statistic double, p_value double"
    coef_df = create_local_table(
        SparkSession.active(),
        zip(terms, estimates, std_errors, statistics, p_values),
        schema,
    )
    return (
        derive(coef_df, odds_ratio="exp(estimate)")
        if fitted.outcome.classes
        else coef_df
    )


def fit_summary(fitted: FittedWorkflow) -> DataFrame:
    """Return one row of goodness-of-fit statistics for an unpenalised linear or logistic regression."""
    fits = fitted.model.whole_fit
    spark = SparkSession.active()
    n_terms = sum(int(fit.estimated.sum()) for fit in fits)
    rows = [(fit.n, fit.deviance, fit.null_deviance, fit.converged) for fit in fits]
    if fitted.outcome.classes:
        stats_df = create_local_table(
            spark,
            rows,
            "n bigint, deviance double, null_deviance double, converged boolean",
        )
        return derive(
            stats_df,
            log_lik="-deviance / 2",
            aic=f"deviance + {2 * n_terms}",
            bic=f"deviance + ln(n) * {n_terms}",
        )
    return project(
        create_local_table(spark, rows, "n bigint, rss double, tss double"),
        ["n"],
        **fit_statistics(n_terms),
    )


def with_confidence_bounds(
    fitted: FittedWorkflow, df: DataFrame, level: float = 0.95
) -> DataFrame:
    """Add ``pred`` and its confidence bounds, ``pred_lower`` and ``pred_upper``, from an unpenalised regression.

    The values refer to the mean response or, for logistic regression, the probability of the second class.
    """

    def predict_with_bounds(encoding, fits, block):
        return np.column_stack(
            [fits[0].predict(block)[0, :, -1], fits[0].interval(block, level)]
        )

    return fitted.with_row_values(
        df, predict_with_bounds, ["pred", "pred_lower", "pred_upper"]
    )


def get_penalised_coefficients(fitted: FittedWorkflow) -> DataFrame:
    """Return the non-zero standardised coefficients of a penalised regression, ranked by absolute value.

    ``level`` is the class whose odds increase with a positive coefficient.
    """
    classes = fitted.outcome.classes
    terms = fitted.model.encoding.terms
    rows = []
    for fit in fitted.model.whole_fit:
        for level, slopes in zip(classes[len(classes) == 2 :] or [None], fit.slopes[0]):
            rows += [
                (terms[i], level and str(level), slopes[i] * fit.scale[i])
                for i in np.flatnonzero(slopes)
            ]
    ranked_rows = [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: -abs(row[2])), start=1)
    ]
    return create_local_table(
        SparkSession.active(),
        ranked_rows,
        "term string, level string, coefficient double, rank int",
    )


def compute_gain_importance(
    fitted: FittedWorkflow, top_n: int | None = None
) -> DataFrame:
    """Return a tree model's ``top_n`` predictors by split gain, with importance as a fraction of the total gain."""
    names = (
        BinLayout.of(fitted.model.encoding).names
        if fitted.model.encoding.n_fitted
        else ()
    )
    gains = fitted.model.split_gains(len(names))
    top_indices = np.argsort(-gains, kind="stable")[:top_n]
    rows = [
        (names[i], gains[i] / (gains.sum() or 1), rank)
        for rank, i in enumerate(top_indices, start=1)
    ]
    return create_local_table(
        SparkSession.active(), rows, "predictor string, importance double, rank int"
    )


def compute_permutation_importance(
    fitted: FittedWorkflow, df: DataFrame, metric: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how far ``metric`` degrades from its ``baseline`` when each predictor is permuted across all of ``df``.

    Rows are ranked by two independent hashes and self-joined on rank, which gives a uniformly random permutation.
    All predictors are then scored in one pass.
    """
    key = fitted.preprocessor.key
    predictors = list(fitted.preprocessor.input_types)
    input_df = project(df, [key, fitted.outcome.name, *predictors])
    left_df, right_df = (
        with_shuffled_rank(input_df, [key], [], seed, salt) for salt in ("take", "give")
    )
    permuted_df = project(
        right_df, ["_rank"], _given=f"struct({', '.join(quote_all(predictors))})"
    )
    joined_df = materialize_with_min_partitions(
        left_df.join(permuted_df.hint("merge"), "_rank")
    )
    exploded_df = derive(
        joined_df, _shuffled=f"explode({array(map(text, ['', *predictors]))})"
    )
    swap_exprs = {
        name: f"if(_shuffled = {text(name)}, _given.{quote(name)}, {quote(name)})"
        for name in predictors
    }
    scored_df = fitted.transform(
        project(exploded_df, [fitted.outcome.name, "_shuffled"], **swap_exprs)
    )
    metric_rows = (
        Predictions(scored_df, fitted.outcome, ["_shuffled"])
        .metrics([metric])
        .dropna()
        .collect()
    )
    scores = {row[0]: row.estimate for row in metric_rows}
    sign = 1 if metric in LOSS_METRICS else -1
    importances = {
        name: sign * (scores[name] - scores[""])
        for name in predictors
        if name in scores and "" in scores
    }
    ranks = {
        name: rank
        for rank, name in enumerate(
            sorted(importances, key=lambda name: (-importances[name], name)), start=1
        )
    }
    rows = [
        (name, scores.get(""), importances.get(name), ranks.get(name))
        for name in predictors
    ]
    return create_local_table(
        df.sparkSession,
        rows,
        "predictor string, baseline double, importance double, rank int",
    )


def with_leaf(fitted: FittedWorkflow, df: DataFrame) -> DataFrame:
    """Add a ``leaf`` column with the node ID of the decision tree leaf that each row falls into."""
    leaf_df = fitted.with_row_values(
        df, lambda encoding, fits, block: fits[0].trees.apply(block.codes).T, ["leaf"]
    )
    return derive(leaf_df, leaf="bigint(leaf)")


def summarise_leaves(fitted: FittedWorkflow, df: DataFrame) -> DataFrame:
    """Aggregate ``df`` by decision tree leaf: row count, prediction, and the min and max of each predictor."""
    range_aggs = {
        f"{name}_{agg}": f"{agg}({quote(name)})"
        for name in fitted.preprocessor.input_types
        for agg in ("min", "max")
    }
    pred_aggs = {
        name: f"max({name})"
        for name in (("pred_class", "prob") if fitted.outcome.classes else ("pred",))
    }
    return aggregate(
        fitted.transform(with_leaf(fitted, df)),
        ["leaf"],
        n="count(*)",
        **pred_aggs,
        **range_aggs,
    )


def extract_tree_rules(fitted: FittedWorkflow) -> DataFrame:
    """Return one row per decision tree node, with the split ``rule`` from its ``parent``, row count and prediction."""
    rows, encoding = [], fitted.model.encoding
    for fit in fitted.model.whole_fit:
        trees = fit.trees
        layout = BinLayout.of(encoding)
        parent_rules = {0: (None, None)}
        for parent in np.flatnonzero(trees.span):
            for offset, rule in enumerate(
                _format_branch_rules(trees, parent, layout, encoding)
            ):
                parent_rules[trees.child[parent] + offset] = parent, rule
        predictions = fit.targets.predictions(fit.targets.node_values(trees.totals))
        for node, parent_rule in sorted(parent_rules.items()):
            node_stats = (
                trees.depth[node],
                trees.span[node] == 0,
                int(trees.totals[node, 0]),
                predictions[node].tolist(),
            )
            rows.append((node, *parent_rule, *node_stats))
    schema = "node bigint, parent bigint, rule string, depth int, is_leaf boolean, n bigint, prediction array<double>"
    return create_local_table(SparkSession.active(), rows, schema)


def _format_branch_rules(
    trees: Trees, node: int, layout: BinLayout, encoding: Encoding
) -> Sequence[str]:
    """Return the split conditions for a node's smaller and larger child, in that order."""
    name = layout.names[trees.column[node]]
    n_bins = layout.bins[trees.column[node]]
    in_smaller_child = (
        np.arange(n_bins) - int(trees.low[node])
    ) % N_CODES < trees.span[node]
    if name in encoding.edges:
        threshold = encoding.edges[name][
            np.count_nonzero(in_smaller_child == in_smaller_child[0]) - 1
        ]
        rules = f"{name} <= {threshold:.10g}", f"{name} > {threshold:.10g} or missing"
        return rules if in_smaller_child[0] else rules[::-1]
    levels = np.array(encoding.levels[name])
    level_mask = in_smaller_child[encoding.ordered_bins.get(name, slice(None))]
    return [f"{name} in {levels[mask].tolist()}" for mask in (level_mask, ~level_mask)]


def summarise_clusters(fitted: FittedWorkflow) -> DataFrame:
    """Return each k-means cluster's size, within-cluster sum of squares and centroid (one column per feature)."""
    rows = [
        (cluster_id, size, within_ss, *centroid)
        for fit in fitted.model.whole_fit
        for cluster_id, (size, within_ss, centroid) in enumerate(
            zip(fit.sizes, fit.within_ss, fit.means), start=1
        )
    ]
    feature_ddl = "".join(
        f", {quote(term)} double" for term in fitted.model.encoding.terms
    )
    return create_local_table(
        SparkSession.active(),
        rows,
        f"cluster int, size bigint, within_ss double{feature_ddl}",
    )
