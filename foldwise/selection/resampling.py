"""Evaluate workflows with cross-validation, bootstrap samples or repeated random splits."""

from __future__ import annotations

import operator
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.sql import aggregate, derive, project, quote
from foldwise.models.base import SCORES_COLUMN
from foldwise.models.design import Design
from foldwise.models.kmeans import KMeans
from foldwise.models.training import CANDIDATE, assess, assess_deduplicated
from foldwise.models.trees.layout import BinLayout
from foldwise.operators.sampling import (
    compute_bootstrap_counts,
    rank_cutoff_condition,
    with_folds,
    with_shuffled_rank,
)
from foldwise.runtime import run_concurrently, materialize_with_min_partitions
from foldwise.selection.grids import Candidate
from foldwise.selection.predictions import Predictions, MaterializedPredictions
from foldwise.selection.trials import Score, TuningResults
from foldwise.selection.workflow import Workflow
from foldwise.stack import RESAMPLE, WEIGHT, ResampleStack


class Resampling:
    """Resamples of a training set, numbered from 1.

    Preprocessing steps are refitted on each resample's training rows. Results are cached and reused across workflows
    that start with the same steps.
    """

    def __init__(
        self, table: DataFrame, build_stack: Callable[[DataFrame], ResampleStack]
    ):
        self.stack = build_stack(table)
        self._table = table
        self._stack_of = build_stack
        self._done = {}
        self._locks = {}

    @classmethod
    def folds(
        cls,
        train_df: DataFrame,
        key: str,
        n_folds: int = 10,
        strata: Sequence[str] = (),
        repeats: int = 1,
        seed: int = DEFAULT_SEED,
    ) -> Resampling:
        """Create k-fold cross-validation resamples, with a new fold assignment for each of the ``repeats``."""
        fold_cols = [f"_fold_{repeat}" for repeat in range(repeats)]
        for repeat, fold_col in enumerate(fold_cols):
            train_df = materialize_with_min_partitions(
                with_folds(train_df, key, n_folds, strata, seed + repeat, name=fold_col)
            )
        return cls.given_folds(train_df, key, n_folds, *fold_cols)

    @classmethod
    def given_folds(
        cls, train_df: DataFrame, key: str, n_folds: int, *fold_cols: str
    ) -> Resampling:
        """Create cross-validation resamples from existing 1-based fold columns, ``n_folds`` per column in order."""
        n_resamples = n_folds * len(fold_cols)
        held_out_ids = ", ".join(
            f"{quote(fold_col)} + {i * n_folds}" for i, fold_col in enumerate(fold_cols)
        )

        def build_stack(df: DataFrame) -> ResampleStack:
            exploded_df = derive(df, _number=f"explode(sequence(1, {n_resamples}))")
            return ResampleStack.of(
                exploded_df,
                key,
                range(1, n_resamples + 1),
                "_number",
                f"_number NOT IN ({held_out_ids})",
            )

        return cls(train_df, build_stack)

    @classmethod
    def bootstraps(
        cls,
        train_df: DataFrame,
        key: str,
        n_resamples: int = 25,
        strata: Sequence[str] = (),
        seed: int = DEFAULT_SEED,
    ) -> Resampling:
        """Create bootstrap resamples that preserve each stratum's size and are evaluated on the out-of-bag rows.

        Rows drawn more than once are weighted rather than duplicated.
        """

        def build_stack(counts_df: DataFrame) -> ResampleStack:
            stack = ResampleStack.of(
                counts_df,
                key,
                range(1, n_resamples + 1),
                "resample",
                "times_drawn > 0",
                "least(times_drawn, 1)",
            )
            return stack.times("greatest(times_drawn, 1)")

        return cls(
            compute_bootstrap_counts(train_df, key, n_resamples, strata, seed),
            build_stack,
        )

    @classmethod
    def random_splits(
        cls,
        train_df: DataFrame,
        key: str,
        n_resamples: int = 25,
        train_fraction: float = 0.75,
        strata: Sequence[str] = (),
        seed: int = DEFAULT_SEED,
    ) -> Resampling:
        """Create independent random splits (Monte Carlo cross-validation) with an exact training fraction per stratum.

        Only the keys are ranked per split. Each row is stored once, with an array of the splits that hold it out.
        """
        split_id_expr = f"explode(sequence(1, {n_resamples}))"
        indexed_df = materialize_with_min_partitions(
            derive(train_df, _serial="monotonically_increasing_id()")
        )
        keys_df = project(
            indexed_df,
            [*dict.fromkeys([key, *strata]), "_serial"],
            _number=split_id_expr,
        )
        ranked_df = with_shuffled_rank(
            keys_df, ["_number", key], ["_number", *strata], seed, "resplit"
        )
        held_out_df = ranked_df.where(f"NOT ({rank_cutoff_condition(train_fraction)})")
        split_ids_df = aggregate(
            held_out_df, ["_serial"], _assessed="collect_list(_number)"
        )
        joined_df = indexed_df.join(split_ids_df.hint("merge"), "_serial", "left").drop(
            "_serial"
        )
        stack_args = (
            key,
            range(1, n_resamples + 1),
            "_number",
            "NOT coalesce(array_contains(_assessed, _number), false)",
        )
        return cls(
            materialize_with_min_partitions(joined_df),
            lambda df: ResampleStack.of(derive(df, _number=split_id_expr), *stack_args),
        )

    def evaluate(
        self, workflow: Workflow, metrics: Sequence[str] = ()
    ) -> TuningResults:
        """Fit and evaluate one workflow on every resample."""
        return self.tune(workflow, [{}], metrics)

    def compare(
        self,
        workflows: Mapping[str, Workflow],
        metrics: Sequence[str] = (),
        candidates: Mapping[str, Sequence[Candidate]] | None = None,
    ) -> dict[str, TuningResults]:
        """Evaluate several workflows on the same resamples, tuning those that have an entry in ``candidates``."""

        def tune_workflow(name: str) -> TuningResults:
            return self.tune(
                workflows[name], (candidates or {}).get(name, [{}]), metrics
            )

        return dict(
            zip(
                workflows,
                run_concurrently(
                    self.stack.rows.sparkSession, tune_workflow, workflows
                ),
            )
        )

    def tune(
        self,
        workflow: Workflow,
        candidates: Sequence[Candidate] | Mapping[int, Candidate],
        metrics: Sequence[str] = (),
        resamples: Iterable[int] | None = None,
    ) -> TuningResults:
        """Evaluate each candidate on ``resamples`` (default: all). Candidates may set learner or step parameters."""
        candidates_by_id = (
            dict(candidates)
            if isinstance(candidates, Mapping)
            else dict(enumerate(candidates, start=1))
        )
        variant_groups = {}
        for candidate_id, candidate in candidates_by_id.items():
            variant = workflow.with_parameters(candidate)
            variant_groups.setdefault(repr((variant.steps, variant.learner.needs)), {})[
                candidate_id
            ] = variant

        def evaluate_group(variants: dict[int, Workflow]) -> TuningResults:
            predictions, metric_input = self._predict(variants, resamples)
            scores = (
                metric_input.per("candidate", "resample").metrics(metrics).collect()
            )
            return TuningResults(
                workflow,
                {i: candidates_by_id[i] for i in variants},
                predictions,
                [Score(*row) for row in scores],
            )

        return reduce(
            operator.add,
            run_concurrently(
                self.stack.rows.sparkSession, evaluate_group, variant_groups.values()
            ),
        )

    def n_predictors(self, workflow: Workflow) -> int:
        """Return the number of predictors that a tree learner can split on after preprocessing."""
        encodings = [
            encoding
            for encoding in self._design(workflow).encodings.values()
            if encoding.n_fitted
        ]
        return max(
            [1, *(BinLayout.of(encoding).n_predictors for encoding in encodings)]
        )

    def n_fitting_rows(self, workflow: Workflow) -> int:
        """Return the maximum number of training rows passed to the learner in any resample."""
        return max(
            encoding.n_fitted for encoding in self._design(workflow).encodings.values()
        )

    def _predict(
        self, variants: Mapping[int, Workflow], resamples: Iterable[int] | None
    ) -> tuple[Predictions, ...]:
        """Return predictions for all held-out rows, and a possibly deduplicated version that gives the same metrics."""
        workflow = next(iter(variants.values()))
        design = (
            self._design(workflow)
            if resamples is None
            else self._design(workflow).only(resamples)
        )
        learners = [variant.learner for variant in variants.values()]
        candidate_id_expr = f"array({', '.join(map(str, variants))})[{CANDIDATE}]"

        def to_predictions(
            scored_df: DataFrame, keys: Sequence[str], weight: str | None
        ) -> Predictions:
            weight_exprs = {weight: WEIGHT} if weight else {}
            projected_df = project(
                scored_df,
                [*keys, workflow.outcome, SCORES_COLUMN],
                candidate=candidate_id_expr,
                resample=RESAMPLE,
                **weight_exprs,
            )
            outcome = replace(workflow.outcome_of(design), weight=weight)
            return Predictions(outcome.read_scores(projected_df), outcome)

        if scored_dfs := assess_deduplicated(design, learners):
            return to_predictions(
                scored_dfs[0], [workflow.key], workflow.weight
            ), to_predictions(scored_dfs[1], [], WEIGHT)
        predictions = to_predictions(
            assess(design, learners), [workflow.key], workflow.weight
        )
        n_rows = len(learners) * sum(
            encoding.n_assessed for encoding in design.encodings.values()
        )
        n_rows = predictions.rows.count() if workflow.weight else n_rows
        return predictions, MaterializedPredictions(
            predictions.rows, predictions.outcome, n_rows=n_rows
        )

    def _design(self, workflow: Workflow) -> Design:
        key_parts = (
            *_get_preprocessing_key(workflow),
            workflow.learner.needs,
            workflow.classes,
        )
        return self._once(
            key_parts, lambda: workflow.design_of(self._prepared(workflow))
        )

    def _prepared(self, workflow: Workflow) -> ResampleStack:
        if all(step.before_resampling for step in workflow.steps):
            base_stack = ResampleStack(
                self._table, workflow.key, predictors=workflow.predictors
            )
            for step in workflow.steps:
                base_stack = step.fit(base_stack).apply(base_stack)
            return self._stack_of(base_stack.rows).with_roles(
                workflow.outcome, base_stack.predictors, workflow.weight
            )

        def apply_last_step() -> ResampleStack:
            upstream_stack = self._prepared(
                replace(workflow, steps=workflow.steps[:-1])
            )
            return workflow.steps[-1].fit(upstream_stack).apply(upstream_stack)

        return self._once(_get_preprocessing_key(workflow), apply_last_step)

    def _once(self, key_parts: tuple, compute: Callable[[], Any]) -> Any:
        cache_key = repr(key_parts)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._done:
                self._done[cache_key] = compute()
            return self._done[cache_key]


def _get_preprocessing_key(workflow: Workflow) -> tuple:
    """Return a cache key made of the workflow settings that determine the learner's input data."""
    return workflow.outcome, workflow.predictors, workflow.weight, [*workflow.steps]


def with_spatial_folds(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    n_folds: int,
    name: str = "fold",
) -> DataFrame:
    """Assign folds by k-means clustering of the coordinates, to separate held-out and training rows spatially."""
    clustered_df = (
        Workflow(key, None, coordinates, KMeans(n_folds)).fit(df).transform(df)
    )
    return project(clustered_df, df.columns, **{name: "int(pred)"})
