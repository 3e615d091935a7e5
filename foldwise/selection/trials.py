"""Hyperparameter tuning results and model selection rules."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql import to_sql_literal, project, quote
from foldwise.operators.reshape import union_tables
from foldwise.selection.grids import Candidate
from foldwise.selection.predictions import LOSS_METRICS, Predictions
from foldwise.selection.workflow import FittedWorkflow, Workflow
from foldwise.sources.tables import create_local_table

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}
_COMPARISON_PRECISION = 12


class Score(NamedTuple):
    candidate: int
    resample: int
    metric: str
    estimate: float | None


class CandidateSummary(NamedTuple):
    """Mean and standard error of a candidate's metric over the ``n`` resamples where it is defined."""

    candidate: int
    mean: float | None
    n: int
    std_err: float | None


@dataclass(frozen=True)
class TuningResults:
    """Candidates (IDs start at 1) with their holdout predictions and one score per resample and metric."""

    workflow: Workflow
    candidates: Mapping[int, Candidate]
    predictions: Predictions
    scores: Sequence[Score]

    def __add__(self, other: TuningResults) -> TuningResults:
        combined_df = self.predictions.rows.unionByName(other.predictions.rows)
        predictions = replace(self.predictions, rows=combined_df)
        scores = [*self.scores, *other.scores]
        return TuningResults(
            self.workflow, {**self.candidates, **other.candidates}, predictions, scores
        )

    def estimates(self, metric: str) -> dict[int, dict[int, float]]:
        """Return a metric's non-null estimates, keyed by candidate and then by resample in ascending order."""
        by_candidate = defaultdict(dict)
        for score in sorted(
            score
            for score in self.scores
            if score.metric == metric and score.estimate is not None
        ):
            by_candidate[score.candidate][score.resample] = score.estimate
        return {
            candidate_id: by_candidate[candidate_id]
            for candidate_id in sorted(self.candidates)
        }

    def ranking(self, metric: str) -> list[CandidateSummary]:
        """Rank all candidates, best mean first. Ties go to the lower ID, and unscored candidates come last."""
        summaries = [
            _summarise_candidate(candidate_id, list(values.values()))
            for candidate_id, values in self.estimates(metric).items()
        ]
        return sorted(summaries, key=lambda summary: _to_rounded_loss(metric, summary))

    def best(self, metric: str, candidate_ids: Sequence[int] | None = None) -> int:
        return next(
            summary.candidate
            for summary in self.ranking(metric)
            if candidate_ids is None or summary.candidate in candidate_ids
        )

    def simplest_within_one_std_err(
        self, metric: str, complexity: Callable[[Candidate], float]
    ) -> int:
        """Select the simplest candidate whose mean is within one standard error of the best (Breiman et al. 1984)."""
        return self._simplest_within(
            metric, self.ranking(metric)[0].std_err or 0, complexity
        )

    def simplest_within_percent(
        self, metric: str, percent: float, complexity: Callable[[Candidate], float]
    ) -> int:
        """Select the simplest candidate whose mean is within ``percent`` percent of the best."""
        return self._simplest_within(
            metric, abs(self.ranking(metric)[0].mean or 0) * percent / 100, complexity
        )

    def _simplest_within(
        self, metric: str, tolerance: float, complexity: Callable[[Candidate], float]
    ) -> int:
        ranking = self.ranking(metric)
        eligible_ids = (
            s.candidate
            for s in ranking
            if _to_rounded_loss(metric, s)
            <= _to_rounded_loss(metric, ranking[0]) + tolerance
        )
        return min(
            eligible_ids,
            key=lambda candidate_id: complexity(self.candidates[candidate_id]),
        )

    def refit(self, candidate_id: int, train: DataFrame) -> FittedWorkflow:
        """Fit the workflow on the full training set with a candidate's parameters."""
        return self.workflow.with_parameters(self.candidates[candidate_id]).fit(train)

    def as_columns(self, candidate_id: int) -> dict[str, str]:
        """Return a candidate's parameters as SQL literals."""
        return {
            name: to_sql_literal(value, _SQL_TYPES[type(value)])
            for name, value in self.candidates[candidate_id].items()
        }

    def predictions_of(self, candidate_id: int) -> Predictions:
        return self.predictions.where(f"candidate = {candidate_id}")

    def summary(self) -> DataFrame:
        """Return the parameters, ``mean``, ``n``, ``std_err`` and 1-based ``rank`` per candidate and metric."""
        rows = [
            (summary.candidate, metric, *summary[1:], rank)
            for metric in dict.fromkeys(score.metric for score in self.scores)
            for rank, summary in enumerate(self.ranking(metric), start=1)
        ]
        return self._with_parameters(
            rows, "metric string, mean double, n int, std_err double, rank int"
        )

    def score_table(self) -> DataFrame:
        """Return the parameters and score per candidate, resample and metric."""
        return self._with_parameters(
            self.scores, "resample int, metric string, estimate double"
        )

    def _with_parameters(self, rows: Sequence[Sequence], schema: str) -> DataFrame:
        first_candidate = next(iter(self.candidates.values()))
        parameter_fields = [
            f"{quote(name)} {_SQL_TYPES[type(value)]}"
            for name, value in first_candidate.items()
        ]
        enriched_rows = [
            (
                candidate_id,
                *(self.candidates[candidate_id][name] for name in first_candidate),
                *rest,
            )
            for candidate_id, *rest in rows
        ]
        return create_local_table(
            self.predictions.rows.sparkSession,
            enriched_rows,
            ", ".join(["candidate int", *parameter_fields, schema]),
        )


def _summarise_candidate(
    candidate_id: int, values: Sequence[float]
) -> CandidateSummary:
    n = len(values)
    return CandidateSummary(
        candidate_id,
        float(np.mean(values)) if n else None,
        n,
        float(np.std(values, ddof=1) / n**0.5) if n > 1 else None,
    )


def _to_rounded_loss(metric: str, summary: CandidateSummary) -> float:
    """Convert a mean to a loss (lower is better), rounding off floating-point noise caused by summation order."""
    if summary.mean is None:
        return math.inf
    return float(f"{summary.mean:.{_COMPARISON_PRECISION}g}") * (
        1 if metric in LOSS_METRICS else -1
    )


def summarise_models(
    models: Mapping[str, TuningResults], label_column: str = "model"
) -> DataFrame:
    """Union the tuning summaries of several workflows, with each workflow's name in ``label_column``."""
    return union_tables(
        {name: results.summary() for name, results in models.items()}, label_column
    )


def build_leaderboard(models: Mapping[str, TuningResults], metric: str) -> DataFrame:
    """Rank each workflow's best candidate from 1, with its ``parameters`` as JSON. Ties are broken by name."""
    best_by_model = {name: models[name].ranking(metric)[0] for name in sorted(models)}
    rows = []
    for name in sorted(
        best_by_model, key=lambda name: _to_rounded_loss(metric, best_by_model[name])
    ):
        parameters = json.dumps(models[name].candidates[best_by_model[name].candidate])
        rows.append(
            (
                name,
                parameters,
                best_by_model[name].mean,
                best_by_model[name].std_err,
                len(rows) + 1,
            )
        )
    spark = next(iter(models.values())).predictions.rows.sparkSession
    return create_local_table(
        spark,
        rows,
        "model string, parameters string, mean double, std_err double, rank int",
    )


def pool_predictions(models: Mapping[str, TuningResults]) -> Predictions:
    """Union the predictions of several workflows, with summaries grouped by ``model``."""
    pooled_df = union_tables(
        {name: results.predictions.rows for name, results in models.items()}
    )
    return Predictions(
        pooled_df, next(iter(models.values())).predictions.outcome, ["model"]
    )


def with_out_of_fold_predictions(
    df: DataFrame, models: Mapping[str, TuningResults], column: str
) -> DataFrame:
    """Add ``<column>_<name>`` from each cross-validated workflow. Rows that were never held out get null."""
    for name, results in models.items():
        predictions_df = project(
            results.predictions.rows,
            [results.workflow.key],
            **{f"{column}_{name}": quote(column)},
        )
        df = df.join(predictions_df, results.workflow.key, "left")
    return df
