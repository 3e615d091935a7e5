"""Prediction DataFrames and their evaluation metrics and curves."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from foldwise.functions.sql import aggregate, array, derive, quote
from foldwise.models.base import SCORES_COLUMN
from foldwise.operators import metrics
from foldwise.operators.areas import compute_packed_auc
from foldwise.operators.reshape import union_tables, to_long
from foldwise.runtime import get_rows_per_task

REGRESSION_METRICS = ("mse", "rmse", "mae", "rsq", "mape")
CONFUSION_METRICS = tuple(metrics.TWO_CLASS_METRICS)
LOSS_METRICS = ("mse", "rmse", "mae", "mape", "log_loss")


@dataclass(frozen=True)
class Outcome:
    """The target variable: either numeric, or one of ``classes`` with ``event`` as the positive class for metrics.

    ``weight`` names an optional column of frequency weights that metrics apply to each row.
    """

    name: str | None
    classes: Sequence = ()
    event: Any = None
    weight: str | None = None

    @property
    def event_position(self) -> int:
        return self.classes.index(self.event) if self.event is not None else 0

    @property
    def event_label(self) -> str:
        return f"{metrics.build_class_array_sql(self.classes)}[{self.event_position}]"

    @property
    def default_metrics(self) -> tuple[str, ...]:
        return ("accuracy", "roc_auc") if self.classes else ("rmse", "rsq")

    def read_scores(self, scored_df: DataFrame) -> DataFrame:
        """Convert model scores to ``pred``, or for classification to ``probs``, ``prob`` and ``pred_class``.

        ``prob`` is the positive class probability; binary outcomes predict that class when it is at least 0.5.
        Multiclass outcomes predict the most probable class, with ties resolved by class order.
        """
        if not self.classes:
            return derive(scored_df, pred=f"{SCORES_COLUMN}[0]").drop(SCORES_COLUMN)
        labels = metrics.build_class_array_sql(self.classes)
        raw_scores = [f"{SCORES_COLUMN}[{i}]" for i in range(len(self.classes))]
        clipped_df = derive(
            scored_df,
            probs=array(
                f"CASE WHEN {p} < 0 THEN 0 WHEN {p} > 1 THEN 1 ELSE {p} END"
                for p in raw_scores
            ),
        )
        event_prob = f"probs[{self.event_position}]"
        class_index = "int(array_position(probs, array_max(probs))) - 1"
        if len(self.classes) == 2:
            class_index = f"abs({self.event_position} - int({event_prob} < 0.5))"
        return derive(
            clipped_df, prob=event_prob, pred_class=f"get({labels}, {class_index})"
        ).drop(SCORES_COLUMN)


@dataclass(frozen=True)
class Predictions:
    """A DataFrame of true and predicted outcomes. All summaries are grouped by the ``by`` columns."""

    rows: DataFrame
    outcome: Outcome
    by: Sequence[str] = ()

    def where(self, condition: str) -> Predictions:
        return replace(self, rows=self.rows.where(condition))

    def per(self, *by: str) -> Predictions:
        return replace(self, by=by)

    def metrics(self, names: Sequence[str] = ()) -> DataFrame:
        """Return (by..., metric, estimate) rows, using multiclass or macro-averaged metrics beyond two classes."""
        names = names or self.outcome.default_metrics
        classes = self.outcome.classes
        truth = quote(self.outcome.name)
        group_args = self._per_group
        if classes:
            evaluators = {
                CONFUSION_METRICS: self.confusion_summary,
                ("roc_auc",): self._area,
                ("log_loss",): lambda: metrics.log_loss(
                    self.rows, truth, "probs", classes, *group_args
                ),
            }
        else:
            evaluators = {
                REGRESSION_METRICS: lambda: metrics.regression_metrics(
                    self.rows, truth, "pred", *group_args
                )
            }
        unsupported = set(names).difference(*evaluators)
        if unsupported:
            raise ValueError(
                f"These metrics do not exist for this kind of outcome: {', '.join(sorted(unsupported))}"
            )
        requested = (
            ([name for name in names if name in supported], compute)
            for supported, compute in evaluators.items()
        )
        return union_tables(
            [
                to_long(compute(), columns, self.by, "metric", "estimate")
                for columns, compute in requested
                if columns
            ]
        )

    def confusion(self) -> DataFrame:
        return metrics.confusion_matrix(
            self.rows,
            quote(self.outcome.name),
            "pred_class",
            self.outcome.classes,
            *self._per_group,
        )

    def mean_confusion(self) -> DataFrame:
        """Return the confusion matrix averaged over resamples."""
        return aggregate(
            self.per(*self.by, "resample").confusion(),
            [*self.by, "truth", "prediction"],
            mean_n="avg(n)",
        )

    def confusion_summary(self) -> DataFrame:
        """Return all metrics derived from the confusion matrix, one column per metric."""
        if len(self.outcome.classes) != 2:
            return metrics.macro_metrics(self.confusion(), self.by)
        is_predicted_event = f"pred_class = {self.outcome.event_label}"
        return metrics.two_class_metrics(
            self.rows, self._is_event, is_predicted_event, *self._per_group
        )

    def roc_curves(self) -> DataFrame:
        """Return the ROC curve for the positive class, or one-vs-rest curves for a multiclass outcome."""
        if len(self.outcome.classes) == 2:
            return metrics.roc_curve(
                self.rows, self._is_event, "prob", *self._per_group
            )
        truth = quote(self.outcome.name)
        return metrics.class_roc_curves(
            self.rows, truth, "probs", self.outcome.classes, *self._per_group
        )

    def _area(self) -> DataFrame:
        if len(self.outcome.classes) == 2:
            return metrics.roc_auc(self.rows, self._is_event, "prob", *self._per_group)
        truth = quote(self.outcome.name)
        return metrics.hand_till_auc(
            self.rows, truth, "probs", self.outcome.classes, *self._per_group
        )

    @property
    def _per_group(self) -> tuple[Sequence[str], str | None]:
        return self.by, self.outcome.weight and quote(self.outcome.weight)

    @property
    def _is_event(self) -> str:
        return f"{quote(self.outcome.name)} = {self.outcome.event_label}"


@dataclass(frozen=True)
class MaterializedPredictions(Predictions):
    """Approximately ``n_rows`` predictions that are cheap to rescan, with integer group keys such as candidate IDs."""

    n_rows: int = 0

    def _area(self) -> DataFrame:
        classes = self.outcome.classes
        if len(classes) == 2:
            truth = f"NOT ({self._is_event})"
            scores = ["prob"]
        else:
            class_position = f"array_position({metrics.build_class_array_sql(classes)}, {quote(self.outcome.name)})"
            truth = f"if({class_position} > 0, {class_position} - 1, {len(classes)})"
            scores = [f"get(probs, {i})" for i in range(len(classes))]
        if len(classes) < 2 or self.n_rows * len(scores) <= get_rows_per_task(
            self.rows.sparkSession
        ):
            return super()._area()
        return compute_packed_auc(
            self.rows, truth, scores, *self._per_group, self.n_rows
        )
