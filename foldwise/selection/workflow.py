"""Pipelines of preprocessing steps and a learner that are fitted, saved and applied as a unit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame

from foldwise.features.preprocessor import Preprocessor, Step
from foldwise.functions.sql import derive, quote, quote_all
from foldwise.models.base import SCORES_COLUMN, Learner, Model, RowFunction
from foldwise.models.design import Design
from foldwise.models.training import fit
from foldwise.operators.columns import get_column_types
from foldwise.runtime import materialize
from foldwise.selection.predictions import Outcome, Predictions
from foldwise.stack import SOURCE, ResampleStack


@dataclass(frozen=True)
class Workflow:
    """An unfitted pipeline that predicts ``outcome`` from ``predictors``, with rows identified by ``key``.

    A string or boolean outcome implies classification and a numeric one regression; clustering has no outcome.
    ``event`` is the class whose probability is reported and defaults to the first. ``classes`` lists labels that may
    be absent from the training data. ``weight`` names a frequency weight column: steps, learners and metrics give
    the same results as if each row were repeated that many times.
    """

    key: str
    outcome: str | None
    predictors: Sequence[str]
    learner: Learner
    steps: Sequence[Step] = ()
    event: Any = None
    classes: Sequence = ()
    weight: str | None = None

    def with_parameters(self, parameters: Mapping[str, Any]) -> Workflow:
        """Return a copy with each parameter set on the learner if it has that field, otherwise on the steps that do."""

        def select_params(component: Any, params: Mapping[str, Any]) -> dict[str, Any]:
            return {
                f.name: params[f.name] for f in fields(component) if f.name in params
            }

        learner_params = select_params(self.learner, parameters)
        step_params = {
            name: value
            for name, value in parameters.items()
            if name not in learner_params
        }
        unknown = set(step_params).difference(
            *(select_params(step, step_params) for step in self.steps)
        )
        if unknown:
            raise ValueError(
                f"Nothing in the workflow has the parameters {', '.join(sorted(unknown))}"
            )
        steps = [
            replace(step, **select_params(step, step_params)) for step in self.steps
        ]
        return replace(
            self, learner=replace(self.learner, **learner_params), steps=steps
        )

    def using(self, learner: Learner, *extra_steps: Step) -> Workflow:
        """Return a copy with the learner replaced and any extra steps appended."""
        return replace(self, learner=learner, steps=[*self.steps, *extra_steps])

    def design_of(self, preprocessed_stack: ResampleStack) -> Design:
        known_classes = [*self.classes, *([] if self.event is None else [self.event])]
        return Design.learn(preprocessed_stack, self.learner.needs, known_classes)

    def outcome_of(self, design: Design) -> Outcome:
        return Outcome(self.outcome, design.classes, self.event, self.weight)

    def fit(self, train: DataFrame) -> FittedWorkflow:
        input_types = get_column_types(train, self.predictors)
        stack = ResampleStack.for_fitting(train, self.key).with_roles(
            self.outcome, self.predictors, self.weight
        )
        fitted_steps = []
        for step in self.steps:
            fitted_steps.append(step.fit(stack))
            stack = fitted_steps[-1].apply(stack)
        preprocessor = Preprocessor(self.key, input_types, fitted_steps)
        design = self.design_of(stack)
        return FittedWorkflow(
            preprocessor,
            self.learner,
            fit(design, [self.learner]),
            self.outcome_of(design),
        )


@dataclass(frozen=True)
class FittedWorkflow:
    """A fitted pipeline that scores any DataFrame with the predictor columns. Rows are scored independently."""

    preprocessor: Preprocessor
    learner: Learner
    model: Model
    outcome: Outcome

    def transform(
        self, df: DataFrame, prepared_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Score every row of ``df``, adding either ``pred`` or ``probs``, ``prob`` and ``pred_class``.

        The preprocessed values of the predictors in ``prepared_columns`` are added in a struct named ``prepared``.
        """
        scored_df = self.model.with_scores(self.preprocessor.stack_of(df).rows)
        prepared_exprs = (
            [f"struct({', '.join(quote_all(prepared_columns))}) AS prepared"]
            if prepared_columns
            else []
        )
        return self.outcome.read_scores(
            scored_df.selectExpr(f"{SOURCE}.*", *prepared_exprs, SCORES_COLUMN)
        )

    def assess(self, df: DataFrame) -> Predictions:
        """Score labelled rows and materialize the predictions so that multiple summaries can reuse them."""
        return Predictions(materialize(self.transform(df)), self.outcome)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Score requests and add a ``status``. Rows with a null or NaN predictor get 'rejected' and null predictions."""
        self.preprocessor.check_inputs(requests_df)
        not_missing_conditions = [
            f"{quote(name)} IS NOT NULL"
            + (
                f" AND NOT isnan({quote(name)})"
                if data_type in ("double", "float")
                else ""
            )
            for name, data_type in self.preprocessor.input_types.items()
        ]
        scored_df = self.transform(
            derive(
                requests_df,
                status=f"if({' AND '.join(not_missing_conditions)}, 'scored', 'rejected')",
            )
        )
        prediction_columns = [
            name
            for name in scored_df.columns
            if name not in (*requests_df.columns, "status")
        ]
        return derive(
            scored_df,
            {
                name: f"if(status = 'scored', {name}, null)"
                for name in prediction_columns
            },
        )

    def with_row_values(
        self, df: DataFrame, row_function: RowFunction, output_columns: Sequence[str]
    ) -> DataFrame:
        """Add numeric columns that ``row_function`` computes from the fitted model and each preprocessed row."""
        values_df = self.preprocessor.stack_of(df).rows.withColumn(
            "_values", self.model.per_row(row_function, len(output_columns))
        )
        value_exprs = {name: f"_values[{i}]" for i, name in enumerate(output_columns)}
        return derive(values_df.select(f"{SOURCE}.*", "_values"), value_exprs).drop(
            "_values"
        )
