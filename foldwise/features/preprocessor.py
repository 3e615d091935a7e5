"""Pipelines of preprocessing steps, fitted per resample on training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from foldwise.functions.sql import project, quote
from foldwise.operators.columns import ALL, Columns, get_column_types, resolve_columns
from foldwise.sources.tables import require_columns
from foldwise.stack import SOURCE, ResampleStack


@dataclass(frozen=True)
class Step:
    """A transformation of the selected predictor ``columns``. The step is a no-op if no column matches."""

    columns: Columns = ALL

    # Steps that add or remove rows only affect training and are skipped at scoring time.
    fitting_only: ClassVar[bool] = False
    # Expensive stateless steps at the start of a workflow run before the rows are replicated across resamples.
    before_resampling: ClassVar[bool] = False
    # Steps that do not support weights are fitted on weighted rows expanded to one row per observation.
    takes_weights: ClassVar[bool] = False

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> Any:
        """Compute the state that ``apply`` needs from each resample's training rows."""
        return None

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: Any
    ) -> ResampleStack:
        raise NotImplementedError

    def fit(self, stack: ResampleStack) -> FittedStep:
        columns = resolve_columns(stack.rows, self.columns, among=stack.predictors)
        train_stack = stack if self.takes_weights else stack.expanded()
        return FittedStep(
            self, columns, self.learn(train_stack, columns) if columns else None
        )


@dataclass(frozen=True)
class FittedStep:
    step: Step
    columns: Sequence[str]
    learned: Any

    def apply(self, stack: ResampleStack) -> ResampleStack:
        if not self.columns:
            return stack
        return self.step.apply(
            stack.expanded() if self.step.fitting_only else stack,
            self.columns,
            self.learned,
        )


@dataclass(frozen=True)
class Preprocessor:
    """A sequence of fitted steps and the predictor schema that they were fitted on."""

    key: str
    input_types: dict[str, str]
    steps: Sequence[FittedStep]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        predictors: Sequence[str],
        steps: Sequence[Step],
        outcome: str | None = None,
    ) -> Preprocessor:
        """Fit the steps in order, each on the output of the previous steps."""
        return cls(key, get_column_types(train, predictors), []).extended(
            train, steps, outcome
        )

    def extended(
        self, train: DataFrame, steps: Sequence[Step], outcome: str | None = None
    ) -> Preprocessor:
        """Return a copy with ``steps`` fitted and appended. Existing steps are not refitted."""
        stack = ResampleStack.for_fitting(train, self.key).with_roles(
            outcome, list(self.input_types)
        )
        fitted_steps = list(self.steps)
        n_applied = 0
        for step in steps:
            for previous_step in fitted_steps[n_applied:]:
                stack = previous_step.apply(stack)
            n_applied = len(fitted_steps)
            fitted_steps.append(step.fit(stack))
        return replace(self, steps=fitted_steps)

    def check_inputs(self, df: DataFrame) -> None:
        schema = ", ".join(
            f"{quote(name)} {data_type}" for name, data_type in self.input_types.items()
        )
        require_columns(df, schema, "The table to score")

    def learned(self, step_type: type[Step]) -> Any:
        """Return the fitted state of the first step of the given type."""
        return next(
            fitted.learned
            for fitted in self.steps
            if isinstance(fitted.step, step_type)
        )

    def stack_of(self, df: DataFrame) -> ResampleStack:
        self.check_inputs(df)
        stack = ResampleStack.for_scoring(df, self.key, list(self.input_types))
        for fitted in self.steps:
            stack = stack if fitted.step.fitting_only else fitted.apply(stack)
        return stack

    def transform(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` with the non-predictor columns first, followed by the transformed predictors."""
        stack = self.stack_of(df)
        passthrough = [
            name
            for name in df.columns
            if name not in self.input_types and name not in stack.predictors
        ]
        select_exprs = {name: f"{SOURCE}.{quote(name)}" for name in passthrough} | {
            name: quote(name) for name in stack.predictors
        }
        return project(stack.rows, [], **select_exprs)
