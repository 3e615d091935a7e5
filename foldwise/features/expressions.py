"""A step that derives predictors from SQL expressions, so that a saved workflow can score raw input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from foldwise.features.preprocessor import Step
from foldwise.stack import ResampleStack


@dataclass(frozen=True)
class DeriveColumns(Step):
    """Add or replace predictors using Spark SQL ``expressions`` over the existing predictors.

    The expressions are saved with the model and executed at scoring time, so only load models from trusted sources.
    """

    expressions: Mapping[str, str] = field(default_factory=dict)

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        return stack.derive(self.expressions)
