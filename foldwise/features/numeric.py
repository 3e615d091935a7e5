"""Steps that derive, rescale or combine numeric predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from foldwise.features.preprocessor import Step
from foldwise.functions import weights
from foldwise.functions.dates import calendar_part
from foldwise.functions.sql import number, quote
from foldwise.operators.columns import NUMERIC, Columns, ColumnSelector, resolve_columns
from foldwise.stack import ResampleStack


@dataclass(frozen=True)
class LogTransform(Step):
    """Replace x with ln(x + offset), or with null if x + offset is not positive."""

    columns: Columns = NUMERIC
    offset: float = 0.0

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        return stack.derive(
            {name: f"ln({quote(name)} + {number(self.offset)})" for name in columns}
        )


@dataclass(frozen=True)
class Standardise(Step):
    """Subtract the mean and, if ``scale`` is set, divide by the sample standard deviation.

    When scaling, values in a zero-variance column are replaced with ``if_constant``.
    """

    columns: Columns = NUMERIC
    scale: bool = True
    if_constant: float | None = 0.0
    takes_weights = True

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        def build_stats_sql(value: str) -> str:
            stddev = weights.standard_deviation(value, stack.weight, sample=True)
            divisor = (
                f"if(min({value}) < max({value}), {stddev}, null)"
                if self.scale
                else "1D"
            )
            return f"array({weights.mean(value, stack.weight)}, {divisor})"

        return stack.summarise(
            {name: build_stats_sql(f"double({quote(name)})") for name in columns}
        )

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        def build_standardise_sql(name: str) -> str:
            mean, divisor = (
                stack.per_resample(
                    {r: stats[i] for r, stats in learned[name].items()}, "double"
                )
                for i in (0, 1)
            )
            value = f"double({quote(name)})"
            return f"if({divisor} > 0, ({value} - {mean}) / {divisor}, {value} * 0 + {number(self.if_constant)})"

        return stack.derive({name: build_standardise_sql(name) for name in columns})


@dataclass(frozen=True)
class AddInteractions(Step):
    """Add pairwise interaction terms between ``columns`` and ``others``, named ``<column>_x_<other>``."""

    others: Columns = ()

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        others = resolve_columns(stack.rows, self.others, among=stack.predictors)
        pairs = [(a, b) for a in columns for b in others if a != b]
        return stack.derive(
            {f"{a}_x_{b}": f"double({quote(a)}) * double({quote(b)})" for a, b in pairs}
        )


@dataclass(frozen=True)
class ExtractDateParts(Step):
    """Replace dates with ``<column>_<part>`` columns. Supported parts are 'weekday', 'month', 'year' and 'week'."""

    columns: Columns = ColumnSelector(("date", "timestamp"))
    parts: Sequence[str] = ("weekday", "month", "year")

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        part_exprs = {
            f"{name}_{part}": calendar_part(name, part)
            for name in columns
            for part in self.parts
        }
        return stack.derive(part_exprs, dropping=columns)
