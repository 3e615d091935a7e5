"""All resamples of a table stacked into one DataFrame, so that each Spark job processes every fold at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from foldwise.functions.numbers import non_finite_to_null
from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    derive,
    project,
    quote,
    quote_all,
    text,
)
from foldwise.operators.quantiles import Distribution
from foldwise.operators.reshape import to_long
from foldwise.runtime import collect_bounded

RESAMPLE = "_resample"
IN_FIT_SET = "_fitted"
SEED = "_seed"
SOURCE = "_source"
WEIGHT = "_case_weight"
FULL_DATA_RESAMPLE = 0

_COPIES_PER_CHUNK = 4096


@dataclass(frozen=True)
class ResampleStack:
    """Rows tagged with a ``RESAMPLE`` ID, an ``IN_FIT_SET`` flag (training or holdout) and a random ``SEED``.

    A fit without resampling uses the single resample ``FULL_DATA_RESAMPLE``. ``vocabularies`` lists the terms of each
    sparse column. In a ``weighted`` stack, ``WEIGHT`` holds each row's frequency weight.
    """

    rows: DataFrame
    key: str
    resamples: Sequence[int] = (FULL_DATA_RESAMPLE,)
    outcome: str | None = None
    predictors: Sequence[str] = ()
    vocabularies: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weighted: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        resamples: Iterable[int],
        resample_expr: str,
        in_fit_set_expr: str,
        copy_expr: str = "0",
    ) -> ResampleStack:
        """Build a stack by tagging rows with SQL expressions. ``copy_expr`` distinguishes a row's copies in a resample."""
        tag_exprs = {
            RESAMPLE: f"int({resample_expr})",
            IN_FIT_SET: in_fit_set_expr,
            SEED: f"xxhash64({quote(key)}, int({copy_expr}))",
        }
        return cls(derive(df, tag_exprs), key, tuple(resamples))

    @classmethod
    def for_fitting(cls, df: DataFrame, key: str) -> ResampleStack:
        return cls.of(df, key, [FULL_DATA_RESAMPLE], str(FULL_DATA_RESAMPLE), "true")

    @classmethod
    def for_scoring(
        cls, df: DataFrame, key: str, predictors: Sequence[str]
    ) -> ResampleStack:
        """Build a stack for fitted steps, preserving each input row in ``SOURCE``. Key and outcome columns are optional."""
        key_expr = (
            quote(key)
            if key in df.columns
            else f"md5(to_json(struct({', '.join(quote_all(predictors))})))"
        )
        projected_df = project(df, predictors, **{key: key_expr, SOURCE: "struct(*)"})
        return replace(
            cls.of(
                non_finite_to_null(projected_df, predictors),
                key,
                [FULL_DATA_RESAMPLE],
                str(FULL_DATA_RESAMPLE),
                "false",
            ),
            predictors=predictors,
        )

    def with_roles(
        self,
        outcome: str | None,
        predictors: Sequence[str],
        weight_column: str | None = None,
    ) -> ResampleStack:
        """Select only the columns that a model needs, converting non-finite numbers to null.

        ``weight_column`` holds frequency weights. Rows with a null or zero weight are dropped.
        """
        stack = self._counted_by(weight_column) if weight_column else self
        model_columns = [*([outcome] if outcome else []), *predictors]
        projected_df = project(
            stack.rows,
            [
                self.key,
                RESAMPLE,
                IN_FIT_SET,
                SEED,
                *model_columns,
                *stack.weight_columns,
            ],
        )
        return replace(
            stack,
            rows=non_finite_to_null(projected_df, model_columns),
            outcome=outcome,
            predictors=tuple(predictors),
        )

    def times(self, factor_expr: str) -> ResampleStack:
        """Multiply each row's frequency weight by a SQL expression."""
        weighted_df = derive(
            self.rows, {WEIGHT: f"bigint({factor_expr}) * {self.weight or 1}"}
        )
        return replace(self, rows=weighted_df, weighted=True)

    def _counted_by(self, column: str) -> ResampleStack:
        if not isinstance(self.rows.schema[column].dataType, IntegralType):
            raise ValueError(f"The weight {column} must be a whole number of cases.")
        weight_expr = f"if({quote(column)} < 0, raise_error({text(f'The weight {column} is negative.')}), {quote(column)})"
        return self.with_rows(self.rows.where(f"{weight_expr} > 0")).times(
            quote(column)
        )

    @property
    def weight(self) -> str | None:
        return WEIGHT if self.weighted else None

    @property
    def weight_columns(self) -> list[str]:
        return [WEIGHT] if self.weighted else []

    def expanded(self) -> ResampleStack:
        """Replicate training rows by weight, for operations without weight support. Holdout rows keep their ``WEIGHT``."""
        if not self.weighted:
            return self
        n_copies_expr = f"if({IN_FIT_SET}, {WEIGHT}, 1)"
        chunks_df = derive(
            self.rows,
            _first=f"explode(sequence(1L, {n_copies_expr}, {_COPIES_PER_CHUNK}L))",
        )
        copies_df = derive(
            chunks_df,
            _copy=f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, {n_copies_expr})))",
        )
        seed_expr = f"if(_copy = 1, {SEED}, xxhash64({quote(self.key)}, int(_copy)))"
        expanded_df = derive(
            copies_df, {SEED: seed_expr, WEIGHT: f"if({IN_FIT_SET}, 1, {WEIGHT})"}
        ).drop("_first", "_copy")
        return replace(self, rows=expanded_df, weighted=False)

    @property
    def fitting_rows(self) -> DataFrame:
        return self.rows.where(IN_FIT_SET)

    @property
    def labelled_rows(self) -> DataFrame:
        """Training rows with a non-null outcome."""
        return self.rows.where(f"{IN_FIT_SET} AND {quote(self.outcome)} IS NOT NULL")

    def with_rows(self, df: DataFrame) -> ResampleStack:
        return replace(self, rows=df)

    def derive(
        self, expressions: Mapping[str, str], dropping: Sequence[str] = ()
    ) -> ResampleStack:
        """Add or replace predictors using SQL expressions, and drop the columns in ``dropping``."""
        new_columns = [name for name in expressions if name not in self.rows.columns]
        predictors = tuple(
            name for name in (*self.predictors, *new_columns) if name not in dropping
        )
        derived_df = derive(self.rows, expressions)
        return replace(
            self,
            rows=derived_df.drop(*dropping) if dropping else derived_df,
            predictors=predictors,
        )

    def summarise(self, aggregates: Mapping[str, str]) -> dict[str, dict[int, Any]]:
        """Compute SQL aggregates over each resample's training rows, keyed by name and then by resample."""
        summaries = aggregate(self.fitting_rows, [RESAMPLE], **aggregates).collect()
        return {
            name: {row[RESAMPLE]: row[name] for row in summaries} for name in aggregates
        }

    def quantiles(
        self, columns: Sequence[str], probabilities: Sequence[float]
    ) -> dict[str, dict[int, list[float]]]:
        """Compute exact quantiles over each resample's training rows, keyed by column and then by resample."""
        long_df = to_long(
            self.fitting_rows, columns, [RESAMPLE, *self.weight_columns]
        ).where("value IS NOT NULL")
        group_keys = [RESAMPLE, "column_name"]
        distribution = Distribution(
            aggregate(long_df, [*group_keys, "value"], n=f"sum({self.weight or 1})"),
            group_keys,
        )
        quantiles_by_column = self.gather(
            distribution.summary(probabilities), columns, "quantiles"
        )
        return {
            name: {
                resample: values[0]
                for resample, values in quantiles_by_column[name].items()
            }
            for name in columns
        }

    @staticmethod
    def gather(
        df: DataFrame, columns: Sequence[str], value_column: str
    ) -> dict[str, dict[int, list]]:
        """Collect a small (RESAMPLE, column_name, value) DataFrame into sorted lists, keyed by column and resample."""
        values_by_column = {name: {} for name in columns}
        for name, resample, value in sorted(
            collect_bounded(
                df.select("column_name", RESAMPLE, value_column),
                f"learned {value_column}s",
            )
        ):
            values_by_column[name].setdefault(resample, []).append(value)
        return values_by_column

    def per_resample(
        self, values: Mapping[int, Any], data_type: str, default: Any = None
    ) -> str:
        """Build a SQL expression that looks up the value learned for each row's resample."""
        lookup = [
            values.get(resample, default) for resample in range(max(self.resamples) + 1)
        ]
        first_value = lookup[self.resamples[0]]
        if all(lookup[resample] == first_value for resample in self.resamples):
            return to_sql_literal(first_value, data_type)
        return f"{to_sql_literal(lookup, f'array<{data_type}>')}[{RESAMPLE}]"
