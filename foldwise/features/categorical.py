"""Steps that handle rare, unseen and missing levels in categorical predictors and encode them as indicators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.features.preprocessor import Step
from foldwise.functions.sql import aggregate, derive, number, project, quote, text
from foldwise.functions.strings import clean_names
from foldwise.operators.columns import TEXT, Columns
from foldwise.operators.groups import with_share
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import top_with_ties
from foldwise.operators.reshape import MAX_WIDE_COLUMNS, to_long
from foldwise.runtime import materialize
from foldwise.stack import RESAMPLE, ResampleStack


def _count_levels(
    stack: ResampleStack, columns: Sequence[str], include_nulls: bool = False
) -> DataFrame:
    long_df = to_long(
        stack.fitting_rows,
        columns,
        [RESAMPLE, *stack.weight_columns],
        value="level",
        as_type="string",
    )
    filtered_df = long_df if include_nulls else long_df.where("level IS NOT NULL")
    return aggregate(
        filtered_df, [RESAMPLE, "column_name", "level"], n=f"sum({stack.weight or 1})"
    )


def _is_in_levels_sql(
    stack: ResampleStack, name: str, levels: dict[int, Sequence[str]]
) -> str:
    """Build a SQL membership predicate. A single resample uses an IN list, which Spark evaluates with a hash set."""
    if len(stack.resamples) == 1 and (
        resample_levels := levels.get(stack.resamples[0])
    ):
        return f"({quote(name)} IN ({', '.join(map(text, resample_levels))}))"
    return f"array_contains({stack.per_resample(levels, 'array<string>', default=[])}, {quote(name)})"


@dataclass(frozen=True)
class CastToCategorical(Step):
    """Cast numeric or boolean columns to strings so that they are treated as categorical."""

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        return stack.derive({name: f"string({quote(name)})" for name in columns})


@dataclass(frozen=True)
class FillMissingLevel(Step):
    """Replace nulls with a dedicated level named ``label``."""

    columns: Columns = TEXT
    label: str = "unknown"

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: None
    ) -> ResampleStack:
        return stack.derive(
            {name: f"coalesce({quote(name)}, {text(self.label)})" for name in columns}
        )


class _LevelCountStep(Step):
    takes_weights = True


class _LevelPoolingStep(_LevelCountStep):
    label: str

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        def build_pooling_sql(name: str) -> str:
            return f"if(NOT {_is_in_levels_sql(stack, name, learned[name])}, {text(self.label)}, {quote(name)})"

        return stack.derive({name: build_pooling_sql(name) for name in columns})


@dataclass(frozen=True)
class PoolRareLevels(_LevelPoolingStep):
    """Pool unseen levels and levels whose relative training frequency is below ``threshold``. Nulls are preserved.

    Frequencies are computed over non-null rows, or over all rows if ``of_all_rows`` is set.
    """

    columns: Columns = TEXT
    threshold: float = 0.05
    label: str = "other"
    of_all_rows: bool = False

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        freq_df = with_share(
            _count_levels(stack, columns, self.of_all_rows), [RESAMPLE, "column_name"]
        )
        return stack.gather(
            freq_df.where(f"level IS NOT NULL AND share >= {number(self.threshold)}"),
            columns,
            "level",
        )


@dataclass(frozen=True)
class KeepTopLevels(_LevelPoolingStep):
    """Keep the ``count`` most frequent levels, including ties, and pool the rest. Nulls are preserved."""

    columns: Columns = TEXT
    count: int = 10
    label: str = "Other"

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        top_levels_df = top_with_ties(
            _count_levels(stack, columns), "n", self.count, [RESAMPLE, "column_name"]
        )
        return stack.gather(top_levels_df, columns, "level")


@dataclass(frozen=True)
class MarkUnseenLevels(_LevelCountStep):
    """Relabel levels not seen in training. Known levels are kept in a DataFrame, so any cardinality is supported."""

    columns: Columns = TEXT
    label: str = "new"

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> DataFrame:
        return materialize(_count_levels(stack, columns))

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: DataFrame
    ) -> ResampleStack:
        df = stack.rows
        for name in columns:
            seen_df = project(
                learned.where(f"column_name = {text(name)}"),
                [RESAMPLE],
                **{name: "level"},
                _seen="true",
            )
            relabel_sql = (
                f"if(_seen OR {quote(name)} IS NULL, {quote(name)}, {text(self.label)})"
            )
            df = derive(
                join_lookup(df, seen_df, [RESAMPLE, name]), {name: relabel_sql}
            ).drop("_seen")
        return stack.with_rows(df)


@dataclass(frozen=True)
class Indicators(_LevelCountStep):
    """Dummy-encode string columns as 0/1 columns named ``<column>_<level>`` in snake case.

    Nulls stay null and unseen levels encode as all zeros. The first level in byte order is the baseline and is dropped
    unless ``one_hot`` is set. Learners do their own encoding; use this step when later steps need numeric input.
    """

    columns: Columns = TEXT
    one_hot: bool = False

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        return stack.gather(_count_levels(stack, columns), columns, "level")

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        names, exprs = [], []
        for name in columns:
            encoded_levels = {
                resample: set(levels[not self.one_hot :])
                for resample, levels in learned[name].items()
            }
            for level in sorted(set().union(*encoded_levels.values())):
                is_encoded = stack.per_resample(
                    {r: int(level in levels) for r, levels in encoded_levels.items()},
                    "double",
                    default=0,
                )
                names.append(f"{name}_{level}")
                exprs.append(f"double({quote(name)} = {text(level)}) * {is_encoded}")
        if len(names) > MAX_WIDE_COLUMNS:
            raise ValueError(
                f"{len(names):,} indicator columns are too many; pool the rare levels first."
            )
        return stack.derive(
            dict(zip(clean_names(names, taken=stack.rows.columns), exprs)),
            dropping=columns,
        )


@dataclass(frozen=True)
class SparseIndicators(_LevelCountStep):
    """Sparse variant of ``Indicators`` that replaces each level with the exact name of its active indicator.

    The baseline has no indicator and maps to an empty string. Unseen levels map to ``<column>_<unseen>``, and nulls
    are preserved.
    """

    columns: Columns = TEXT
    unseen: str = "new"

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        return stack.gather(_count_levels(stack, columns), columns, "level")

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        def build_indicator_sql(name: str) -> str:
            baseline = stack.per_resample(
                {resample: levels[0] for resample, levels in learned[name].items()},
                "string",
            )
            level = f"if(NOT {_is_in_levels_sql(stack, name, learned[name])}, {text(self.unseen)}, {quote(name)})"
            return f"if({quote(name)} = {baseline}, '', concat({text(name + '_')}, {level}))"

        return stack.derive({name: build_indicator_sql(name) for name in columns})
