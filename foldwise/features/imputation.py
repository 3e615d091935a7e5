"""Steps that impute missing values. Within a step, imputed values are never used to impute other values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foldwise.features.preprocessor import Step
from foldwise.functions import weights
from foldwise.functions.sql import (
    aggregate,
    array,
    derive,
    number,
    project,
    quote,
    quote_all,
    explode_structs,
    struct,
)
from foldwise.models.base import SCORES_COLUMN, Learner, Model
from foldwise.models.design import Design
from foldwise.models.linear import LinearRegression
from foldwise.models.training import fit
from foldwise.models.trees.forest import BaggedTrees
from foldwise.operators.cells import Gower
from foldwise.operators.columns import (
    ALL,
    NUMERIC,
    Columns,
    get_column_kind,
    resolve_columns,
)
from foldwise.operators.metrics import build_class_array_sql
from foldwise.operators.offer_search import OFFERS, WANTED, nearest_offers
from foldwise.operators.points import GROUP, POINT
from foldwise.runtime import run_concurrently, materialize
from foldwise.stack import RESAMPLE, SEED, ResampleStack

_LOW_DIMENSION_THRESHOLD = 4


@dataclass(frozen=True)
class MeanImputer(Step):
    """Impute with the mean, or with ``otherwise`` if all training values are null. Booleans are cast to double."""

    columns: Columns = NUMERIC
    otherwise: float | None = None
    takes_weights = True

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        return stack.summarise(
            {
                name: weights.mean(f"double({quote(name)})", stack.weight)
                for name in columns
            }
        )

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        fills = {name: stack.per_resample(learned[name], "double") for name in columns}
        fallback = number(self.otherwise)
        return stack.derive(
            {
                name: f"coalesce(double({quote(name)}), {fill}, {fallback})"
                for name, fill in fills.items()
            }
        )


@dataclass(frozen=True)
class MedianImputer(MeanImputer):
    """Impute with the exact median. Booleans are cast to double."""

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        medians = stack.quantiles(columns, [0.5])
        return {
            name: {
                resample: quantiles[0] for resample, quantiles in medians[name].items()
            }
            for name in columns
        }


@dataclass(frozen=True)
class _ModelImputer(Step):
    """Base imputer that fits one model per column on its non-null rows, with the ``using`` columns as predictors."""

    using: Columns = ALL
    takes_weights = True

    @property
    def learner(self) -> Learner:
        raise NotImplementedError

    def usable(self, model: Model) -> Model:
        return model

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        predictors = resolve_columns(stack.rows, self.using, among=stack.predictors)

        def fit_column_model(name: str) -> tuple[Model, Sequence]:
            train = replace(
                stack,
                rows=stack.fitting_rows,
                outcome=name,
                predictors=[c for c in predictors if c != name],
            )
            design = Design.learn(train, self.learner.needs)
            return self.usable(fit(design, [self.learner])), design.classes

        return dict(
            zip(
                columns,
                run_concurrently(stack.rows.sparkSession, fit_column_model, columns),
            )
        )

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        if stack.rows.isStreaming:
            return stack.with_rows(self._filled(stack, stack.rows, learned))
        has_null = " OR ".join(f"{column} IS NULL" for column in quote_all(columns))
        df = materialize(stack.rows)
        imputed_df = materialize(self._filled(stack, df.where(has_null), learned))
        return stack.with_rows(df.where(f"NOT ({has_null})").unionByName(imputed_df))

    @staticmethod
    def _filled(stack: ResampleStack, df: DataFrame, learned: dict) -> DataFrame:
        fills = {}
        for name, (model, classes) in learned.items():
            scores_col = f"_fill_{len(fills)}"
            df = model.with_scores(
                df, where=f"{quote(name)} IS NULL"
            ).withColumnRenamed(SCORES_COLUMN, scores_col)
            top_class = f"get({build_class_array_sql(classes)}, int(array_position({scores_col}, array_max({scores_col}))) - 1)"
            is_numeric = get_column_kind(stack.rows, name) == "numeric"
            fills[name] = (
                f"coalesce({quote(name)}, {f'{scores_col}[0]' if is_numeric else top_class})"
            )
        return project(derive(df, fills), stack.rows.columns)


@dataclass(frozen=True)
class LinearImputer(_ModelImputer):
    """Impute by linear regression. Rows with a missing numeric predictor remain null.

    If ``only_unique`` is set, nothing is imputed when collinear predictors make the fit rank-deficient.
    """

    columns: Columns = NUMERIC
    only_unique: bool = False

    @property
    def learner(self) -> Learner:
        return LinearRegression()

    def usable(self, model: Model) -> Model:
        valid_parts = {
            r: parts
            for r, parts in model.parts.items()
            if parts[0].estimated.all() or not self.only_unique
        }
        return replace(model, parts=valid_parts)


@dataclass(frozen=True)
class BaggedTreeImputer(_ModelImputer):
    """Impute with bagged trees, which tolerate missing values in their own predictors."""

    trees: int = 25

    @property
    def learner(self) -> Learner:
        return BaggedTrees(trees=self.trees, min_n=20, max_bins=32)


@dataclass(frozen=True)
class DonorPool:
    """Fitted KNN state: the training rows, the distance columns and the per-resample range of each numeric one."""

    rows: DataFrame
    using: Sequence[str]
    ranges: dict[str, dict[int, float]]

    @property
    def metric(self) -> Gower:
        return Gower([name not in self.ranges for name in self.using])

    def offering(self, stack: ResampleStack, columns: Sequence[str]) -> DataFrame:
        """Return one donor point per training row and search space, carrying the values imputed in that space."""
        spaces = self._spaces(columns)
        point_structs = (
            struct(
                **self._place(stack, spaces, excluded_axis),
                **{
                    OFFERS: array(
                        self._offer(name) if name in target_columns else "null"
                        for name in columns
                    )
                },
            )
            for excluded_axis, target_columns in spaces.items()
        )
        return self.rows.selectExpr(quote(stack.key), explode_structs(point_structs))

    def asking(
        self,
        stack: ResampleStack,
        df: DataFrame,
        id_columns: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Return one query point per missing value in ``df``, in the search space for that value's column."""
        spaces = self._spaces(columns)
        null_indices = {
            name: f"if({quote(name)} IS NULL, {index}, null)"
            for index, name in enumerate(columns)
        }
        point_structs = (
            struct(
                **self._place(stack, spaces, excluded_axis),
                _gaps=array(null_indices[name] for name in target_columns),
            )
            for excluded_axis, target_columns in spaces.items()
        )
        points_df = df.selectExpr(
            *quote_all(id_columns), explode_structs(point_structs)
        )
        return derive(points_df, {WANTED: "explode(array_compact(_gaps))"}).drop(
            "_gaps"
        )

    def _spaces(self, columns: Sequence[str]) -> dict[str | None, list[str]]:
        """Group the columns to impute by the axis excluded from their search. Columns under None share one index.

        A query must scan every cell along an axis for which it has no value. With few numeric axes, each axis is split
        many times, so replicating the donors without that axis is cheaper than scanning those cells.
        """
        spaces = {}
        for name in columns:
            spaces.setdefault(
                (
                    name
                    if name in self.ranges
                    and len(self.ranges) <= _LOW_DIMENSION_THRESHOLD
                    else None
                ),
                [],
            ).append(name)
        return spaces

    def _place(
        self,
        stack: ResampleStack,
        spaces: dict[str | None, list[str]],
        excluded_axis: str | None,
    ) -> dict[str, str]:
        return {
            GROUP: f"{RESAMPLE} * {len(spaces)} + {list(spaces).index(excluded_axis)}",
            POINT: array(
                (
                    "double(null)"
                    if name == excluded_axis
                    else self._coordinate(stack, name)
                )
                for name in self.using
            ),
        }

    def _coordinate(self, stack: ResampleStack, name: str) -> str:
        """Build SQL that scales a numeric value by its range, or hashes a level to an exactly representable double."""
        column = quote(name)
        if name not in self.ranges:
            return f"if({column} IS NULL, null, double(shiftright(xxhash64({column}), 12)))"
        value_range = stack.per_resample(self.ranges[name], "double")
        return f"if({value_range} > 0, {column} / {value_range}, {column} * 0D)"

    def _offer(self, name: str) -> str:
        column = quote(name)
        value, level = (
            (column, "null")
            if get_column_kind(self.rows, name) == "numeric"
            else ("null", column)
        )
        return f"if({column} IS NULL, null, {struct(_number=f'double({value})', _level=f'string({level})')})"


@dataclass(frozen=True)
class KNNImputer(Step):
    """Impute with the mean or mode of the nearest training rows that have a non-null value, by Gower distance.

    Distances are computed on the ``using`` columns, with numeric columns scaled by their range. Distance ties are
    broken by the smaller key, and ties for the mode by byte order.
    """

    using: Columns = ALL
    neighbours: int = 5

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> DonorPool:
        predictors = resolve_columns(stack.rows, self.using, among=stack.predictors)
        range_exprs = {
            c: f"double(max({quote(c)})) - min({quote(c)})"
            for c in NUMERIC.of(stack.rows, predictors)
        }
        donors_df = project(
            stack.fitting_rows,
            [stack.key, RESAMPLE, *dict.fromkeys([*predictors, *columns])],
        )
        return DonorPool(
            materialize(donors_df),
            predictors,
            stack.summarise(range_exprs) if range_exprs else {},
        )

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: DonorPool
    ) -> ResampleStack:
        join_keys = [stack.key, RESAMPLE, SEED]
        has_null = " OR ".join(f"{column} IS NULL" for column in quote_all(columns))
        incomplete_df = stack.rows.where(has_null)
        queries_df = learned.asking(stack, incomplete_df, join_keys, columns)
        donors_df = learned.offering(stack, columns)
        neighbours_df = nearest_offers(
            queries_df,
            donors_df,
            stack.key,
            self.neighbours,
            learned.metric,
            len(columns),
        )

        fills_df = _compute_fill_values(neighbours_df, join_keys, columns, stack.rows)
        fill_exprs = {
            name: f"coalesce({quote(name)}, _fills.{quote(name)})" for name in columns
        }
        imputed_df = derive(
            incomplete_df.join(fills_df.hint("merge"), join_keys, "left"), fill_exprs
        ).drop("_fills")
        return stack.with_rows(
            stack.rows.where(f"NOT ({has_null})").unionByName(materialize(imputed_df))
        )


def _compute_fill_values(
    neighbours_df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    source_df: DataFrame,
) -> DataFrame:
    """Return a ``_fills`` struct per row with the neighbours' mean or mode for each missing column."""
    mean_sql = "try_divide(aggregate(offers, 0D, (total, n) -> total + n._number), size(offers))"
    sort_key = struct(
        rarity="-size(filter(offers, other -> other._level = n._level))",
        level="n._level",
    )
    mode_sql = f"array_min(transform(offers, n -> {sort_key})).level"
    estimates_df = project(
        neighbours_df, id_columns, _column=WANTED, _number=mean_sql, _level=mode_sql
    )
    dtypes = dict(source_df.dtypes)
    fills = {}
    for index, name in enumerate(columns):
        estimate = (
            "_number"
            if get_column_kind(source_df, name) == "numeric"
            else f"cast(_level AS {dtypes[name]})"
        )
        fills[name] = f"max(if(_column = {index}, {estimate}, null))"
    return aggregate(estimates_df, id_columns, _fills=struct(**fills))
