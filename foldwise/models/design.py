"""Fit the feature encoding of each resample: categorical levels, class proportions and bin edges."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from foldwise.functions import weights
from foldwise.functions.arrow import group_indices_by_value, to_floats
from foldwise.functions.sql import (
    aggregate,
    project,
    quote,
    explode_structs,
    struct,
    text,
)
from foldwise.models.encoding import N_CODES, Encoding, Needs
from foldwise.operators.columns import NUMBERS_AND_FLAGS, TEXT, get_column_kind
from foldwise.operators.metrics import build_class_array_sql
from foldwise.operators.summing import MAX_VALUE_CELLS, ValueCounts, sum_batches
from foldwise.runtime import collect_bounded
from foldwise.stack import IN_FIT_SET, RESAMPLE, SEED, WEIGHT, ResampleStack

TARGET_COLUMN = "_target"
INPUTS_COLUMN = "_inputs"
MAX_BINS = MAX_VALUE_CELLS
MAX_INDICATORS = 4096

_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Design:
    """A resample stack and its encodings, ready for training. Only string and boolean outcomes have ``classes``."""

    stack: ResampleStack
    encodings: dict[int, Encoding]
    classes: Sequence

    @classmethod
    def learn(
        cls, stack: ResampleStack, requirements: Needs = Needs(), classes: Sequence = ()
    ) -> Design:
        """Fit the encodings of all resamples in one pass, and compute bin edges in a second."""
        if requirements.max_bins > MAX_BINS:
            raise ValueError(
                f"Trees can use at most {MAX_BINS:,} bins per numeric column."
            )
        stack = stack if requirements.weights else stack.expanded()
        numeric = NUMBERS_AND_FLAGS.of(stack.rows, stack.predictors)
        texts = TEXT.of(stack.rows, stack.predictors)
        vocabularies = {
            name: stack.vocabularies[name]
            for name in stack.predictors
            if name in stack.vocabularies
        }
        unsupported = [
            name
            for name in stack.predictors
            if name not in (*numeric, *texts, *vocabularies)
        ]
        if unsupported:
            raise ValueError(
                f"Turn these predictors into numbers, flags or text first: {', '.join(unsupported)}"
            )
        outcome_kind = (
            get_column_kind(stack.rows, stack.outcome) if stack.outcome else None
        )
        if stack.outcome:
            stack = stack.with_rows(
                stack.rows.where(
                    f"NOT {IN_FIT_SET} OR {quote(stack.outcome)} IS NOT NULL"
                )
            )
        level_stats = _compute_level_stats(stack, texts, outcome_kind)
        if outcome_kind == "flag":
            classes = [False, True]
        elif outcome_kind == "text":
            classes = sorted(
                {
                    *classes,
                    *(row.label for rows in level_stats.values() for row in rows),
                }
                - {None}
            ) or [""]
        template = Encoding(
            requirements, numeric, dict.fromkeys(texts, ()), vocabularies, 0, 0
        )
        encodings = {
            resample: _build_encoding(template, level_stats[resample], classes)
            for resample in stack.resamples
        }
        if (
            requirements.matrix
            and max(
                sum(map(len, encoding.levels.values()))
                for encoding in encodings.values()
            )
            > MAX_INDICATORS
        ):
            raise ValueError(
                f"The text predictors have more than {MAX_INDICATORS:,} levels; pool the rare ones first."
            )
        if any(
            len(levels) >= N_CODES
            for encoding in encodings.values()
            for levels in encoding.levels.values()
        ):
            raise ValueError(
                f"A text predictor has {N_CODES:,} levels or more; pool the rare ones first."
            )
        if requirements.max_bins and numeric:
            edges = _compute_bin_edges(stack, numeric, requirements.max_bins)
            encodings = {
                resample: replace(encoding, edges=edges.get(resample, {}))
                for resample, encoding in encodings.items()
            }
        return cls(stack, encodings, classes)

    def only(self, resamples: Iterable[int]) -> Design:
        """Return the design filtered to the given resamples."""
        encodings = {resample: self.encodings[resample] for resample in resamples}
        filtered_df = self.stack.rows.where(
            f"{RESAMPLE} IN ({', '.join(map(str, encodings))})"
        )
        return replace(
            self,
            stack=replace(self.stack, rows=filtered_df, resamples=tuple(encodings)),
            encodings=encodings,
        )

    def training_rows(self, passthrough_columns: Sequence[str] = ()) -> DataFrame:
        """Return the input for training tasks: metadata columns, a numeric target and a struct of the predictors."""
        target = quote(self.stack.outcome) if self.stack.outcome else "0"
        if self.classes:
            target = (
                f"array_position({build_class_array_sql(self.classes)}, {target}) - 1"
            )
        encoded = {
            TARGET_COLUMN: f"double({target})",
            INPUTS_COLUMN: next(iter(self.encodings.values())).inputs,
        }
        selected_columns = dict.fromkeys(
            [
                RESAMPLE,
                IN_FIT_SET,
                SEED,
                *self.stack.weight_columns,
                *passthrough_columns,
            ]
        )
        return project(self.stack.rows, selected_columns, **encoded)


def _compute_level_stats(
    stack: ResampleStack, texts: Sequence[str], outcome_kind: str | None
) -> dict[int, list[Row]]:
    """Compute row counts and outcome statistics per resample, level and class. A null ``name`` marks overall totals."""
    outcome = quote(stack.outcome) if stack.outcome else "0"
    label, value = (
        (outcome, "0D")
        if outcome_kind in ("text", "flag")
        else ("string(null)", f"double({outcome})")
    )
    level_structs = [struct(name=text(name), level=quote(name)) for name in texts]
    total_struct = struct(name="string(null)", level="string(null)")
    metadata_columns = RESAMPLE, IN_FIT_SET, *stack.weight_columns
    long_df = stack.rows.selectExpr(
        *metadata_columns,
        f"{label} AS label",
        f"{value} AS y",
        explode_structs([total_struct, *level_structs]),
    )
    stats_df = aggregate(
        long_df.where(f"name IS NULL OR ({IN_FIT_SET} AND level IS NOT NULL)"),
        [RESAMPLE, IN_FIT_SET, "name", "level", "label"],
        n=f"sum({stack.weight or 1})",
        low="min(y)",
        high="max(y)",
        # Round to single precision so that floating-point summation order does not affect the fitted models.
        mean=f"double(float({weights.mean('y', stack.weight)}))",
        sd=f"double(float({weights.standard_deviation('y', stack.weight)}))",
    )
    level_stats = defaultdict(list)
    for row in collect_bounded(
        stats_df, "levels in the text predictors; pool the rare ones first"
    ):
        level_stats[row[RESAMPLE]].append(row)
    return level_stats


def _build_encoding(
    template: Encoding, level_stats: list[Row], classes: Sequence
) -> Encoding:
    overall = [row for row in level_stats if row.name is None and row[IN_FIT_SET]]
    n_fitted = sum(row.n for row in overall)
    class_counts = {row.label: row.n for row in overall}
    level_counts = defaultdict(Counter)
    target_sums = defaultdict(Counter)
    for row in level_stats:
        if row.name is not None:
            level_counts[row.name][row.level] += row.n
            target_sums[row.name][row.level] += row.n * (
                classes.index(row.label) if classes else row.mean
            )
    levels = {name: sorted(level_counts[name]) for name in template.levels}
    ordered_bins = {
        name: np.argsort(
            [
                target_sums[name][level] / level_counts[name][level]
                for level in known_levels
            ],
            kind="stable",
        ).argsort()
        for name, known_levels in levels.items()
        if known_levels
        and template.needs.max_bins
        and template.needs.levels == "ordered"
    }
    return replace(
        template,
        levels=levels,
        ordered_bins=ordered_bins,
        n_fitted=n_fitted,
        n_assessed=sum(row.n for row in level_stats if not row[IN_FIT_SET]),
        class_shares=[
            class_counts.get(label, 0) / max(n_fitted, 1) for label in classes
        ],
        target_mean=overall[0].mean if overall else 0.0,
        target_scale=(overall[0].sd if overall else 0.0) or 1.0,
        target_low=overall[0].low if overall else 0.0,
        target_high=overall[0].high if overall else 0.0,
    )


def _compute_bin_edges(
    stack: ResampleStack, numeric: Sequence[str], max_bins: int
) -> dict[int, dict[str, np.ndarray]]:
    """Compute bin edges per resample and column from the value counts of all training rows."""
    training_df = project(
        stack.fitting_rows, [RESAMPLE, *numeric, *stack.weight_columns]
    )
    counts = sum_batches(
        training_df,
        partial(_value_counts, numeric),
        batch_rows=_VALUES_PER_BATCH // len(training_df.columns) + 1,
    )
    return {
        resample: {
            name: _compute_quantile_edges(values, max_bins)
            for name, values in zip(numeric, column_counts)
        }
        for resample, column_counts in counts.items()
    }


def _value_counts(
    numeric: Sequence[str], rows: pa.RecordBatch
) -> Iterator[tuple[int, tuple[ValueCounts, ...]]]:
    columns = [to_floats(rows[name]) for name in numeric]
    for resample, indices in group_indices_by_value(rows[RESAMPLE].to_numpy()):
        case_weights = (
            rows[WEIGHT].to_numpy()[indices] if WEIGHT in rows.schema.names else None
        )
        yield resample, tuple(
            ValueCounts.of(values[indices], case_weights) for values in columns
        )


def _compute_quantile_edges(values: ValueCounts, max_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent values.

    If that would exceed ``max_bins``, use quantiles that are denser in the tails. Missing values get a separate
    last bin.
    """
    n_cells = len(values.counts)
    missing_edge = [math.inf] if n_cells and values.n_missing else []
    n_bins = max_bins - len(missing_edge)
    split_indices = np.arange(n_cells - 1)
    if n_cells > n_bins:
        quantiles = (1 - np.cos(np.pi * np.arange(1, n_bins) / n_bins)) / 2
        split_indices = np.unique(np.minimum(values.cells_at(quantiles), n_cells - 2))
    return np.append(
        values.high[split_indices] / 2 + values.low[split_indices + 1] / 2, missing_edge
    )
