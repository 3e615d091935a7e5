"""K-nearest-neighbour models and neighbour-based adjustment of other models' predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql import to_sql_literal, derive, number, project, quote
from foldwise.models.base import SCORES_COLUMN, Learner, Model, ModelPart, Share
from foldwise.models.blocks import Block, Procedure
from foldwise.models.design import Design
from foldwise.models.encoding import Encoding
from foldwise.operators.metrics import build_class_array_sql
from foldwise.operators.neighbour_index import NeighbourIndex, choose_slack
from foldwise.operators.neighbours import nearest
from foldwise.operators.points import GROUP, POINT
from foldwise.runtime import materialize, materialize_parquet
from foldwise.stack import RESAMPLE

# A neighbour at distance d has weight 1 / (d + DISTANCE_OFFSET).
DISTANCE_OFFSET = 0.5


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Predicts the distance-weighted mean outcome, or class proportions, of the nearest training rows.

    Standardise the predictors first. With many predictors, set ``recall`` below 1 to use an approximate index.
    """

    neighbours: int = 5
    recall: float = 1.0

    @property
    def adjusting_neighbours(self) -> int:
        return self.neighbours

    @property
    def neighbour_recall(self) -> float:
        return self.recall

    @classmethod
    def procedures(
        cls, candidates: Sequence[Learner], workload: Share
    ) -> list[Procedure]:
        """Return no training procedures: k-NN is the neighbour adjustment of a model that always predicts zero."""
        return []


@dataclass(frozen=True)
class NeighbourAdjustedModel(Model):
    """A model that adds the weighted mean residual of the nearest training rows (``donors``) to its predictions.

    When ``donors`` is an index, every search uses the ``slack`` tuned on the training rows, regardless of which rows
    are being scored.
    """

    donors: DataFrame | NeighbourIndex
    neighbours: Sequence[int]
    slack: float = 0.0

    def with_scores(self, df: DataFrame, where: str = "true") -> DataFrame:
        points_df = materialize(_add_point_columns(self, df, where))
        neighbours_df = self._with_neighbours(
            points_df.where(f"{POINT}[0] IS NOT NULL")
        )
        counts_sql = to_sql_literal(
            np.repeat(self.neighbours, self.encoding.n_outputs).tolist(), "array<int>"
        )

        def build_weighted_sum(value_sql: str) -> str:
            term_sql = f"{value_sql} / (n.distance + {number(DISTANCE_OFFSET)})"
            return f"aggregate(slice(neighbours, 1, {counts_sql}[i]), 0D, (total, n) -> total + {term_sql})"

        adjustment_sql = f"coalesce(try_divide({build_weighted_sum('n._residuals[i]')}, {build_weighted_sum('1')}), 0)"
        adjusted_df = project(
            neighbours_df,
            df.columns,
            **{
                SCORES_COLUMN: f"transform({SCORES_COLUMN}, (score, i) -> score + {adjustment_sql})"
            },
        )
        return adjusted_df.unionByName(
            project(points_df.where(f"{POINT}[0] IS NULL"), adjusted_df.columns)
        )

    def _with_neighbours(self, queries_df: DataFrame) -> DataFrame:
        if isinstance(self.donors, NeighbourIndex):
            return self.donors.nearest(queries_df, self.slack)
        return nearest(
            queries_df, self.donors, "_donor", max(self.neighbours), are_stored=True
        )


def adjust_by_neighbours(
    model: Model, design: Design, neighbours: Sequence[int], recall: float
) -> NeighbourAdjustedModel:
    stack = design.stack
    label_sql = quote(stack.outcome)
    if design.classes:
        label_sql = f"{label_sql} = {build_class_array_sql(design.classes)}[i % {len(design.classes)}]"
    donors_df = project(
        _add_point_columns(model, stack.fitting_rows),
        [GROUP, POINT],
        _donor=quote(stack.key),
        _residuals=f"transform({SCORES_COLUMN}, (_score, i) -> double({label_sql}) - _score)",
    )
    valid_donors_df = materialize_parquet(donors_df).where(f"{POINT}[0] IS NOT NULL")
    exact_model = NeighbourAdjustedModel(
        model.encodings,
        model.parts,
        model.n_candidates,
        valid_donors_df,
        list(neighbours),
    )
    if recall == 1:
        return exact_model
    # Recall is measured with the training rows as a proxy for future queries, so self-matches must be excluded.
    index = NeighbourIndex.of(
        valid_donors_df, "_donor", max(neighbours), exclude_self=True
    )
    return replace(
        exact_model,
        donors=replace(index, exclude_self=False),
        slack=choose_slack(index.recalls(valid_donors_df), recall),
    )


def _add_point_columns(model: Model, df: DataFrame, where: str = "true") -> DataFrame:
    width = max(1, *(len(encoding.terms) for encoding in model.encodings.values()))
    columns = {
        SCORES_COLUMN: model.scores(where),
        POINT: model.per_row(partial(_build_padded_matrix, width), width, where),
    }
    return derive(df, {GROUP: RESAMPLE}).withColumns(columns)


def _build_padded_matrix(
    width: int, encoding: Encoding, parts: Sequence[ModelPart], block: Block
) -> np.ndarray:
    return np.pad(block.matrix, [(0, 0), (0, width - block.width)])
