"""Principal component analysis of a matrix with few rows and any number of columns, stored in long format.

The matrix is never pivoted into Spark columns. Each matrix column becomes one record, is standardised within its task,
and adds its outer product to a rows-by-rows Gram matrix, whose eigenvectors give the principal components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foldwise.functions.algebra import top_eigenpairs
from foldwise.functions.arrow import call_arrow_udf, from_matrix, to_floats
from foldwise.functions.sql import aggregate, project, quote
from foldwise.operators.reshape import collect_axis_values
from foldwise.operators.summing import sum_batches
from foldwise.runtime import materialize
from foldwise.sources.tables import create_local_table

MAX_MATRIX_ROWS = 4096


@dataclass(frozen=True)
class WideComponents:
    """The leading principal axes of a standardised matrix, each signed so its largest-magnitude score is positive."""

    row: str
    column: str
    labels: list[str]
    records: DataFrame
    fill: float
    singular_values: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        row: str,
        column: str,
        value: str,
        fill: float,
        components: int,
    ) -> WideComponents:
        """Fit to a table with one value per row label and column.

        Exact duplicates are dropped and missing cells are imputed with ``fill``. For a tall matrix with more than
        ``MAX_MATRIX_ROWS`` rows, use the ``PrincipalComponents`` step instead.
        """
        labels = collect_axis_values(cells, row, MAX_MATRIX_ROWS)
        row_index_df = create_local_table(
            cells.sparkSession, enumerate(labels), f"_place int, {quote(row)} string"
        )
        entries_expr = f"collect_set(struct(_place, double({quote(value)})))"
        records_df = materialize(
            aggregate(
                cells.join(broadcast(row_index_df), row),
                [column],
                _entries=entries_expr,
            )
        )
        gram_by_key = sum_batches(
            records_df.select("_entries"),
            partial(_compute_gram_matrix, len(labels), fill),
        )
        eigenvalues, eigenvectors = top_eigenpairs(
            gram_by_key.get(0, np.zeros((len(labels), len(labels)))), components
        )
        return cls(
            row, column, labels, records_df, fill, np.sqrt(eigenvalues), eigenvectors
        )

    def scores(self) -> DataFrame:
        """Return each row label with its ``scores`` array. Components beyond the matrix's rank are omitted."""
        scores = zip(self.labels, (self.axes * self.singular_values).tolist())
        return create_local_table(
            self.records.sparkSession,
            scores,
            f"{quote(self.row)} string, scores array<double>",
        )

    def loadings(self) -> DataFrame:
        """Return (column, component, loading) rows for all non-constant matrix columns."""
        loadings_fn = partial(
            _compute_loadings, self.axes / self.singular_values, self.fill
        )
        with_loadings_df = self.records.withColumn(
            "_all",
            call_arrow_udf(
                self.records.sparkSession, loadings_fn, "array<double>", "_entries"
            ),
        )
        exploded_df = materialize(
            with_loadings_df.selectExpr(
                quote(self.column), "posexplode_outer(_all) AS (_axis, loading)"
            )
        )
        return project(
            exploded_df.where("loading IS NOT NULL"),
            [self.column],
            component="_axis + 1",
            loading="loading",
        )


def _standardise_entries(entries: pa.ListArray, n_rows: int, fill: float) -> np.ndarray:
    """Return one row of z-scores per record, or NaNs if the record is constant."""
    row_indices, cell_values = entries.flatten().flatten()
    dense = np.full((len(entries), n_rows), fill, float)
    record_indices = np.repeat(
        np.arange(len(entries)), entries.value_lengths().to_numpy()
    )
    dense[record_indices, row_indices.to_numpy()] = np.nan_to_num(
        to_floats(cell_values), nan=fill
    )
    centred = dense - dense.mean(axis=1, keepdims=True)
    variance = np.einsum("ij,ij->i", centred, centred) / max(n_rows - 1, 1)
    return (
        centred
        / np.where(np.ptp(dense, axis=1) > 0, np.sqrt(variance), np.nan)[:, None]
    )


def _compute_gram_matrix(
    n_rows: int, fill: float, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    z_scores = np.nan_to_num(_standardise_entries(batch["_entries"], n_rows, fill))
    yield 0, z_scores.T @ z_scores


def _compute_loadings(
    scaled_axes: np.ndarray, fill: float, entries: pa.ListArray
) -> pa.ListArray:
    return from_matrix(
        _standardise_entries(entries, len(scaled_axes), fill) @ scaled_axes
    )
