"""Principal component analysis of a sparse matrix with many rows and many columns.

The matrix is stored as a table of non-zero cells and is never centred, since that would make it dense. A random block
of vectors, one entry per row, is refined by subspace iteration. Each iteration multiplies by the matrix and its
transpose, and picks the best block from the span of the last two blocks and their residuals (LOBPCG; Knyazev 2001).
This converges much faster than power iteration when eigenvalues are close together, as in text data.

Vector entries for the most frequent columns are broadcast, up to the broadcast threshold. A row that uses only those
columns is ``packed``: its cells are stored alongside its vector entries and it is never shuffled. The remaining rows
are ``loose`` and are multiplied using a join and a grouped sum. Only the broadcast columns' entries and the vectors'
small Gram matrix are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from foldwise.functions.arrow import call_arrow_udf, from_matrix, to_floats, to_matrix
from foldwise.functions.randomness import DEFAULT_SEED, uniform
from foldwise.functions.sql import aggregate, array, derive, number, project, quote
from foldwise.operators.joins import join, join_sized_lookup, estimate_table_bytes
from foldwise.operators.summing import Moments, sum_batches
from foldwise.runtime import (
    get_broadcast_threshold,
    materialize,
    materialize_with_min_partitions,
    materialize_parquet,
)

OVERSAMPLING_VECTORS = 11

# Variances below this fraction of the matrix's sum of squares are treated as zero.
_VARIANCE_TOLERANCE = 1e-12
# Directions with a norm below this fraction of a unit vector's are treated as zero.
_RANK_TOLERANCE = 1e-5
_TIE_BREAKER = 1e-6
_CHECKPOINT_INTERVAL = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SparseComponents:
    """The leading principal components, up to the matrix's rank, with the sum of ``squares`` of each one's scores.

    ``loadings`` has one row per matrix ``column``, with an array column also named ``loadings``. ``residuals`` measure
    how far each component's scores are from an exact eigenvector, relative to its variance.
    """

    row: str
    column: str
    value: str
    loadings: DataFrame
    loading_bytes: int
    offsets: Sequence[float]
    squares: Sequence[float]
    residuals: Sequence[float]
    grid_step: float

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        rows: DataFrame,
        column: str,
        value: str,
        count: int,
        tolerance: float = 2e-3,
        max_iterations: int = 200,
        seed: int = DEFAULT_SEED,
    ) -> SparseComponents:
        """Fit the top ``count`` principal components of the column-centred matrix.

        ``rows`` must contain every row key exactly once, including rows with no ``cells``. Each cell has a row key, a
        ``column`` and a finite ``value``.
        """
        (row_key,) = rows.columns
        cells = project(cells, [row_key, column, value]).toDF("row", "column", "value")
        matrix = _SparseMatrix.of(cells, rows.toDF("row"), count + OVERSAMPLING_VECTORS)
        min_eigenvalue = _VARIANCE_TOLERANCE * matrix.squares
        random_vector_expr = array(
            uniform(str(seed), str(i), "row")
            for i in range(count + OVERSAMPLING_VECTORS)
        )
        subspace = _Subspace.of(matrix.rows.with_vector(expr(random_vector_expr)))
        ritz = _RitzPairs.at_start(subspace)
        for iteration in range(1, max_iterations + 1):
            if not ritz.fresh.size:
                break
            subspace = subspace.advanced(
                matrix, ritz, iteration % _CHECKPOINT_INTERVAL == 0
            )
            ritz = _RitzPairs.of(
                subspace, len(ritz.values), count + OVERSAMPLING_VECTORS, min_eigenvalue
            )
            if (ritz.residuals[:count] <= tolerance).all():
                break
        else:
            log.warning(
                "The components did not converge; their residuals are %s.",
                ritz.residuals[:count],
            )

        eigenvectors, eigenvalues = ritz.settled(subspace, count, seed)
        augmented_block = subspace.mapped(
            eigenvectors / np.sqrt(eigenvalues)
        ).with_vector(expr("array_append(vector, 1D)"))
        column_vectors_df = materialize_parquet(
            matrix.transposed_times(augmented_block, len(eigenvalues) + 1)
        )
        subspace.rows.packed.unpersist()
        means_expr = array(
            f"sum(vector[{i}] * vector[{len(eigenvalues)}]) / {matrix.n_rows}"
            for i in range(len(eigenvalues))
        )
        return cls(
            row_key,
            column,
            value,
            project(
                column_vectors_df,
                [],
                **{column: "column"},
                loadings=f"slice(vector, 1, {len(eigenvalues)})",
            ),
            matrix.column_bytes(len(eigenvalues)),
            aggregate(column_vectors_df, n="count(*)", means=means_expr).first().means,
            eigenvalues.tolist(),
            ritz.residuals[: len(eigenvalues)].tolist(),
            2.0 ** (math.frexp(math.sqrt(matrix.squares))[1] - 50),
        )

    def scores(self, cells: DataFrame, rows: DataFrame) -> DataFrame:
        """Add a ``scores`` array to ``rows``, which may be new data. Columns not seen during fitting are ignored.

        Terms are rounded to multiples of ``grid_step`` so that their sum is exact and identical rows get equal scores.
        """
        with_loadings_df = join_sized_lookup(
            cells, self.loadings, [self.column], self.loading_bytes
        )
        step = number(self.grid_step)
        component_indices = range(len(self.offsets))
        sum_exprs = {
            f"_sum{i}": f"sum(rint({quote(self.value)} * loadings[{i}] / {step}))"
            for i in component_indices
        }
        scores_expr = array(
            f"coalesce(_sum{i}, 0) * {step} - {number(self.offsets[i])}"
            for i in component_indices
        )
        sums_df = join(
            rows,
            aggregate(with_loadings_df, [self.row], _n="count(*)", **sum_exprs),
            [self.row],
        )
        return project(
            sums_df, rows.columns, scores=f"cast({scores_expr} AS array<double>)"
        )


@dataclass(frozen=True)
class _PartitionedRows:
    """Matrix rows, split into ``packed`` rows that use only broadcast columns and the remaining ``loose`` rows.

    Packed rows store their cells inline as ``places`` (indices into the broadcast columns) and ``amounts`` (values).
    """

    packed: DataFrame
    loose: DataFrame

    def with_vector(self, vector: Column) -> _PartitionedRows:
        return _PartitionedRows(
            self.packed.withColumn("vector", vector),
            self.loose.withColumn("vector", vector),
        )


@dataclass(frozen=True)
class _SparseMatrix:
    """Materialized rows, the ``cells`` of the loose rows, and the broadcast ``common`` columns indexed by ``place``.

    A block of vectors is represented as one ``vector`` array per matrix row or column.
    """

    cells: DataFrame
    rows: _PartitionedRows
    common: DataFrame
    squares: float
    n_rows: int
    n_loose: int
    n_columns: int
    n_common: int
    loose_key_bytes: int
    column_key_bytes: int

    @classmethod
    def of(cls, cells: DataFrame, rows: DataFrame, width: int) -> _SparseMatrix:
        cells, rows = materialize_parquet(cells), materialize_parquet(rows)
        column_stats_df = materialize(
            aggregate(
                cells, ["column"], squares="sum(double(value) * value)", n="count(*)"
            )
        )
        sum_of_squares, n_columns = aggregate(
            column_stats_df, squares="coalesce(sum(squares), 0)", n="count(*)"
        ).first()
        n_common = min(
            get_broadcast_threshold(cells.sparkSession) // (8 * width), n_columns
        )
        top_columns_df = column_stats_df.orderBy(desc("n"), "column").limit(n_common)
        common_df = broadcast(
            materialize_parquet(
                project(
                    top_columns_df,
                    ["column"],
                    place="row_number() OVER (ORDER BY column) - 1",
                )
            )
        )
        indexed_df = join(cells, common_df, ["column"])
        loose_keys_df = indexed_df.where("place IS NULL").select("row").distinct()
        loose_keys_df = (
            materialize_parquet(loose_keys_df)
            if n_common < n_columns
            else rows.limit(0)
        )

        row_cells_expr = (
            "collect_list(struct(place, coalesce(double(value), 0) AS value))"
        )
        row_cells_df = join(
            rows,
            aggregate(
                indexed_df.where("place IS NOT NULL"), ["row"], own=row_cells_expr
            ).hint("merge"),
            ["row"],
        )
        array_exprs = {
            "places": "coalesce(own.place, array())",
            "amounts": "coalesce(own.value, array())",
        }
        packed_df = materialize_with_min_partitions(
            project(
                join(row_cells_df, loose_keys_df, ["row"], "anti"),
                ["row"],
                **array_exprs,
            )
        )
        loose_cells_df, loose_df = (
            (
                materialize_parquet(join(df, loose_keys_df, ["row"], "semi"))
                if n_common < n_columns
                else df.limit(0)
            )
            for df in (cells, rows)
        )
        sizes = (
            rows.count(),
            loose_df.count(),
            n_columns,
            n_common,
            estimate_table_bytes(loose_df),
            estimate_table_bytes(column_stats_df.drop("n")),
        )
        return cls(
            loose_cells_df,
            _PartitionedRows(packed_df, loose_df),
            common_df,
            sum_of_squares,
            *sizes,
        )

    def column_bytes(self, width: int) -> int:
        return self.column_key_bytes + 8 * width * self.n_columns

    def transposed_times(self, block: _PartitionedRows, width: int) -> DataFrame:
        packed_df = block.packed.select("places", "amounts", "vector")
        partial_sums_df = packed_df.mapInArrow(
            partial(_compute_column_sums, self.n_common, width),
            "place long, vector array<double>",
        )
        loose_terms_df = join_sized_lookup(
            self.cells,
            block.loose,
            ["row"],
            self.loose_key_bytes + 8 * width * self.n_loose,
        )
        packed_terms_df = project(
            partial_sums_df.join(self.common, "place"), ["column", "vector"], value="1D"
        )
        return _sum_weighted_vectors(
            packed_terms_df.unionByName(loose_terms_df.drop("row")), "column", width
        )

    def loose_times(self, block: DataFrame, width: int) -> DataFrame:
        return _sum_weighted_vectors(
            join_sized_lookup(self.cells, block, ["column"], self.column_bytes(width)),
            "row",
            width,
        )

    def common_entries(self, block: DataFrame, width: int) -> Broadcast:
        """Collect and broadcast the block's entries for the common columns."""
        common_vectors = (
            join(block, self.common, ["column"], "inner")
            .select("place", "vector")
            .toArrow()
        )
        entries = np.zeros((width, self.n_common))
        entries[:, common_vectors["place"].to_numpy()] = (
            to_matrix(common_vectors["vector"]).reshape(-1, width).T
        )
        return block.sparkSession.sparkContext.broadcast(entries)


@dataclass(frozen=True)
class _Subspace:
    """A search subspace. Each row's ``vector`` holds its basis entries, then their uncentred images under XX'."""

    rows: _PartitionedRows
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: _PartitionedRows) -> _Subspace:
        moments = sum_batches(
            rows.packed.select("vector").union(rows.loose.select("vector")),
            _compute_vector_moments,
        ).get(0)
        return (
            cls(rows, moments.mean, moments.products)
            if moments
            else cls(rows, np.zeros(0), np.zeros((0, 0)))
        )

    def mapped(self, mixture: np.ndarray) -> _PartitionedRows:
        """Return linear combinations of the centred vectors, with coefficients given by ``mixture``."""
        project_fn = partial(_project_vectors, self.mean, mixture)
        return self.rows.with_vector(
            call_arrow_udf(
                self.rows.packed.sparkSession, project_fn, "array<double>", "vector"
            )
        )

    def advanced(
        self, matrix: _SparseMatrix, ritz: _RitzPairs, checkpoint: bool
    ) -> _Subspace:
        """Build the next subspace from the retained vectors (``kept``) and the new search directions (``fresh``).

        Images of the retained vectors are already known; the new ones need one multiplication by X' and one by X.
        The new packed rows replace the old ones in the cache.
        """
        spark = self.rows.packed.sparkSession
        width = ritz.fresh.shape[1]
        column_vectors_df = materialize(
            matrix.transposed_times(self.mapped(ritz.fresh), width)
        )
        coefficients = np.hstack(
            [ritz.kept, ritz.fresh, np.roll(ritz.kept, len(ritz.kept) // 2, axis=0)]
        )

        extend_fn = partial(
            _project_and_append_images,
            self.mean,
            coefficients,
            matrix.common_entries(column_vectors_df, width),
        )
        extended_vector = call_arrow_udf(
            spark, extend_fn, "array<double>", "vector", "places", "amounts"
        )
        packed_df = self.rows.packed.withColumn("vector", extended_vector)
        loose_df = self.rows.loose
        if matrix.n_loose:
            images_df = matrix.loose_times(column_vectors_df, width).toDF(
                "row", "image"
            )
            joined_df = join(
                self.mapped(coefficients).loose, images_df.hint("merge"), ["row"]
            )
            vector_expr = f"concat(vector, coalesce(image, array_repeat(0D, {width})))"
            loose_df = materialize(project(joined_df, ["row"], vector=vector_expr))
        next_subspace = _Subspace.of(
            _PartitionedRows(
                (materialize(packed_df) if checkpoint else packed_df).persist(),
                loose_df,
            )
        )
        self.rows.packed.unpersist()
        return next_subspace


@dataclass(frozen=True)
class _RitzPairs:
    """The leading Ritz ``vectors`` and ``values`` of a subspace, and the orthonormal vectors that span the next one.

    All vectors are stored as columns of coefficients on the current subspace's vectors.
    """

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    kept: np.ndarray
    fresh: np.ndarray

    @classmethod
    def at_start(cls, initial_subspace: _Subspace) -> _RitzPairs:
        empty = np.zeros((len(initial_subspace.mean), 0))
        return cls(
            np.zeros(0),
            empty,
            np.zeros(0),
            empty,
            _compute_orthonormal_weights(initial_subspace.products),
        )

    @classmethod
    def of(
        cls, subspace: _Subspace, n_previous: int, count: int, min_eigenvalue: float
    ) -> _RitzPairs:
        """Run a Rayleigh-Ritz step. The first ``n_previous`` basis vectors are the last iteration's Ritz vectors."""
        gram = subspace.products
        n_basis = len(subspace.mean) // 2
        basis = _compute_orthonormal_weights(gram[:n_basis, :n_basis])
        eigenvalues, eigenvectors = np.linalg.eigh(
            basis.T @ (gram[:n_basis, n_basis:] + gram[n_basis:, :n_basis]) @ basis / 2
        )
        top_indices = np.argsort(-eigenvalues)[
            : min(count, np.count_nonzero(eigenvalues > min_eigenvalue))
        ]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]

        previous = basis.T @ gram[:n_basis, :n_previous]
        directions, singular_values, _ = np.linalg.svd(
            previous - eigenvectors @ (eigenvectors.T @ previous), full_matrices=False
        )
        retained = np.pad(
            basis
            @ np.hstack(
                [eigenvectors, directions[:, singular_values > _RANK_TOLERANCE]]
            ),
            [(0, n_basis), (0, 0)],
        )
        residuals = np.vstack(
            [-basis @ eigenvectors, basis @ eigenvectors / eigenvalues]
        )
        residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
        residuals = (
            residuals[:, residual_norms > _RANK_TOLERANCE]
            / residual_norms[residual_norms > _RANK_TOLERANCE]
        )
        return cls(
            eigenvalues,
            retained[:, : len(eigenvalues)],
            residual_norms,
            retained,
            residuals @ _compute_orthonormal_weights(residuals.T @ gram @ residuals),
        )

    def settled(
        self, subspace: _Subspace, count: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leading eigenvectors and eigenvalues.

        Signs and ties are resolved by weights hashed from the row keys, so they do not depend on rounding error.
        """
        n_pairs = len(self.values)
        if not n_pairs:
            return self.vectors, self.values
        weight_expr = uniform(str(seed), "-1", "row")
        augmented_expr = f"vector || transform(vector, x -> x * {weight_expr}) || array({weight_expr})"
        gram = _Subspace.of(
            subspace.mapped(self.vectors).with_vector(expr(augmented_expr))
        ).products
        perturbation = (
            _TIE_BREAKER
            * np.sqrt(np.outer(self.values, self.values))
            * gram[:n_pairs, n_pairs:-1]
        )
        rotation = np.linalg.eigh(np.diag(self.values) + perturbation)[1][:, ::-1][
            :, :count
        ]
        rotation = rotation * np.where(gram[-1, :n_pairs] @ rotation < 0, -1, 1)
        return self.vectors @ rotation, self.values @ rotation**2


def _compute_orthonormal_weights(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that transform vectors with this Gram matrix into an orthonormal basis of their span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > _RANK_TOLERANCE**2 * eigenvalues.max(initial=0)
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _sum_weighted_vectors(terms_df: DataFrame, by: str, width: int) -> DataFrame:
    return aggregate(
        terms_df,
        [by],
        vector=array(f"coalesce(sum(value * vector[{i}]), 0)" for i in range(width)),
    )


def _to_coo_arrays(
    places: pa.ListArray, amounts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indices = np.arange(len(places)).repeat(places.value_lengths().to_numpy())
    return (
        row_indices,
        places.flatten().to_numpy().astype(np.intp),
        to_floats(amounts.flatten()),
    )


def _compute_column_sums(
    n_common: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((width, n_common))
    is_present = np.zeros(n_common, bool)
    for batch in batches:
        row_indices, column_indices, values = _to_coo_arrays(
            batch["places"], batch["amounts"]
        )
        is_present[column_indices] = True
        for total, entries in zip(sums, to_matrix(batch["vector"]).T):
            total += np.bincount(
                column_indices, entries.take(row_indices) * values, n_common
            )
    yield pa.record_batch(
        {"place": np.flatnonzero(is_present), "vector": from_matrix(sums.T[is_present])}
    )


def _project_and_append_images(
    mean: np.ndarray,
    mixture: np.ndarray,
    block: Broadcast,
    vectors: pa.Array,
    places: pa.Array,
    amounts: pa.Array,
) -> pa.Array:
    row_indices, column_indices, values = _to_coo_arrays(places, amounts)
    images = (
        np.bincount(row_indices, entries.take(column_indices) * values, len(vectors))
        for entries in block.value
    )
    return from_matrix(
        np.column_stack([(to_matrix(vectors) - mean) @ mixture, *images])
    )


def _compute_vector_moments(rows: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
    yield 0, Moments.of(to_matrix(rows["vector"]))


def _project_vectors(
    mean: np.ndarray, mixture: np.ndarray, vectors: pa.Array
) -> pa.Array:
    return from_matrix((to_matrix(vectors) - mean) @ mixture)
