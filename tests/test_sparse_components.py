from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.sparse_components import SparseComponents
from foldwise.runtime import materialize_parquet
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas


def fit_sparse_pca(
    spark, matrix: np.ndarray, n_components: int, **kwargs
) -> tuple[SparseComponents, np.ndarray]:
    row_idx, col_idx = np.nonzero(matrix)
    entries_df = materialize_parquet(
        create_df(
            spark, {"doc": row_idx, "term": col_idx, "weight": matrix[row_idx, col_idx]}
        ).repartition(3)
    )
    docs_df = spark.range(len(matrix)).toDF("doc")
    model = SparseComponents.fit(
        entries_df, docs_df, "term", "weight", n_components, **kwargs
    )
    return model, np.vstack(
        collect_pandas(model.scores(entries_df, docs_df), "doc").scores
    )


def test_small_matrix_matches_numpy_svd(any_spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.random((90, 70)) * (rng.random((90, 70)) < 0.1) * np.geomspace(3, 0.01, 70)
    )
    matrix[:, 5] = 1
    matrix[1::3], matrix[0] = matrix[1], 0
    model, scores = fit_sparse_pca(any_spark, matrix, 3, tolerance=2e-5)
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign((scores * u[:, :3]).sum(axis=0))
    assert_close(model.squares, singular_values[:3] ** 2)
    assert_close(scores * signs, u[:, :3] * singular_values[:3], atol=1e-4)
    loadings = collect_pandas(model.loadings)
    assert_close(
        np.vstack(loadings.loadings) * signs, vt[:3, loadings.term].T, atol=1e-4
    )
    assert (scores[4::3] == scores[1]).all()


def test_scales_to_10k_by_10k_matrix(spark):
    size = 10_000
    random_df = spark.range(20 * size).selectExpr(
        f"id % {size} AS doc", "rand(1) AS draw", "rand(2) AS weight"
    )
    # Each document samples a third of its entries from a small set of topic-specific terms.
    term_expr = f"if(draw < 1 / 3, int(log2(doc % 16 + 1)) * 10 + int(draw * 30), int((draw * 1.5 - 0.5) * {size}))"
    entries_df = materialize_parquet(
        random_df.selectExpr("doc", f"{term_expr} AS term", "weight")
    )
    docs_df = spark.range(size).toDF("doc")
    model = SparseComponents.fit(entries_df, docs_df, "term", "weight", 4)
    scores = np.vstack(collect_pandas(model.scores(entries_df, docs_df), "doc").scores)
    entries_pdf = collect_pandas(entries_df)
    assert model.loadings.count() == entries_pdf.term.nunique() > 0.999 * size
    assert_close(np.corrcoef(scores.T), np.eye(4), atol=1e-3)
    for score, eigenvalue in zip(scores.T, model.squares):
        per_term = np.bincount(
            entries_pdf.term, entries_pdf.weight * score[entries_pdf.doc]
        )
        gram_product = np.bincount(
            entries_pdf.doc, entries_pdf.weight * per_term[entries_pdf.term]
        )
        assert np.linalg.norm(
            gram_product - gram_product.mean() - eigenvalue * score
        ) < 3e-3 * eigenvalue * np.linalg.norm(score)


@pytest.mark.parametrize(
    "matrix, rank", [(np.full((4, 3), 0.1), 0), (np.ones((1, 2)), 0), (np.eye(3), 2)]
)
def test_component_count_is_capped_at_rank(spark, matrix, rank):
    assert fit_sparse_pca(spark, matrix, 5)[1].shape == (len(matrix), rank)


def test_tied_components_are_independent_of_column_order(spark):
    assert_close(
        fit_sparse_pca(spark, np.eye(7) / 3, 2)[1],
        fit_sparse_pca(spark, np.eye(7)[:, ::-1] / 3, 2)[1],
        atol=1e-6,
    )


def test_empty_input_yields_empty_scores(spark):
    entries_df = spark.createDataFrame([], "doc long, term string, weight double")
    for n_rows in (0, 3):
        docs_df = spark.range(n_rows).toDF("doc")
        scores_df = SparseComponents.fit(
            entries_df, docs_df, "term", "weight", 2
        ).scores(entries_df, docs_df)
        assert [row.scores for row in scores_df.collect()] == [[]] * n_rows
