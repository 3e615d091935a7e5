from __future__ import annotations

from foldwise.features.imputation import BaggedTreeImputer
from foldwise.features.preprocessor import Preprocessor
from foldwise.models.trees.forest_table import ForestTable
from tests.support.planted import NUMERIC_PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df, collect_pandas


def test_imputation_models_score_only_rows_with_missing_values(spark, monkeypatch):
    rows = make_synthetic_rows(200)
    rows.loc[::10, "a"] = float("nan")
    scored_counts = []
    original_with_scores = ForestTable.with_scores

    def spy_with_scores(forest, scoring_df, where):
        scored_counts.append(scoring_df.count())
        return original_with_scores(forest, scoring_df, where)

    monkeypatch.setattr(ForestTable, "with_scores", spy_with_scores)
    df = create_df(spark, rows)
    imputed = collect_pandas(
        Preprocessor.fit(
            df, "id", NUMERIC_PREDICTORS, [BaggedTreeImputer(["a"], trees=2)]
        ).transform(df),
        "id",
    )
    assert scored_counts == [20]
    assert imputed.a.notna().all() and imputed.a[rows.a.notna()].equals(rows.a.dropna())
