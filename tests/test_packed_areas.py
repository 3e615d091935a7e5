"""Tests for ROC AUC on large prediction tables."""

from __future__ import annotations

from foldwise.models.base import SCORES_COLUMN
from foldwise.runtime import ROWS_PER_TASK_SETTING, materialize
from foldwise.selection.predictions import Outcome, Predictions, MaterializedPredictions
from tests.support.brute_force import assert_close
from tests.support.tables import collect_pandas
from tests.support.traffic import traffic


def assert_auc_matches_reference(spark, classes: list[str]) -> None:
    """Assert that the packed AUC matches the row-based AUC with less than a third of the shuffle volume.

    Group 0 has a constant score, group 1 has a few distinct scores, group 2 has a single class and group 3 has no
    scores. Every group contains null labels and null scores.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 20_000)
    class_index = f"if(g = 2, 0, pmod(hash(id), {len(classes) + 1}))"
    label = f"if(id % 53 = 0, null, substr('{''.join(classes)}?', {class_index} + 1, 1)) AS label"
    score_exprs = (
        f"0.8 * rand({i}) + 0.2 * int({class_index} = {i})" for i in range(len(classes))
    )
    scores = ", ".join(
        f"CASE g WHEN 0 THEN 0.5 WHEN 1 THEN round({expr}, 1) ELSE {expr} END"
        for expr in score_exprs
    )
    df = session.range(60_000, numPartitions=2).selectExpr(
        "id", "int(id % 12) AS g", "id % 5 + 1 AS cases"
    )
    df = df.selectExpr(
        "*",
        label,
        f"if(g = 3 OR id % 59 = 0, null, array({scores})) AS {SCORES_COLUMN}",
    )
    outcome = Outcome("label", classes, classes[-1], "cases")
    df = outcome.read_scores(materialize(df))
    with traffic(session) as baseline_stats:
        expected = collect_pandas(
            Predictions(df, outcome, ["g"]).metrics(["roc_auc"]), "g"
        )
    with traffic(session) as packed_stats:
        actual = collect_pandas(
            MaterializedPredictions(df, outcome, ["g"], 60_000).metrics(["roc_auc"]),
            "g",
        )
    assert list(actual.g) == list(expected.g)
    assert_close(
        actual.estimate.fillna(-1), expected.estimate.fillna(-1), rtol=1e-14, atol=0
    )
    assert packed_stats.shuffled < baseline_stats.shuffled / 3


def test_binary_auc_matches_reference_with_less_shuffle(spark):
    assert_auc_matches_reference(spark, ["a", "b"])


def test_multiclass_auc_matches_reference_with_less_shuffle(spark):
    assert_auc_matches_reference(spark, ["a", "b", "c"])
