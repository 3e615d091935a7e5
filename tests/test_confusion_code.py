"""Test that full scans over many resamples keep a low per-row cost."""

from __future__ import annotations

from collections import Counter

import numpy as np

from foldwise.functions.sql import derive
from foldwise.models import design
from foldwise.models.base import SCORES_COLUMN
from foldwise.models.encoding import Needs
from foldwise.operators.metrics import confusion_matrix
from foldwise.runtime import materialize
from foldwise.selection.predictions import Outcome, Predictions
from foldwise.selection.resampling import Resampling
from tests.support.generated_code import (
    JIT_METHOD_BYTES_LIMIT,
    measure_max_method_bytes,
)
from tests.support.planted import make_synthetic_rows
from tests.support.tables import create_df, collect_tuples


def test_multiclass_confusion_matrix_stays_within_jit_limit(spark):
    classes = list("abcde")
    rng = np.random.default_rng(0)
    labels = rng.choice(classes, 200).tolist()
    scores = rng.dirichlet(np.ones(5), 200)
    outcome = Outcome("band", classes)
    input_df = materialize(create_df(spark, {"band": labels, "joint": scores.tolist()}))
    candidates_df = derive(input_df, candidate="explode(sequence(0, 0))")
    scored_df = outcome.read_scores(
        derive(candidates_df, {SCORES_COLUMN: "slice(joint, candidate * 5 + 1, 5)"})
    )
    confusion_df = Predictions(scored_df, outcome).confusion()
    expected = Counter(zip(labels, (classes[i] for i in scores.argmax(axis=1))))
    assert collect_tuples(confusion_df) == [
        (a, b, expected[a, b]) for a in classes for b in classes
    ]
    assert measure_max_method_bytes(confusion_df) <= JIT_METHOD_BYTES_LIMIT


def test_unknown_and_null_labels_are_excluded_from_counts_and_groups(spark):
    df = create_df(
        spark,
        {
            "g": [1, 1, 1, 1, 2, 2],
            "t": ["a", "b", "b", None, "x", "a"],
            "p": [*"bxba", "a", None],
        },
    )
    actual = collect_tuples(confusion_matrix(df, "t", "p", ["a", "b"], ["g"]))
    assert actual == [
        (1, "a", "a", 0),
        (1, "a", "b", 1),
        (1, "b", "a", 0),
        (1, "b", "b", 1),
    ]


def test_values_are_counted_once_per_resample_across_small_batches(spark, monkeypatch):
    session = spark.newSession()
    call_count = spark.sparkContext.accumulator(0)
    original_value_counts = design._value_counts
    df = materialize(
        create_df(
            session, make_synthetic_rows().assign(fold=lambda pdf: pdf.id % 3 + 1)
        ).coalesce(1)
    )
    stack = Resampling.given_folds(df, "id", 3, "fold").stack.with_roles("y", ["a"])
    expected = design.Design.learn(stack, Needs(max_bins=16)).encodings
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(
        design,
        "_value_counts",
        lambda *args: call_count.add(1) or original_value_counts(*args),
    )
    actual = design.Design.learn(stack, Needs(max_bins=16)).encodings
    assert all(
        np.array_equal(actual[fold].edges["a"], expected[fold].edges["a"])
        for fold in (1, 2, 3)
    )
    assert call_count.value == 1
