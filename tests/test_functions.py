from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from foldwise.functions import logic, numbers, randomness, sql, strings
from foldwise.functions.algebra import find_independent_columns, invert_submatrices
from foldwise.functions.distributions import critical_value, two_sided_p_value
from foldwise.sources.tables import create_local_table
from tests.support import brute_force as plain


@pytest.fixture
def applied(spark):
    """Return a function that evaluates an expression over a column `x` and collects the results."""

    def evaluate(expression, values, data_type="string"):
        column = expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in create_local_table(spark, zip(values), f"x {data_type}")
            .select(column)
            .collect()
        ]

    return evaluate


def test_parses_first_number_from_dirty_text(applied):
    texts = ["1,234.5 lb", "0-250000", "650000+", "none", "est. -3.", None]
    assert applied(numbers.parse_number("x"), texts) == [
        1234.5,
        0,
        650000,
        None,
        -3,
        None,
    ]
    assert applied(numbers.parse_first_integer("x"), texts) == [
        1,
        0,
        650000,
        None,
        3,
        None,
    ]


def test_floor_to_multiple_rounds_towards_negative_infinity(applied):
    assert applied(numbers.floor_to_multiple("x", 10), [-5, 0, 19, None], "int") == [
        -10,
        0,
        10,
        None,
    ]


def test_first_bin_includes_lowest_value(applied):
    assert applied(
        numbers.bin_upper_edge("x", 5, 1950), [1940, 1950, 1955, 1956, None], "int"
    ) == [1955] * 3 + [1960, None]


def test_band_upper_bounds_are_inclusive(applied):
    assert applied(
        numbers.band("x", [10, 18], "abc"), [10, 11, 18, 19, None], "int"
    ) == ["a", "b", "b", "c", None]
    with pytest.raises(ValueError):
        numbers.band("x", [10], ["only one"])


def test_if_else_and_is_in_handle_nulls(applied):
    assert applied(logic.if_else(col("x") > 0, "yes", "no"), [1, 0, None], "int") == [
        "yes",
        "no",
        None,
    ]
    assert applied(~logic.is_in("x", ["a"]), ["a", "b", None]) == [False, True, True]


def test_recoding_levels(applied):
    assert applied(logic.merge_levels("x", {"low": [1, 2]}), [1, 3, None], "int") == [
        "low",
        "3",
        None,
    ]
    assert applied(
        logic.ordinal_encode("x", ["no", "yes"]), ["yes", "no", "maybe", None]
    ) == [2, 1, None, None]


def test_text_normalisation(applied):
    assert applied(
        strings.title_case("x"), [" loyal \t CUSTOMER\n", "x-ray", " ", None]
    ) == [
        "Loyal Customer",
        "X-ray",
        "",
        None,
    ]
    assert applied(strings.snake_case("x"), ["Fare ($)", "SibSp"]) == ["fare", "sib_sp"]
    assert applied(
        strings.replace_first("x", "a+", "$"), ["b\naab a", "none", None]
    ) == ["b\n$b a", "none", None]


def test_label_and_percent_formatting(applied):
    assert applied(strings.label("x", lit("b")), ["a", None]) == ["a b", "(missing) b"]
    assert applied(strings.format_percent("x"), [0.125, 1.0, None], "double") == [
        "12%",
        "100%",
        None,
    ]


def test_tokenisation_keeps_accents_and_single_inner_apostrophes(applied):
    tokens = applied(
        strings.words("x"),
        ["Didn't  see 'it' at the CAFÉ_2, o''clock won’t", "", None, "a'" * 50_000],
    )
    assert tokens[:3] == [
        ["didn't", "see", "it", "at", "the", "café", "2", "o", "clock", "won", "t"],
        [],
        None,
    ]
    assert [len(word) for word in tokens[3]] == [99_999]


def test_clean_names_are_unique():
    assert strings.clean_names(
        ["PassengerId", "Fare ($)", "fare", "%"], taken=["X"]
    ) == [
        "passenger_id",
        "fare",
        "fare_2",
        "x_2",
    ]


def test_sql_literals_round_trip(applied):
    for value in [
        "it's",
        'a "b" \\ c',
        "${env:HOME}",
        "line\nbreak",
        "naïve 🎃",
        "",
        "`",
    ]:
        assert applied(sql.text(value), ["any"]) == [value]
    assert applied(sql.number(0.1 + 0.2), ["any"]) == [0.1 + 0.2]
    assert applied(sql.number(math.nan), ["any"]) == [None]


def test_keyed_hash_matches_documented_value(applied):
    assert applied(randomness.keyed_hash(123, "split", "x"), [1], "bigint") == [
        2733950864518798
    ]


def test_bootstrap_weights_are_independent_poisson_draws():
    weights = randomness.poisson_weights(
        randomness.derive_stream_seeds(1, np.arange(20)),
        randomness.derive_stream_seeds(2, np.arange(20_000)),
    )
    plain.assert_close(
        [weights.mean(), weights.var(), (weights == 0).mean()],
        [1, 1, math.exp(-1)],
        atol=0.01,
    )
    assert np.abs(np.corrcoef(weights) - np.eye(20)).max() < 0.04


@settings(deadline=None, max_examples=40, database=None)
@given(st.floats(0.01, 12), st.integers(1, 5000))
def test_student_t_p_values_match_numerical_integration(statistic, dof):
    plain.assert_close(
        two_sided_p_value([statistic], dof),
        plain.student_t_p_value(statistic, dof),
        rtol=1e-4,
    )


def test_p_value_edge_cases_and_critical_values():
    plain.assert_close(
        two_sided_p_value([0, math.inf, math.nan, 1, 1.959964], [3, 3, 3, 0, math.inf]),
        [1, 0, np.nan, np.nan, 0.05],
        1e-6,
    )
    plain.assert_close(
        critical_value(0.95, [1, 10, 1e7, math.inf, 0]),
        [12.706205, 2.228139, 1.959964, 1.959964, np.nan],
        1e-6,
    )


def test_aliased_columns_are_excluded_from_inverse():
    x = np.random.default_rng(0).normal(size=(30, 2))
    x = np.column_stack([x, x.sum(axis=1), np.zeros(30), x[:, 0] ** 2])
    independent = find_independent_columns(x.T @ x)
    assert independent.tolist() == [True, True, False, False, True]
    plain.assert_close(
        invert_submatrices(x.T @ x, independent)[independent][:, independent],
        np.linalg.inv(x[:, independent].T @ x[:, independent]),
    )
