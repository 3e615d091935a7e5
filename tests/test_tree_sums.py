"""Tests that fitted models are independent of partitioning, even though floating-point sums are not."""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from foldwise.functions.randomness import derive_stream_seeds
from foldwise.models.base import Share
from foldwise.models.blocks import Block, Procedure, StateUpdate
from foldwise.models.encoding import CODE_TYPE, Encoding
from foldwise.models.trees.forest import DecisionTree, RandomForest
from tests.support.brute_force import assert_close
from tests.support.planted import make_synthetic_rows

TRAIN_ROWS = make_synthetic_rows()
TEST_ROWS = make_synthetic_rows(300, seed=1)


def run_on_blocks(procedure: Procedure, blocks: list[Block]):
    response = None
    try:
        while True:
            request = procedure.send(response)
            if isinstance(request, StateUpdate):
                response = list(map(request.change, blocks))
            else:
                response = reduce(operator.add, map(request, blocks))
    except StopIteration as stop:
        return stop.value


@pytest.mark.parametrize(
    "cases_per_row", [1, 60, 10**6], ids=["few cases", "nearly 16 bits", "over 16 bits"]
)
@pytest.mark.parametrize("min_leaf", [1, 70])
def test_integer_counts_and_float_sums_produce_same_trees(cases_per_row, min_leaf):
    learner = DecisionTree(cost_complexity=0, min_leaf=min_leaf, levels="indicators")
    rng = np.random.default_rng(0)
    block = Block(
        1080, codes=rng.integers(0, [[32], [32], [3]], (3, 1080)).astype(CODE_TYPE)
    )
    block.target = (block.codes[0] + rng.normal(0, 8, block.size) > 16).astype(float)
    block.weight = cases_per_row + rng.integers(0, 2, block.size).astype(float)
    edges = dict.fromkeys("ab", np.arange(31))
    encoding = Encoding(
        learner.needs,
        "ab",
        {"kind": "pqr"},
        {},
        int(block.weight.sum()),
        0,
        [0.5, 0.5],
        edges=edges,
    )
    model_from_sums, model_from_counts = (
        run_on_blocks(
            learner.procedures([learner], Share(encoding, in_one_block=single_block))[
                0
            ],
            [block],
        )
        for single_block in (False, True)
    )
    assert len(model_from_counts.trees.gain) > 20
    assert sorted(model_from_counts.trees.gain) == sorted(model_from_sums.trees.gain)
    assert np.array_equal(
        model_from_counts.predict(block), model_from_sums.predict(block)
    )
