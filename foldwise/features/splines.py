"""Spline bases built from native column expressions, with knots at exact quantiles of the training rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np

from foldwise.features.preprocessor import Step
from foldwise.functions.sql import derive, quote
from foldwise.stack import ResampleStack

CUBIC_DEGREE = 3


@dataclass(frozen=True)
class _SplineStep(Step):
    """Base step that replaces a column with ``deg_free`` basis columns ``<column>_1``, ``<column>_2`` and so on."""

    deg_free: int = 3
    takes_weights = True

    @property
    def n_pieces(self) -> int:
        raise NotImplementedError

    def basis(self, x: str, knot: Callable[[int], str]) -> list[str]:
        raise NotImplementedError

    def shared_terms(self, x: str, knot: Callable[[int], str]) -> list[dict[str, str]]:
        """Return layers of intermediate columns. Inlining them makes the generated code too large to JIT-compile."""
        return []

    def learn(self, stack: ResampleStack, columns: Sequence[str]) -> dict:
        if self.n_pieces < 1:
            raise ValueError(
                f"{type(self).__name__} needs more than {self.deg_free} degrees of freedom."
            )
        return stack.quantiles(columns, np.linspace(0, 1, self.n_pieces + 1))

    def apply(
        self, stack: ResampleStack, columns: Sequence[str], learned: dict
    ) -> ResampleStack:
        for name in columns:
            knots = {
                self._knot(i): stack.per_resample(
                    {r: quantiles[i] for r, quantiles in learned[name].items()},
                    "double",
                )
                for i in range(self.n_pieces + 1)
            }
            x = f"double({quote(name)})"
            layers, basis = [knots, *self.shared_terms(x, self._knot)], enumerate(
                self.basis(x, self._knot), 1
            )
            expressions = {
                f"{name}_{i}": f"if({quote(name)} IS NULL, null, {sql})"
                for i, sql in basis
            }
            stack = stack.with_rows(reduce(derive, layers, stack.rows)).derive(
                expressions, [name, *chain(*layers)]
            )
        return stack

    def _knot(self, i: int) -> str:
        return f"_knot_{min(max(i, 0), self.n_pieces)}"


def _safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 for a zero denominator, which occurs when knots coincide."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


@dataclass(frozen=True)
class NaturalSpline(_SplineStep):
    """Cubic spline that is linear beyond the boundary knots (Hastie, Tibshirani and Friedman 2009, section 5.2.1)."""

    @property
    def n_pieces(self) -> int:
        return self.deg_free

    def shared_terms(self, x: str, knot: Callable[[int], str]) -> list[dict[str, str]]:
        last = self.n_pieces
        return [
            {f"_past_{i}": f"greatest({x} - {knot(i)}, 0)" for i in range(last + 1)},
            {
                f"_cube_{i}": f"_past_{i} * _past_{i} * _past_{i}"
                for i in range(last + 1)
            },
            {
                "_squared_width": f"({knot(last)} - {knot(0)}) * ({knot(last)} - {knot(0)})"
            },
            {
                f"_bend_{i}": _safe_divide(
                    f"_cube_{i} - _cube_{last}",
                    f"({knot(last)} - {knot(i)}) * _squared_width",
                )
                for i in range(last)
            },
        ]

    def basis(self, x: str, knot: Callable[[int], str]) -> list[str]:
        last = self.n_pieces
        linear_term = _safe_divide(f"{x} - {knot(0)}", f"({knot(last)} - {knot(0)})")
        return [
            linear_term,
            *(f"_bend_{i} - _bend_{last - 1}" for i in range(last - 1)),
        ]


@dataclass(frozen=True)
class BSpline(_SplineStep):
    """Cubic B-spline basis without its first basis function (de Boor 1978).

    The outermost polynomial pieces are extrapolated beyond the boundary knots.
    """

    @property
    def n_pieces(self) -> int:
        return self.deg_free - CUBIC_DEGREE + 1

    def shared_terms(self, x: str, knot: Callable[[int], str]) -> list[dict[str, str]]:
        return [
            {
                self._term(i, degree): self._spline(i, degree, x, knot)
                for i in range(-degree, self.n_pieces)
            }
            for degree in range(CUBIC_DEGREE)
        ]

    def basis(self, x: str, knot: Callable[[int], str]) -> list[str]:
        return [
            self._spline(i, CUBIC_DEGREE, x, knot)
            for i in range(1 - CUBIC_DEGREE, self.n_pieces)
        ]

    def _term(self, i: int, degree: int) -> str:
        return f"_spline_{degree}_{i + degree}" if -degree <= i < self.n_pieces else "0"

    def _spline(self, i: int, degree: int, x: str, knot: Callable[[int], str]) -> str:
        if degree == 0:
            lower_condition = "true" if i == 0 else f"{x} >= {knot(i)}"
            upper_condition = (
                f"({x} < {knot(i + 1)} OR {knot(i + 1)} = {knot(self.n_pieces)})"
            )
            return f"double({lower_condition} AND {upper_condition})"
        left_weight = _safe_divide(
            f"{x} - {knot(i)}", f"{knot(i + degree)} - {knot(i)}"
        )
        right_weight = _safe_divide(
            f"{knot(i + degree + 1)} - {x}", f"{knot(i + degree + 1)} - {knot(i + 1)}"
        )
        return f"({left_weight} * {self._term(i, degree - 1)} + {right_weight} * {self._term(i + 1, degree - 1)})"
