"""Synthetic data with a known signal."""

from __future__ import annotations

import numpy as np
import pandas as pd

NUMERIC_PREDICTORS = ["a", "b", "noise"]
PREDICTORS = [*NUMERIC_PREDICTORS, "kind"]


def make_synthetic_rows(n_rows: int = 600, seed: int = 0) -> pd.DataFrame:
    """Generate ``y`` nonlinear in a, linear in b and offset by kind; ``high`` and ``band`` bin a noisy copy of it."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=NUMERIC_PREDICTORS).assign(
        kind=rng.choice(list("pqr"), n_rows)
    )
    pdf["y"] = (
        2 * pdf.a.abs() + pdf.b + 1.5 * (pdf.kind == "q") + rng.normal(0, 0.3, n_rows)
    )
    noisy_y = pdf.y + rng.normal(0, 0.5, n_rows)
    return pdf.assign(
        id=range(n_rows),
        high=noisy_y > 2,
        band=np.array(["low", "mid", "top"])[np.digitize(noisy_y, [1, 3])],
    )


def one_hot_encode(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(pdf[PREDICTORS], drop_first=True).astype(float)
