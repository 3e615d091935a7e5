"""Train/test holdout split of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.operators.sampling import with_quartile, with_split
from foldwise.runtime import materialize, materialize_with_min_partitions
from foldwise.selection.resampling import Resampling

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


@dataclass(frozen=True)
class Holdout:
    """A dataset with a train/test ``split`` column. Resamples of the training set use the same ``strata``."""

    rows: DataFrame
    key: str
    strata: Sequence[str]
    seed: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        strata: Sequence[str] = (),
        train_fraction: float = 0.75,
        seed: int = DEFAULT_SEED,
    ) -> Holdout:
        return cls(
            materialize_with_min_partitions(
                with_split(df, key, strata, train_fraction, seed)
            ),
            key,
            strata,
            seed,
        )

    @classmethod
    def by_quartile(
        cls,
        df: DataFrame,
        key: str,
        column: str,
        train_fraction: float = 0.75,
        seed: int = DEFAULT_SEED,
    ) -> Holdout:
        """Create a split stratified by the quartiles of a numeric column."""
        return cls.of(
            with_quartile(materialize(df), column, "_quartile"),
            key,
            ["_quartile"],
            train_fraction,
            seed,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(IS_TEST)

    def folds(self, n_folds: int = 10) -> Resampling:
        return Resampling.folds(
            self.train, self.key, n_folds, self.strata, seed=self.seed
        )

    def bootstraps(self, n_resamples: int = 25) -> Resampling:
        return Resampling.bootstraps(
            self.train, self.key, n_resamples, self.strata, self.seed
        )
