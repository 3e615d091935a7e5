"""Helpers for parametrizing tests over job runs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest

from tests.support.tables import read_input

# Input variants to test a job on: clean data, dirty data, or dirty data with low limits that force large-table plans.
CLEAN = "clean"
DIRTY = "rough"
DIRTY_LOW_LIMITS = "rough_and_tight"
# Larger clean tables, for models whose accuracy cannot be evaluated at the default size.
LARGE = "longer"
LARGE_ROW_COUNTS = {"sighting_reports": 5000, "expedition_members": 12_000}


class RunRequest(NamedTuple):
    job: str
    tables: str
    arguments: tuple = ()


def build_run_params(job: str, tables=(CLEAN, DIRTY_LOW_LIMITS), **job_kwargs) -> list:
    return [
        pytest.param(
            RunRequest(job, variant, tuple(job_kwargs.items())), id=f"{job}-{variant}"
        )
        for variant in tables
    ]


def runs(*jobs: str, on=(CLEAN, DIRTY_LOW_LIMITS), **job_kwargs):
    """Parametrize the ``run`` fixture with a completed run of each job on each input variant."""
    return parametrize_runs(*(build_run_params(job, on, **job_kwargs) for job in jobs))


def parametrize_runs(*param_lists: list):
    """Parametrize the ``run`` fixture like ``runs``, but allow different arguments for each run."""
    return pytest.mark.parametrize(
        "run", [param for params in param_lists for param in params], indirect=True
    )


@dataclass
class JobRun:
    job: str
    data_dir: str
    output_dir: Path
    table: pa.Table
    plan: str
    tables: str

    def is_judged(self, n_rows: int, min_rows: int) -> bool:
        """Return whether there are enough rows to check accuracy. Clean inputs must have enough, so they never skip it."""
        assert n_rows >= min_rows or self.tables in (DIRTY, DIRTY_LOW_LIMITS)
        return n_rows >= min_rows

    @cached_property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def input(self, name: str) -> pd.DataFrame:
        return read_input(self.data_dir, name)

    def report(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self._latest(name))

    def exported(self, name: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_csv(path, lineterminator="\n")
            for path in self._latest(name).glob("*.csv")
        )

    @property
    def outputs(self) -> set[str]:
        return {path.name for path in (self.output_dir / self.job).iterdir()}

    def _latest(self, name: str) -> Path:
        return max((self.output_dir / self.job / name).glob("v*"))
