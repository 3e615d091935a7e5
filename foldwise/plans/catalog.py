"""The job registry, and the reference SQL used to validate jobs with exact results."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function of (spark, data_dir) as a job under its function name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for module in pkgutil.iter_modules(importlib.import_module(__package__).__path__):
        importlib.import_module(f"{__package__}.{module.name}")
    return dict(sorted(_JOB_REGISTRY.items()))


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB queries by job name. Each reads from views named after the input tables."""
    files = sorted(
        (resources.files(__package__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
