from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foldwise.plans.catalog import get_all_jobs
from tests.support.job_runs import (
    CLEAN,
    LARGE,
    LARGE_ROW_COUNTS,
    DIRTY,
    DIRTY_LOW_LIMITS,
    RunRequest,
    JobRun,
)

MAX_PARALLEL_JOBS = 4


@pytest.fixture(scope="package")
def started_runs(request, spark, tight_spark, data_root, rough_dir, tmp_path_factory):
    """Submit the job runs the selected tests need, concurrently because a single job cannot saturate the cores."""
    custom_data_dir = request.config.getoption("--tables")
    large_dir = tmp_path_factory.mktemp("longer")
    for name, n_rows in LARGE_ROW_COUNTS.items():
        pq.write_table(
            pq.read_table(data_root / f"sf0.1/{name}.parquet")[:n_rows],
            large_dir / f"{name}.parquet",
        )
    environments = {
        LARGE: (spark, str(large_dir)),
        CLEAN: (spark, custom_data_dir or str(data_root / "sf0.01")),
        DIRTY: (spark, rough_dir),
        DIRTY_LOW_LIMITS: (tight_spark, rough_dir),
    }
    jobs = get_all_jobs()
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(run_request: RunRequest, output_dir: Path) -> JobRun:
        session, data_dir = environments[run_request.tables]
        job = jobs[run_request.job]
        output_kwargs = (
            {"output_dir": str(output_dir)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(
            session, data_dir, **output_kwargs, **dict(run_request.arguments)
        )
        table = result_df.toArrow()
        plan = result_df._jdf.queryExecution().sparkPlan().toString()
        return JobRun(
            run_request.job, data_dir, output_dir, table, plan, run_request.tables
        )

    pool = ThreadPoolExecutor(MAX_PARALLEL_JOBS)
    futures = {}
    futures_by_request = {}
    for item in request.session.items:
        if run_request := getattr(item, "callspec", None) and item.callspec.params.get(
            "run"
        ):
            resolved = (
                run_request._replace(tables=CLEAN) if custom_data_dir else run_request
            )
            if resolved not in futures:
                futures[resolved] = pool.submit(
                    run_job, resolved, output_root / f"{resolved.tables}-{len(futures)}"
                )
            futures_by_request[run_request] = futures[resolved]
    yield futures_by_request
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> JobRun:
    return started_runs[request.param].result()
