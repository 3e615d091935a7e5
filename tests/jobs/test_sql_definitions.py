"""Jobs that can be expressed in SQL must match their reference query exactly."""

from __future__ import annotations

from foldwise.plans.catalog import get_sql_definitions
from tests.support.job_runs import CLEAN, runs

SQL_DEFINITIONS = get_sql_definitions()


@runs("crash_hex_injury_rate", on=[CLEAN])
def test_scan_uses_column_pruning_and_predicate_pushdown(run):
    scan = next(line for line in run.plan.splitlines() if "FileScan" in line)
    assert "PushedFilters: [IsNotNull(" in scan
    assert "street_name" not in scan and "crash_date" not in scan
