from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foldwise.plans.catalog import get_sql_definitions
from foldwise.plans.crashes import crash_weekly_stream
from foldwise.sources.tables import read_table
from tests.support.tables import assert_same_table, run_sql


def append_input_file(rows, data_dir: Path, table_name: str) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit log entry to simulate a failure between writing a micro-batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_weekly_counts_handle_late_data_duplicates_and_failure_recovery(
    spark, small_dir, tmp_path
):
    crashes = pq.read_table(f"{small_dir}/crashes.parquet")
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def assert_stream_matches_batch() -> None:
        actual = crash_weekly_stream(
            spark, str(data_dir), str(output_dir), files_per_batch=1
        ).toArrow()
        assert_same_table(
            actual, run_sql(str(data_dir), get_sql_definitions()["crash_weekly_stream"])
        )

    append_input_file(crashes[900:], data_dir, "crashes")
    append_input_file(crashes[600:1000], data_dir, "crashes")
    assert_stream_matches_batch()
    delete_last_commit(output_dir / "crash_weekly_stream" / "progress")
    append_input_file(crashes[:700], data_dir, "crashes")
    assert_stream_matches_batch()
    assert_stream_matches_batch()
