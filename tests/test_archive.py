from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from foldwise.sources.archive import MONTH_COLUMN, MonthlyArchive
from foldwise.sources.tables import SchemaError, create_local_table
from tests.support.tables import collect_tuples

SCHEMA = "id bigint, seen timestamp_ntz, note string"
INITIAL_ROWS = [
    (1, datetime(2023, 12, 31, 23, 59), "old"),
    (2, datetime(2024, 1, 1), None),
    (2, datetime(2024, 1, 1), None),
    (3, datetime(2024, 2, 10), "quiet month"),
    (None, datetime(2024, 1, 20), "no id"),
]
INCREMENTAL_ROWS = [
    (4, datetime(2024, 1, 5), "late"),
    (5, datetime(2024, 3, 10, 2, 30), "new month"),
    *INITIAL_ROWS[2:],
]


@pytest.fixture
def archive(spark, tmp_path) -> MonthlyArchive:
    return MonthlyArchive(spark, str(tmp_path / "archive"), SCHEMA, "seen", ["id"])


def add(archive: MonthlyArchive, rows) -> list[int]:
    return archive.add(create_local_table(archive.spark, rows, SCHEMA))


def snapshot_files(archive: MonthlyArchive) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(archive.location).rglob("*.parquet")
    }


def test_add_rewrites_only_changed_partitions_and_reads_prune_partitions(archive):
    assert add(archive, INITIAL_ROWS) == [202312, 202401, 202402]
    files_before = snapshot_files(archive)
    assert add(archive, INCREMENTAL_ROWS) == [202401, 202403]
    files_after = snapshot_files(archive)
    assert files_before.items() <= files_after.items()
    assert {path.parent.name for path in files_after.keys() - files_before} == {
        f"{MONTH_COLUMN}=202401",
        f"{MONTH_COLUMN}=202403",
    }
    assert collect_tuples(archive.read().drop(MONTH_COLUMN)) == sorted(
        {*INITIAL_ROWS, *INCREMENTAL_ROWS}, key=repr
    )
    assert (
        add(archive, INCREMENTAL_ROWS) == [] and snapshot_files(archive) == files_after
    )

    for path in files_after:
        if path.parent.name == f"{MONTH_COLUMN}=202312":
            path.write_bytes(b"damage made up for the test")
    for filtered_df in (
        archive.after(date(2024, 1, 1)),
        archive.read().where(f"{MONTH_COLUMN} > 202312 AND NOT id <=> 2"),
    ):
        assert {row.id for row in filtered_df.collect()} == {3, 4, 5, None}
        assert (
            f"PartitionFilters: [isnotnull({MONTH_COLUMN}"
            in filtered_df._jdf.queryExecution().sparkPlan().toString()
        )


def test_uncommitted_write_is_ignored_and_can_be_retried(archive):
    add(archive, INITIAL_ROWS)
    add(archive, INCREMENTAL_ROWS)
    (max(Path(archive.location).iterdir()) / "_SUCCESS").unlink()
    assert collect_tuples(archive.read().drop(MONTH_COLUMN)) == sorted(
        set(INITIAL_ROWS), key=repr
    )
    assert add(archive, INCREMENTAL_ROWS) == [202401, 202403]
    assert archive.read().count() == 6


def test_handles_empty_archive_and_rejects_invalid_batches(spark, archive):
    assert add(archive, []) == []
    assert archive.after(date(2024, 1, 1)).isEmpty() and archive.read().columns == [
        "id",
        "seen",
        "note",
        MONTH_COLUMN,
    ]
    with pytest.raises(SchemaError, match="note"):
        archive.add(create_local_table(spark, INITIAL_ROWS, SCHEMA).drop("note"))
    with pytest.raises(Exception, match="without seen cannot be archived"):
        add(archive, [(1, None, "undated")])
    assert not archive.versions_by_month()
