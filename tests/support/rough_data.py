"""Generate a deliberately dirty copy of the input tables. All edge-case values here are synthetic test data."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Key columns for each table. These are never corrupted.
KEY_COLUMNS = {
    "crashes": ["crash_id", "crash_date"],
    "airline_surveys": ["id"],
    "house_sales": ["id"],
    "home_listings": ["uid"],
    "sighting_reports": ["report_id"],
    "expedition_members": ["member_id"],
    "crop_yields": ["entity", "obs_year"],
    "land_use": ["entity", "obs_year"],
    "roll_call_votes": ["rcid", "country"],
    "roll_call_issues": ["rcid"],
    "weigh_offs": ["id"],
    "passengers": ["passenger_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
}
TABLES_ALLOWING_DUPLICATES = (
    "crashes",
    "roll_call_votes",
    "roll_call_issues",
    "weigh_offs",
    "lineitem",
)
TABLES_WITH_SKEWED_VALUES = ("home_listings", "passengers", "expedition_members")
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -2.5]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NA",
    ' It\'s "odd",\n${really} \\ so ',
    "#École\tÜber`s",
    "line\r\nbreak\rhere",
]
N_FILES = 3


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Inject edge-case values, duplicates and skew, then write each table to several files in random order.

    In skewed tables, about a third of the rows duplicate one row or share its non-key values.
    Corruption is seeded by row content, so duplicate rows stay identical.
    """
    for name, keys in KEY_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        hot_row = dict(rows[0])
        for row in rows:
            rng = random.Random(repr(row))
            if name in TABLES_WITH_SKEWED_VALUES and rng.random() < 1 / 3:
                row.update(
                    {
                        column: value
                        for column, value in hot_row.items()
                        if column not in keys
                    }
                )
            for field in table.schema:
                if field.name not in keys and rng.random() < 0.025:
                    edge_cases = {
                        pa.float64(): EDGE_CASE_NUMBERS,
                        pa.string(): EDGE_CASE_TEXTS,
                    }.get(field.type, [None])
                    row[field.name] = rng.choice(edge_cases)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += random.Random(name).sample(rows, len(rows) // 10) + [rows[0]] * (
                len(rows) // 2
            )
        write_shuffled(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_shuffled(table: pa.Table, output_dir: Path) -> None:
    permutation = random.Random(0).sample(range(len(table)), len(table))
    output_dir.mkdir(parents=True)
    for part in range(N_FILES):
        pq.write_table(
            table.take(pa.array(permutation[part::N_FILES], pa.int64())),
            output_dir / f"part-{part}.parquet",
        )
