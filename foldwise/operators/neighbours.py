"""The k-nearest-neighbour join used by neighbour imputation, oversampling, neighbour models and UMAP.

The donors (candidate neighbours) are partitioned into equally sized cells. Each query first probes its home cell, which
gives an upper bound on the distance to its k-th neighbour, and then probes only the cells whose bounding box is within
that bound. The result is exact without comparing all pairs. In high dimensions few cells can be pruned: ``slack``
trades exactness for speed, and ``foldwise.operators.neighbour_index`` runs the same search on a partitioning suited to
high-dimensional data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrow import contiguous, to_list_array, to_floats, to_matrix
from foldwise.functions.numbers import TIE_DECIMALS
from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    derive,
    number,
    project,
    quote,
    quote_all,
    struct,
)
from foldwise.operators.cells import (
    CellSearch,
    CellTree,
    CellPartitioning,
    Euclidean,
    Metric,
)
from foldwise.operators.joins import join_lookup
from foldwise.operators.parcels import PACKED_ROWS, pack_rows, unpack_rows
from foldwise.operators.points import (
    CELL,
    GROUP,
    NO_CELL,
    POINT,
    CellIndex,
    build_point_sql,
    cell_rows,
    group_positions_by_slack,
)
from foldwise.runtime import (
    collect_bounded,
    materialize,
    get_parallelism,
    get_rows_per_task,
    materialize_parquet,
)

SLACK = "_slack"

_RADIUS = "_radius"
_UNBOUNDED = "double('inf')"
_MIN_QUERIES_PER_TASK = 512
_TASKS_PER_CORE = 2
_MAX_CHEAP_COPIES = 32


def nearest(
    queries: DataFrame,
    donors: DataFrame,
    key: str,
    k: int,
    metric: Metric = Euclidean(),
    exclude_self: bool = False,
    slack: float = 0.0,
    are_stored: bool = False,
) -> DataFrame:
    """Add a ``neighbours`` array to each query row with its k nearest donors in the same group, nearest first.

    Both inputs are point tables. Each neighbour holds its ``distance`` and the donor's other columns. Distances are
    compared at nine decimal places and ties are broken by the smaller ``key``. With ``slack`` above 0, a returned
    neighbour may be up to 1 + slack times as far as the true neighbour of that rank. Set ``are_stored`` if the donors
    are already materialized and cheap to rescan, which avoids writing two copies of them.
    """
    query_counts, donor_counts = count_group_sizes(queries, donors)
    search = NeighbourSearch(key, k + exclude_self, metric)
    donors = (search.eligible_in_place if are_stored else search.eligible)(
        donors.where(col(GROUP).isin(*query_counts))
    )
    if groups_fit_in_tasks(donors, query_counts, donor_counts):
        results = search.in_whole_groups(queries, donors, query_counts, slack)
    else:
        index, donors = search.indexed(donors, cell_rows(donors), are_stored)
        results = search.across_cells(
            queries,
            index.bounded_by(donors) if index.is_divided else index,
            donors,
            slack,
        )
    return project(
        search.without_self(results) if exclude_self else results,
        [*queries.columns, "neighbours"],
    )


def count_group_sizes(
    queries: DataFrame, donors: DataFrame
) -> tuple[dict[int, int], dict[int, int]]:
    """Count the queries and the donors per group in a single job, omitting zero counts."""
    tagged = project(queries, [GROUP], _asks="true").union(
        project(donors, [GROUP], _asks="false")
    )
    counts = collect_bounded(
        aggregate(tagged, [GROUP, "_asks"], n="count(*)"), "groups"
    )
    return {group: n for group, is_query, n in counts if is_query}, {
        group: n for group, is_query, n in counts if not is_query
    }


def groups_fit_in_tasks(
    donors: DataFrame, query_counts: Mapping[int, int], donor_counts: Mapping[int, int]
) -> bool:
    """Return whether every group with queries is small enough to be searched as a single cell."""
    max_donors = cell_rows(donors)
    max_queries = get_rows_per_task(donors.sparkSession)
    return all(
        donor_counts[group] <= max_donors and query_counts[group] <= max_queries
        for group in query_counts.keys() & donor_counts
    )


def build_neighbour_graph(
    df: DataFrame, key: str, columns: Sequence[str], k: int, slack: float = 0.0
) -> DataFrame:
    """Return the Euclidean k-NN graph, without self-edges, as (key, neighbour_rank, neighbour_<key>, distance)."""
    points = project(df, [key], **{GROUP: "0", POINT: build_point_sql(columns)})
    results = nearest(points, points, key, k, exclude_self=True, slack=slack)
    pairs = results.selectExpr(quote(key), "posexplode(neighbours) AS (_place, _other)")
    neighbour_key = {f"neighbour_{key}": f"_other.{quote(key)}"}
    return project(
        pairs,
        [key],
        neighbour_rank="_place + 1",
        **neighbour_key,
        distance="_other.distance",
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """The stages of a ``k``-nearest-neighbour search over cells built by the partitioning class ``division``."""

    key: str
    k: int
    metric: Metric
    division: type = CellTree

    def eligible(self, donors: DataFrame, match_exprs: Sequence[str] = ()) -> DataFrame:
        """Keep the first k donors at each point. The rest can never be selected, so this reduces skew before the shuffle.

        Donors count as duplicates only if they also match on the SQL expressions ``match_exprs``.
        """
        partition_keys = ", ".join([f"xxhash64({POINT})", GROUP, POINT, *match_exprs])
        row_number = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {quote(self.key)})"
        return (
            derive(donors, _at_point=row_number)
            .where(f"_at_point <= {self.k}")
            .drop("_at_point")
        )

    def eligible_in_place(self, donors: DataFrame) -> DataFrame:
        """Apply ``eligible`` to materialized donors, keeping the result equally cheap to rescan.

        Hot points are detected by counting hashes. Only their donors are shuffled, unless there are too many hot points
        to broadcast.
        """
        hashed = derive(donors, _point_hash=f"xxhash64({GROUP}, {POINT})")
        counts = aggregate(hashed, ["_point_hash"], n="count(*)")
        hot_hashes = materialize_parquet(counts.where(f"n > {self.k}").drop("n"))
        n_hot = hot_hashes.count()
        if not n_hot:
            return donors
        if n_hot > get_rows_per_task(donors.sparkSession):
            return materialize_parquet(self.eligible(donors))
        hot_donors, other_donors = (
            hashed.join(broadcast(hot_hashes), "_point_hash", how).drop("_point_hash")
            for how in ("semi", "anti")
        )
        return other_donors.unionByName(materialize_parquet(self.eligible(hot_donors)))

    def without_self(self, results: DataFrame) -> DataFrame:
        """Remove each query from its own neighbours and keep the nearest k - 1."""
        key = quote(self.key)
        return derive(
            results,
            neighbours=f"slice(filter(neighbours, n -> n.{key} != {key}), 1, {self.k - 1})",
        )

    def in_whole_groups(
        self,
        queries: DataFrame,
        donors: DataFrame,
        query_counts: Mapping[int, int],
        slack: float = 0.0,
        group: str = GROUP,
    ) -> DataFrame:
        """Search each query against all donors in the group given by the SQL expression ``group``."""
        probes = derive(
            queries, {CELL: group, _RADIUS: _UNBOUNDED, SLACK: number(slack)}
        )
        return self.in_cells(probes, derive(donors, {CELL: GROUP}), query_counts)

    def indexed(
        self, donors: DataFrame, rows_per_cell: int, are_stored: bool = False
    ) -> tuple[CellIndex, DataFrame]:
        """Build a cell index from a sample of the donors. Return the index and all donors with their ``CELL``."""
        donors = donors if are_stored else materialize_parquet(donors)
        index = CellIndex.sampled(
            donors,
            self.key,
            _count_by(donors, GROUP),
            rows_per_cell,
            self.metric,
            self.division,
        )
        return index, materialize_parquet(index.with_cells(donors))

    def across_cells(
        self, queries: DataFrame, index: CellIndex, donors: DataFrame, slack: float
    ) -> DataFrame:
        """Add ``neighbours`` to any number of queries, deduplicating so that each point is searched once."""
        points = derive(queries.select(GROUP, POINT).distinct(), {SLACK: number(slack)})
        results = self.from_points(points, index, donors)
        return join_lookup(
            queries, results.select(GROUP, POINT, "neighbours"), [GROUP, POINT]
        )

    def from_points(
        self, points: DataFrame, index: CellIndex, donors: DataFrame
    ) -> DataFrame:
        """Search each point's home cell, then any cell that may hold a nearer donor given the point's ``SLACK``."""
        queries = derive(
            points, {"_query": "monotonically_increasing_id()", _RADIUS: _UNBOUNDED}
        )
        home_probes = materialize(index.with_cells(queries, as_queries=True))
        results = self.in_cells(home_probes, donors, _count_by(home_probes, CELL))
        return (
            self._improved_elsewhere(materialize(results), donors, index)
            if index.is_divided
            else results
        )

    def _improved_elsewhere(
        self, home_results: DataFrame, donors: DataFrame, index: CellIndex
    ) -> DataFrame:
        kth_distance = f"coalesce(get(neighbours, {self.k - 1}).distance, {_UNBOUNDED})"
        bounded_queries = project(
            home_results, ["_query", GROUP, POINT, SLACK], **{_RADIUS: kth_distance}
        )
        probes = index.with_other_cells(bounded_queries, _RADIUS, SLACK)
        probe_results = self.in_cells(probes, donors, _count_by(probes, CELL)).where(
            "size(neighbours) > 0"
        )
        extra_neighbours = aggregate(
            probe_results, ["_query"], _further="flatten(collect_list(neighbours))"
        )
        top_k = f"if(_further IS NULL, neighbours, slice(sort_array(concat(neighbours, _further)), 1, {self.k}))"
        return derive(
            home_results.join(extra_neighbours.hint("merge"), "_query", "left"),
            neighbours=top_k,
        )

    def in_cells(
        self, probes: DataFrame, donors: DataFrame, probe_counts: Mapping[int, int]
    ) -> DataFrame:
        """Search each probe (a query-cell pair) against the donors in its cell, given the probe count per cell."""
        donor_columns = [
            self.key,
            *(
                name
                for name in donors.columns
                if name not in (self.key, GROUP, POINT, CELL)
            ),
        ]
        # Neighbour structs sort by their first two fields: the rounded distance, then the key.
        neighbour = struct(
            _order="0D", **{name: quote(name) for name in donor_columns}, distance="0D"
        )
        neighbours_field = project(donors, [], neighbours=f"array({neighbour})").schema[
            "neighbours"
        ]
        schema = StructType([*probes.schema.fields, neighbours_field]).toNullable()
        donors = project(donors, [*donor_columns, POINT, CELL])
        probe_schema, donor_schema, output_schema = map(
            to_arrow_schema, (probes.schema, donors.drop(CELL).schema, schema)
        )
        tasks = _colocate_queries_and_donors(probes, donors, probe_counts).groupBy(
            "_task"
        )
        return tasks.applyInArrow(
            lambda task: self._search_task(task, probe_schema, donor_schema).cast(
                output_schema
            ),
            schema,
        )

    def _search_task(
        self, task: pa.Table, probe_schema: pa.Schema, donor_schema: pa.Schema
    ) -> pa.Table:
        probes = unpack_rows(task["_visits"], probe_schema)
        donors = unpack_rows(task["_donors"], donor_schema)
        donors = pa.StructArray.from_arrays(
            [*map(contiguous, donors.columns)], donors.column_names
        )
        return self.search_cell(
            probes, donors.take(pc.sort_indices(donors.field(self.key)))
        )

    def search_cell(
        self,
        probes: pa.Table,
        donors: pa.StructArray,
        partitioning: CellPartitioning | None = None,
    ) -> pa.Table:
        """Add ``neighbours`` to the probes of one cell. ``donors`` must be sorted by key."""
        matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(donors) and len(probes):
            search = CellSearch(
                to_matrix(donors.field(POINT)),
                self.k,
                self.metric,
                0.0,
                self.division,
                partitioning,
            )
            points = to_matrix(probes[POINT])
            radius = to_floats(probes[_RADIUS])
            for slack, rows in group_positions_by_slack(to_floats(probes[SLACK])):
                search.slack = slack
                query_idx, donor_idx, distance = search.nearest(
                    points[rows], radius[rows]
                )
                matches.append((rows[query_idx], donor_idx, distance))
        query_idx, donor_idx, distance = map(np.concatenate, zip(*matches))
        sort_order = np.argsort(query_idx, kind="stable")
        donor_idx, distance = donor_idx[sort_order], distance[sort_order]
        donor_fields = {
            f.name: donors.field(f.name).take(donor_idx)
            for f in donors.type
            if f.name not in (POINT, CELL)
        }
        fields = {
            "_order": pa.array(distance.round(TIE_DECIMALS)),
            **donor_fields,
            "distance": pa.array(distance),
        }
        neighbours = pa.StructArray.from_arrays(fields.values(), list(fields))
        return probes.append_column(
            "neighbours",
            to_list_array(neighbours, np.bincount(query_idx, minlength=len(probes))),
        )


def _count_by(df: DataFrame, column: str) -> dict[int, int]:
    return dict(
        collect_bounded(aggregate(df, [column], n="count(*)"), "groups or cells")
    )


def _colocate_queries_and_donors(
    probes: DataFrame, donors: DataFrame, probe_counts: Mapping[int, int]
) -> DataFrame:
    """Pack probes and donors and partition them by ``_task``. Hot cells are salted, with donors replicated per task."""
    total_probes = sum(probe_counts.values())
    balanced_task_size = math.ceil(
        total_probes / (_TASKS_PER_CORE * get_parallelism(probes.sparkSession))
    )
    probes_per_task = min(
        max(balanced_task_size, _MIN_QUERIES_PER_TASK), cell_rows(probes)
    )
    tasks_per_cell = [
        math.ceil(probe_counts.get(cell, 0) / probes_per_task)
        for cell in range(NO_CELL, max(probe_counts, default=0) + 1)
    ]
    n_partitions = max(
        min(sum(tasks_per_cell), 2 * math.ceil(total_probes / probes_per_task)), 1
    )
    if max(tasks_per_cell) > _MAX_CHEAP_COPIES:
        donors = donors.repartition(n_partitions, xxhash64(POINT))

    task_offsets = to_sql_literal([0, *accumulate(tasks_per_cell)], "array<int>")
    start = f"get({task_offsets}, {CELL} - ({NO_CELL}))"
    end = f"get({task_offsets}, {CELL} - ({NO_CELL}) + 1)"
    hashable_columns = quote_all(
        name for name, data_type in probes.dtypes if "map<" not in data_type
    )
    salted_task = (
        f"{start} + int(pmod(xxhash64({', '.join(hashable_columns)}), {end} - {start}))"
    )
    all_tasks = f"explode(sequence({start}, {end} - 1))"
    packed_probes = project(
        pack_rows(derive(probes, _task=salted_task), "_task"),
        ["_task"],
        _visits=PACKED_ROWS,
    )
    packed_donors = project(
        pack_rows(donors.where(f"{start} < {end}"), CELL),
        [],
        _task=all_tasks,
        _donors=PACKED_ROWS,
    )
    return packed_probes.unionByName(
        packed_donors, allowMissingColumns=True
    ).repartitionById(n_partitions, "_task")
