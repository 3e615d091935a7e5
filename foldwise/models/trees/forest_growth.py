"""Distributed forest training on any number of rows, with a bounded number of rows per task.

1. The *top trees* (``crowns``) grow one level per pass. Histograms are summed across partitions, and the task that
   holds a batch's total selects its splits. This repeats until every open node is small enough for one task.
2. A single shuffle routes the rows of those nodes to *cells* (groups of subtrees). Each cell's task grows its subtrees
   to completion and writes them as one table row (compare Panda et al. 2009; Gieseke and Igel 2018).

Random draws are keyed by tree, row and path, so the result does not depend on where the top trees end. Rows with
identical bin codes are merged first and shuffled as one entry per tree. If few entries remain and the forest is not
stored, the top trees consist of the roots only.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import rebatch_to_tables, group_indices_by_value
from foldwise.functions.compact import delta_encode, compress_arrays, narrow, restored
from foldwise.functions.randomness import splitmix64
from foldwise.functions.sql import aggregate, derive
from foldwise.models.blocks import (
    BLOCK_SCHEMA,
    Block,
    BlockTable,
    serialize_block,
    iter_serialized_blocks,
    run_on_block,
)
from foldwise.models.encoding import CODE_TYPE, Encoding
from foldwise.models.trees.forest import TreeBatchSpec, TreeAverage
from foldwise.models.trees.forest_table import (
    ForestTable,
    get_sum_width,
    build_scoring_rows,
    add_mean_scores,
)
from foldwise.models.trees.growth import (
    PerTreeLimits,
    compute_left_sums,
    create_root_trees,
)
from foldwise.models.trees.merging import deduplicate_codes, merged
from foldwise.models.trees.nodes import Trees
from foldwise.models.trees.pieces import (
    TOP_TREE_CELL,
    FRAGMENT_SCHEMA,
    ForestFragment,
    deduplicate_row_indices,
)
from foldwise.models.trees.splitting import find_splits_from_histograms, round_to_grid
from foldwise.models.trees.visits import (
    FRAGMENT_DATA_CHUNK,
    MESSAGE_SCHEMA,
    TaskAssigner,
    ScoringRows,
    process_requests,
    build_message,
    choose_task_count,
)
from foldwise.models.work import UNIT, TrainingPlan
from foldwise.operators.reshape import union_tables
from foldwise.operators.summing import sum_batches
from foldwise.runtime import materialize, get_parallelism, get_rows_per_task

MIN_TOP_TREE_DEPTH = 2
MAX_CELL_ROWS = 2**17

_CELL_ROWS_PER_TASK_ROW = 64
_HISTOGRAM_BYTES_PER_WAVE = 2**27
_MIN_BLOCK_ROWS = 4096
_MIN_HOT_KEY_ROWS = 32
_HOT_KEY_BLOCK_FRACTION = 1 / 8


def grow_forest(
    plan: TrainingPlan, rows: DataFrame, encodings: dict[int, Encoding]
) -> ForestTable:
    """Grow and materialize the trees of all candidates on the training ``rows`` of every unit."""
    with _build_merged_blocks(plan, rows) as blocks:
        waves = _plan_waves(plan, blocks)
        fragments_df = union_tables(
            materialize(_grow_branches(blocks, _grow_top_trees(blocks, wave)))
            for wave in waves
        )
    n_bytes, packed_bytes = aggregate(
        fragments_df, n_bytes="sum(bytes)", packed_bytes="sum(length(nodes))"
    ).first()
    wave_bounds = [0, *accumulate(map(len, waves))]
    tree_counts = [candidate.trees for candidate in plan.candidates]
    return ForestTable(
        encodings,
        {},
        len(tree_counts),
        fragments_df,
        n_bytes,
        wave_bounds,
        tree_counts,
        packed_bytes,
    )


def assess_forest(
    plan: TrainingPlan, rows: DataFrame, assessment_df: DataFrame
) -> DataFrame:
    """Add ``SCORES_COLUMN`` to ``assessment_df``, scoring each subtree in the task that grows it so none is stored."""
    tree_counts = [candidate.trees for candidate in plan.candidates]
    scoring_rows = build_scoring_rows(assessment_df, plan.encodings)
    width = get_sum_width(plan.encoding_of(0), len(tree_counts))
    with _build_merged_blocks(plan, rows) as blocks:
        waves = (
            _grow_top_trees(blocks, wave)
            for wave in _plan_waves(plan, blocks, plan.task_rows)
        )
        partial_sums_df = union_tables(
            materialize(_grow_and_score(blocks, top_trees, scoring_rows, width))
            for top_trees in waves
        )
    return add_mean_scores(
        scoring_rows.with_sums(partial_sums_df, width, sum(tree_counts)),
        plan.encodings,
        tree_counts,
    )


def _build_merged_blocks(plan: TrainingPlan, rows: DataFrame) -> BlockTable:
    """Build cached blocks with a ``size`` column, partitioning rows by bin codes and spreading hot keys to avoid skew."""
    cores = get_parallelism(rows.sparkSession)
    encodings = plan.encodings.values()
    block_counts = [
        max(
            math.ceil(e.n_fitted / e.block_rows),
            min(e.n_fitted // _MIN_BLOCK_ROWS, cores),
        )
        for e in encodings
    ]
    slot_offsets = [0, *accumulate(block_counts)]

    def split_into_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.combine_chunks,
            rebatch_to_tables(plan.encoding_of(0).block_rows, batches),
        ):
            for unit, unit_rows in group_indices_by_value(table[UNIT].to_numpy()):
                block = plan.block_of(unit, table.take(unit_rows))
                for block_id, indices in group_indices_by_value(
                    _assign_blocks(block, block_counts[unit])
                ):
                    payload = compress_arrays(
                        narrow(block.codes.take(indices, axis=1)),
                        block.target[indices],
                        block.seed[indices],
                    )
                    yield pa.record_batch(
                        {
                            "unit": [unit],
                            "slot": [np.int32(slot_offsets[unit] + block_id)],
                            "rows": [payload],
                        }
                    )

    def merge_slot(slot_table: pa.Table) -> pa.Table:
        codes, target, seed = map(
            np.hstack, zip(*map(restored, slot_table["rows"].to_pylist()))
        )
        order = np.argsort(seed)
        codes = codes.take(order, axis=1).astype(CODE_TYPE)
        block = merged(
            Block(len(order), codes=codes, target=target[order], seed=seed[order])
        )
        return pa.table(
            serialize_block(slot_table["unit"][0].as_py(), block)
        ).append_column("size", [[block.size]])

    n_partitions = choose_task_count(
        rows, min(slot_offsets[-1], max(2 * cores, *block_counts))
    )
    slots_df = rows.mapInArrow(
        split_into_slots, "unit long, slot int, rows binary"
    ).repartitionById(n_partitions, "slot")
    return BlockTable(
        slots_df.groupBy("slot")
        .applyInArrow(merge_slot, f"{BLOCK_SCHEMA}, size long")
        .persist(),
        n_partitions,
    )


def _plan_waves(
    plan: TrainingPlan, blocks: BlockTable, max_local_entries: float = 0
) -> list[dict[int, _TopTrees]]:
    """Group the top trees into waves that are grown together, each keyed by batch.

    Trees with at most ``max_local_entries`` entries are grown entirely within a single cell.
    """
    task_rows = get_rows_per_task(blocks.blocks.sparkSession)
    row_limits = min(task_rows, MAX_CELL_ROWS), min(
        _CELL_ROWS_PER_TASK_ROW * task_rows, MAX_CELL_ROWS
    )
    n_merged = dict(aggregate(blocks.blocks, ["unit"], n="sum(size)").collect())
    top_trees = [
        _TopTrees(unit, resample, spec, *row_limits)
        for unit, resample in enumerate(plan.resamples)
        for spec in TreeAverage.plantings(
            plan.candidates, plan.encoding_of(unit), n_merged=n_merged[unit]
        )
    ]
    top_trees = [
        top_tree.bare() if n_merged[top_tree.unit] <= max_local_entries else top_tree
        for top_tree in top_trees
    ]
    max_histogram_bytes = max(
        top_tree.histogram_bytes(plan.encoding_of(top_tree.unit).n_fitted)
        for top_tree in top_trees
    )
    return [
        dict(wave)
        for wave in batched(
            enumerate(top_trees),
            max(_HISTOGRAM_BYTES_PER_WAVE // max_histogram_bytes, 1),
        )
    ]


@dataclass(frozen=True)
class _TopTrees:
    """The upper levels grown so far for one batch of trees."""

    unit: int
    resample: int
    planting: TreeBatchSpec
    branch_rows: int
    cell_rows: int
    trees: Trees | None = None
    is_bare: bool = False

    def bare(self) -> _TopTrees:
        """The finished crown that leaves all growth, from the roots on, to a single cell."""
        n_trees = len(self.planting.seeds)
        totals = np.zeros((n_trees, 1 + len(self.planting.targets.prior)))
        return replace(
            self,
            trees=Trees.leaves(0, np.arange(n_trees, dtype=np.int32), 0, totals),
            is_bare=True,
        )

    def histogram_bytes(self, n_rows: int) -> int:
        """Return an upper bound on the size of one level's histograms, in bytes."""
        nodes_per_tree = 1 if self.is_bare else math.ceil(n_rows / self.branch_rows)
        n_nodes = len(self.planting.seeds) * max(2**MIN_TOP_TREE_DEPTH, nodes_per_tree)
        return (
            8
            * n_nodes
            * len(self.planting.layout.column)
            * (1 + len(self.planting.targets.prior))
        )

    @cached_property
    def rules(self) -> PerTreeLimits:
        return PerTreeLimits(
            self.planting.layout, self.planting.limits, len(self.planting.seeds)
        )

    @cached_property
    def open_nodes(self) -> np.ndarray:
        """The nodes of the deepest level that must be split before their rows can be routed to tasks."""
        trees = self.trees
        needs_split = (trees.depth < MIN_TOP_TREE_DEPTH) | (
            trees.totals[:, 0] > self.branch_rows
        )
        return np.flatnonzero(
            (trees.depth == trees.depth[-1]) & needs_split & self.rules.may_split(trees)
        )

    def histograms(self, block: Block) -> np.ndarray:
        if self.trees is None:
            return compute_left_sums(
                self.planting.layout,
                block,
                *self.planting.entries(block),
                len(self.planting.seeds),
            )
        return compute_left_sums(
            self.planting.layout,
            block,
            *self._entries_at(self.open_nodes, block),
            len(self.open_nodes),
        )

    def with_next_level(self, left: np.ndarray) -> Trees:
        if self.trees is None:
            with_roots = replace(
                self, trees=create_root_trees(self.planting.layout, left)
            )
            return with_roots.with_next_level(left[:, with_roots.open_nodes])
        trees = Trees(*map(np.copy, vars(self.trees).values()))
        nodes = self.open_nodes
        candidates = self.rules.candidates(
            trees, nodes, trees.node_seeds(self.planting.seeds)[nodes]
        )
        _, children = self.rules.split(
            trees,
            nodes,
            find_splits_from_histograms(self.planting.layout, candidates, left, 0.0),
        )
        return trees.extended(children)

    @cached_property
    def links(self) -> np.ndarray:
        """The cell and subtree root that each node links to. A node that could not be split here remains a leaf."""
        trees = self.trees
        if self.is_bare:
            return np.column_stack([np.zeros_like(trees.tree), trees.tree])
        fits_in_task = (trees.depth >= MIN_TOP_TREE_DEPTH) & (
            trees.totals[:, 0] <= self.branch_rows
        )
        subtree_roots = np.flatnonzero(
            (trees.span == 0) & fits_in_task & self.rules.may_split(trees)
        )
        row_offsets = (
            np.cumsum(trees.totals[subtree_roots, 0]) - trees.totals[subtree_roots, 0]
        )
        _, cell_starts, cell = np.unique(
            row_offsets // self.cell_rows, return_index=True, return_inverse=True
        )
        links = np.column_stack(
            [np.full(len(trees.tree), TOP_TREE_CELL), np.arange(len(trees.tree))]
        )
        links[subtree_roots] = np.column_stack(
            [cell, np.arange(len(subtree_roots)) - cell_starts[cell]]
        )
        return links

    @property
    def n_cells(self) -> int:
        return int(self.links[:, 0].max()) + 1

    def deal(self, block: Block) -> Iterator[tuple[int, bytes]]:
        """Yield each cell with a compressed payload of the bin codes and entries sampled for its subtrees."""
        tree, row, channels = self.planting.entries(block)
        n_count_channels = len(channels) if self.planting.targets.class_shares else 1
        channels = [
            *map(narrow, channels[:n_count_channels]),
            *channels[n_count_channels:],
        ]
        if self.is_bare:
            yield 0, compress_arrays(
                narrow(block.codes), delta_encode(row), narrow(tree), *channels
            )
            return
        cells, roots = self.links.T.take(
            self.trees.descend(block.codes, row, tree), axis=1
        )
        for cell, indices in group_indices_by_value(cells):
            if cell != TOP_TREE_CELL:
                unique_rows, local_row = deduplicate_row_indices(row.take(indices))
                codes = narrow(block.codes.take(unique_rows, axis=1))
                root = narrow(roots.take(indices))
                yield cell, compress_arrays(
                    codes,
                    delta_encode(local_row),
                    root,
                    *(values.take(indices) for values in channels),
                )

    def own_row(self, batch: int) -> pa.RecordBatch:
        values = self._values(self.trees.totals, self._stand_ins, self.trees.tree)
        return self._row(batch, TOP_TREE_CELL, self.trees, values, self.links)

    def cell_row(
        self, batch: int, cell: int, payloads: Iterable[bytes]
    ) -> pa.RecordBatch:
        """Grow a cell's subtrees to completion from its ``payloads`` and return them as one fragment row."""
        codes, row_deltas, roots, *channels = zip(*map(restored, payloads))
        offsets = [0, *accumulate(chunk.shape[1] for chunk in codes)]
        row = np.hstack(
            [offset + deltas.cumsum() for offset, deltas in zip(offsets, row_deltas)]
        )
        entries = (
            np.hstack(roots, dtype=np.intp),
            row,
            np.array(list(map(np.hstack, channels)), float),
        )
        block = Block(offsets[-1], codes=np.hstack(codes, dtype=CODE_TYPE))

        spec = self.planting
        subtree_roots = np.flatnonzero(self.links[:, 0] == cell)
        limits = replace(
            spec.limits,
            max_depth=spec.limits.max_depth - self.trees.depth[subtree_roots],
        )
        seeds = self.trees.node_seeds(spec.seeds)[subtree_roots]
        subtree_spec = replace(
            spec, limits=limits, seeds=seeds, entries=lambda block: entries
        )
        trees = run_on_block(subtree_spec.grow_trees(in_one_block=True), block)
        top_node = subtree_roots[trees.tree]
        value_nodes = zip(
            self._stand_ins,
            spec.users.stand_ins(trees, trees.depth + self.trees.depth[top_node]),
        )
        # A candidate that stops within the top tree uses the stopping node's value for the entire subtree.
        value_indices = [
            np.where(
                upper[top_node] == top_node, lower, len(top_node) + upper[top_node]
            )
            for upper, lower in value_nodes
        ]
        values = self._values(
            np.vstack([trees.totals, self.trees.totals]),
            value_indices,
            self.trees.tree[top_node],
        )
        return self._row(batch, cell, trees, values, self.links[:0])

    def _row(
        self, batch: int, cell: int, trees: Trees, values: np.ndarray, links: np.ndarray
    ) -> pa.RecordBatch:
        n_outputs = len(self.planting.targets.prior)
        outputs = [
            candidate * n_outputs + i
            for candidate in self.planting.users.candidates
            for i in range(n_outputs)
        ]
        gains = trees.gains_by_column(len(self.planting.layout.bins))
        return ForestFragment.of(trees, values, outputs, links).as_row(
            batch, cell, self.resample, gains
        )

    @property
    def _stand_ins(self) -> list[np.ndarray]:
        return self.planting.users.stand_ins(self.trees, self.trees.depth)

    def _values(
        self, totals: np.ndarray, value_nodes: Sequence[np.ndarray], tree: np.ndarray
    ) -> np.ndarray:
        """Concatenate the node values of all candidates, with zeros for trees that a candidate does not use."""
        values = round_to_grid(self.planting.targets.node_values(totals))
        return np.hstack(
            [
                values[nodes] * (tree < n)[:, None]
                for nodes, n in zip(value_nodes, self.planting.users.counts)
            ]
        )

    def _entries_at(
        self, nodes: np.ndarray, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries that reach the given top-tree leaves, each with its leaf's index in ``nodes``."""
        tree, row, channels = self.planting.entries(block)
        position_by_node = np.full(len(self.trees.tree), -1)
        position_by_node[nodes] = np.arange(len(nodes))
        positions = position_by_node.take(self.trees.descend(block.codes, row, tree))
        matched = np.flatnonzero(positions >= 0)
        return (
            positions.take(matched),
            row.take(matched),
            channels.take(matched, axis=1),
        )


def _grow_top_trees(
    blocks: BlockTable, crowns: dict[int, _TopTrees]
) -> dict[int, _TopTrees]:
    active, depth = {
        batch: top_tree for batch, top_tree in crowns.items() if not top_tree.is_bare
    }, 0
    while active:
        summarise = partial(_compute_histograms, active)
        finalise = partial(_grow_next_level, active)
        trees_by_batch = sum_batches(
            _filter_blocks(blocks, active), summarise, blocks.n_partitions, finalise
        )
        updated = {
            batch: replace(active[batch], trees=trees)
            for batch, trees in trees_by_batch.items()
        }
        crowns, depth = crowns | updated, depth + 1
        extended_batches = (
            batch for batch, trees in trees_by_batch.items() if trees.depth[-1] == depth
        )
        active = {
            batch: crowns[batch]
            for batch in extended_batches
            if len(crowns[batch].open_nodes)
        }
    return crowns


def _assign_blocks(block: Block, n_blocks: int) -> np.ndarray:
    """Assign each row to a block by hashing its bin codes, or by its seed for hot keys."""
    codes, inverse = deduplicate_codes(block.codes)
    hashes = np.zeros(codes.shape[1], np.uint64)
    for column in codes:
        hashes = splitmix64(hashes + column)
    is_hot_key = np.bincount(inverse) > max(
        _HOT_KEY_BLOCK_FRACTION * block.size / n_blocks, _MIN_HOT_KEY_ROWS
    )
    return (
        np.where(is_hot_key.take(inverse), block.seed, hashes.take(inverse)) % n_blocks
    ).astype(np.intp)


def _filter_blocks(blocks: BlockTable, crowns: dict[int, _TopTrees]) -> DataFrame:
    return blocks.blocks.where(
        blocks.blocks.unit.isin(*{top_tree.unit for top_tree in crowns.values()})
    )


def _iter_top_tree_blocks(
    crowns: dict[int, _TopTrees], records: pa.RecordBatch
) -> Iterator[tuple[int, _TopTrees, Block]]:
    for unit, payload in iter_serialized_blocks(records):
        unit_top_trees = {
            batch: top_tree
            for batch, top_tree in crowns.items()
            if top_tree.unit == unit
        }
        block = pickle.loads(payload) if unit_top_trees else None
        yield from (
            (batch, top_tree, block) for batch, top_tree in unit_top_trees.items()
        )


def _compute_histograms(
    crowns: dict[int, _TopTrees], records: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (batch, top_tree.histograms(block))
        for batch, top_tree, block in _iter_top_tree_blocks(crowns, records)
    )


def _grow_next_level(
    crowns: dict[int, _TopTrees], batch: int, left: np.ndarray
) -> Trees:
    return crowns[batch].with_next_level(left)


def _assign_cells_to_tasks(
    blocks: BlockTable, crowns: dict[int, _TopTrees]
) -> tuple[TaskAssigner, int]:
    """Return the cell-to-task mapping and the task count. Adjacent cells share a task, as they score the same rows."""
    *offsets, n_cells = accumulate(
        (top_tree.n_cells for top_tree in crowns.values()), initial=0
    )
    offset_by_batch = dict(zip(crowns, offsets))
    n_tasks = choose_task_count(blocks.blocks, n_cells)

    def assign_task(batch: int, cell: int, chunk: int) -> int:
        return (
            chunk % n_tasks
            if cell == TOP_TREE_CELL
            else (offset_by_batch[batch] + cell) * n_tasks // n_cells
        )

    return assign_task, n_tasks


def _route_rows_to_cells(
    blocks: BlockTable, crowns: dict[int, _TopTrees], assign_task: TaskAssigner
) -> DataFrame:
    def route_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, top_tree, block in (
            item
            for records in batches
            for item in _iter_top_tree_blocks(crowns, records)
        ):
            for cell, payload in top_tree.deal(block):
                yield build_message(
                    batch,
                    cell,
                    assign_task(batch, cell, FRAGMENT_DATA_CHUNK),
                    FRAGMENT_DATA_CHUNK,
                    payload,
                )

    return _filter_blocks(blocks, crowns).mapInArrow(route_rows, MESSAGE_SCHEMA)


def _repartition_by_task(messages_df: DataFrame, count: int) -> DataFrame:
    return derive(messages_df, task="int(task)").repartitionById(count, "task")


def _serialise_top_trees(crowns: dict[int, _TopTrees]) -> pa.Table:
    return pa.Table.from_batches(
        top_tree.own_row(batch) for batch, top_tree in crowns.items()
    ).combine_chunks()


def _grow_branches(blocks: BlockTable, crowns: dict[int, _TopTrees]) -> DataFrame:
    def grow_cell(messages: pa.Table) -> pa.Table:
        batch = messages["batch"][0].as_py()
        cell = messages["cell"][0].as_py()
        return pa.table(
            crowns[batch].cell_row(batch, cell, messages["payload"].to_pylist())
        )

    assign_task, n_tasks = _assign_cells_to_tasks(blocks, crowns)
    cell_groups = _repartition_by_task(
        _route_rows_to_cells(blocks, crowns, assign_task), n_tasks
    ).groupBy("task", "batch", "cell")
    top_trees_df = blocks.blocks.sparkSession.createDataFrame(
        _serialise_top_trees(crowns)
    ).coalesce(1)
    return cell_groups.applyInArrow(grow_cell, FRAGMENT_SCHEMA).union(top_trees_df)


def _grow_and_score(
    blocks: BlockTable,
    crowns: dict[int, _TopTrees],
    scoring_rows: ScoringRows,
    width: int,
) -> DataFrame:
    def build_fragment(batch: int, cell: int, messages: list[dict]) -> ForestFragment:
        top_tree = crowns[batch]
        payloads = (message["payload"] for message in messages)
        row = (
            top_tree.own_row(batch)
            if cell == TOP_TREE_CELL
            else top_tree.cell_row(batch, cell, payloads)
        )
        return ForestFragment.read(row.to_pylist()[0])

    assign_task, n_tasks = _assign_cells_to_tasks(blocks, crowns)
    messages_df = _route_rows_to_cells(blocks, crowns, assign_task).union(
        scoring_rows.visits(_serialise_top_trees(crowns).to_pylist(), assign_task)
    )
    return process_requests(
        _repartition_by_task(messages_df, n_tasks), width, build_fragment
    )
