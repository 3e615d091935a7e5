"""Train every candidate on every resample.

The rows of one resample form a *unit*. By default, training is data-parallel: a unit is partitioned across the cluster
as cached blocks and each training step is one Spark pass. Tree ensembles and large grids need thousands of such steps,
so when row counts show that their units fit in a task, training is task-parallel instead: each task receives one unit
and a subset of the candidates or trees. Both plans run the same procedures and produce the same models.

The size of forests and bagged trees scales with the row count, so those that are retained use neither plan: they are
trained and stored as a table (see ``foldwise.models.trees.forest_growth``). Forests for large folds are trained the
same way and discarded after scoring.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData

from foldwise.functions.sql import aggregate, array, derive, project, quote_all
from foldwise.models.base import (
    SCORES_COLUMN,
    Learner,
    Model,
    ModelPart,
    get_serialized_size,
)
from foldwise.models.blocks import BLOCK_SCHEMA, BlockTable
from foldwise.models.design import INPUTS_COLUMN, TARGET_COLUMN, Design
from foldwise.models.nearest import adjust_by_neighbours
from foldwise.models.trees.forest import DecisionTree, TreeAverage
from foldwise.models.trees.forest_growth import assess_forest, grow_forest
from foldwise.models.work import CANDIDATE, UNIT, TrainingPlan
from foldwise.operators.reshape import union_tables
from foldwise.runtime import (
    check_model_size,
    materialize,
    get_parallelism,
    get_rows_per_task,
    ship_package,
    get_shuffle_partitions,
    ensure_min_partitions,
)
from foldwise.stack import IN_FIT_SET, RESAMPLE, SEED, WEIGHT

_MIN_PARTITION_ROWS = 4096
_MAX_PARTITIONS_PER_CORE = 8
_MAX_PARTITION_VALUES = 2**26
_MAX_CONCURRENT_ENSEMBLE_PROCEDURES = 64
_MODEL_BYTES_PER_TASK_ROW = 256
_MIN_CANDIDATES_TO_DEDUPLICATE = 16
_MIN_DUPLICATION_FACTOR = 2


def fit(design: Design, candidates: Sequence[Learner]) -> Model:
    """Train every candidate on the training rows of every resample."""
    plan = TrainingPlan.of(design, candidates)
    if _is_forest(plan):
        return grow_forest(plan, _select_fitting_rows(plan, design), design.encodings)
    parts_by_resample = defaultdict(
        list, {resample: [] for resample in plan.resamples if not plan.n_procedures}
    )
    if plan.n_procedures:
        for resample, part in (
            _train_parts_in_tasks if plan.trains_in_tasks else _train_parts_in_passes
        )(plan, design):
            parts_by_resample[resample].append(part)
    model = Model(design.encodings, dict(parts_by_resample), len(candidates))
    neighbour_counts = [candidate.adjusting_neighbours for candidate in candidates]
    recall = max(candidate.neighbour_recall for candidate in candidates)
    return (
        adjust_by_neighbours(model, design, neighbour_counts, recall)
        if any(neighbour_counts)
        else model
    )


def assess(design: Design, candidates: Sequence[Learner]) -> DataFrame:
    """Train on each resample's training rows and score its holdout rows.

    Returns the columns (RESAMPLE, CANDIDATE, key, outcome, SCORES_COLUMN), plus WEIGHT for weighted rows.
    Predictions are materialized eagerly, so reading them is cheap.
    """
    plan = TrainingPlan.of(design, candidates)
    stack = design.stack
    passthrough_columns = [
        name
        for name in (stack.key, stack.outcome, WEIGHT)
        if name in stack.rows.columns
    ]
    if plan.scores_in_tasks:
        return materialize(_assess_in_tasks(plan, design, passthrough_columns))
    max_model_bytes = _MODEL_BYTES_PER_TASK_ROW * get_rows_per_task(
        stack.rows.sparkSession
    )
    n_resamples = len(design.encodings)
    is_too_large = (
        not _is_forest(plan)
        and n_resamples * plan.resample_bytes(candidates) > max_model_bytes
    )
    if is_too_large and n_resamples * len(candidates) > 1:
        return _assess_in_batches(plan, design, max_model_bytes)
    holdout_df = stack.rows.where(f"NOT {IN_FIT_SET}")
    if _is_forest(plan):
        scored_df = assess_forest(plan, _select_fitting_rows(plan, design), holdout_df)
    else:
        scored_df = fit(design, candidates).with_scores(holdout_df)
    return _explode_by_candidate(
        materialize(
            project(scored_df, [RESAMPLE, *passthrough_columns, SCORES_COLUMN])
        ),
        design,
        len(candidates),
        passthrough_columns,
    )


def assess_deduplicated(
    design: Design, candidates: Sequence[Learner]
) -> tuple[DataFrame, DataFrame] | None:
    """Assess a grid of decision trees whose holdout rows are mostly duplicates; return None for any other workload.

    The first DataFrame matches the output of ``assess`` but is evaluated lazily. The second is materialized and has no
    key column: each distinct row is scored once, with its count (or total weight) as its WEIGHT.
    """
    plan = TrainingPlan.of(design, candidates)
    stack = design.stack
    if (
        plan.family is not DecisionTree
        or len(candidates) < _MIN_CANDIDATES_TO_DEDUPLICATE
        or not plan.n_units
    ):
        return None
    max_model_bytes = _MODEL_BYTES_PER_TASK_ROW * get_rows_per_task(
        stack.rows.sparkSession
    )
    holdout_df = stack.rows.where(f"NOT {IN_FIT_SET}")
    dedup_columns = [RESAMPLE, stack.outcome, *stack.predictors]
    mostly_duplicates_sql = f"approx_count_distinct(xxhash64({', '.join(quote_all(dedup_columns))})) * {_MIN_DUPLICATION_FACTOR} < count(*)"
    if (
        plan.n_units * plan.resample_bytes(candidates) > max_model_bytes
        or not aggregate(holdout_df, repeat=mostly_duplicates_sql).first().repeat
    ):
        return None
    model = fit(design, candidates)
    deduplicated_df = materialize(
        model.with_scores(
            aggregate(
                holdout_df, dedup_columns, **{WEIGHT: f"sum({stack.weight or 1})"}
            )
        )
    )
    passthrough_columns = [stack.key, stack.outcome, *stack.weight_columns]
    return (
        _explode_by_candidate(
            model.with_scores(holdout_df), design, len(candidates), passthrough_columns
        ),
        _explode_by_candidate(
            ensure_min_partitions(deduplicated_df),
            design,
            len(candidates),
            [stack.outcome, WEIGHT],
        ),
    )


def _explode_by_candidate(
    scored_df: DataFrame,
    design: Design,
    n_candidates: int,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    n_outputs = next(iter(design.encodings.values())).n_outputs
    exploded_df = derive(
        scored_df, {CANDIDATE: f"explode(sequence(0, {n_candidates - 1}))"}
    )
    candidate_scores_sql = (
        f"slice({SCORES_COLUMN}, {CANDIDATE} * {n_outputs} + 1, {n_outputs})"
    )
    return project(
        exploded_df,
        [RESAMPLE, CANDIDATE, *passthrough_columns],
        **{SCORES_COLUMN: candidate_scores_sql},
    )


def _is_forest(work: TrainingPlan) -> bool:
    return (
        work.n_units > 0
        and issubclass(work.family, TreeAverage)
        and work.family.bootstrap
    )


def _assess_in_batches(
    work: TrainingPlan, design: Design, max_model_bytes: int
) -> DataFrame:
    """Fit, score and discard models in batches when they are too large to broadcast together."""
    resamples_per_batch = max_model_bytes // work.resample_bytes(work.candidates)
    max_candidate_bytes = max(
        work.resample_bytes([candidate]) for candidate in work.candidates
    )
    candidates_per_batch = (
        len(work.candidates)
        if resamples_per_batch
        else max(max_model_bytes // max_candidate_bytes, 1)
    )
    batch_dfs = []
    for resamples in batched(design.encodings, max(resamples_per_batch, 1)):
        for offset in range(0, len(work.candidates), candidates_per_batch):
            scored_df = assess(
                design.only(resamples),
                work.candidates[offset : offset + candidates_per_batch],
            )
            batch_dfs.append(derive(scored_df, {CANDIDATE: f"{CANDIDATE} + {offset}"}))
    return union_tables(batch_dfs)


def _add_unit_column(
    work: TrainingPlan, design: Design, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    ship_package(design.stack.rows.sparkSession)
    unit_sql = design.stack.per_resample(
        {resample: unit for unit, resample in enumerate(work.resamples)}, "int"
    )
    return derive(design.training_rows(passthrough_columns), {UNIT: unit_sql}).where(
        f"{UNIT} IS NOT NULL"
    )


def _select_fitting_rows(work: TrainingPlan, design: Design) -> DataFrame:
    return (
        _add_unit_column(work, design)
        .where(IN_FIT_SET)
        .select(UNIT, SEED, TARGET_COLUMN, INPUTS_COLUMN, *design.stack.weight_columns)
    )


def _train_parts_in_passes(
    work: TrainingPlan, design: Design
) -> Iterator[tuple[int, ModelPart]]:
    procedures = [
        (unit, procedure)
        for unit in range(work.n_units)
        for procedure in work.procedures(unit)
    ]
    n_bytes = 0
    with _build_block_table(work, design) as blocks:
        for batch in batched(
            procedures,
            (
                _MAX_CONCURRENT_ENSEMBLE_PROCEDURES
                if work.takes_many_passes
                else len(procedures)
            ),
        ):
            parts = blocks.run(batch)
            n_bytes += get_serialized_size(parts)
            check_model_size(design.stack.rows.sparkSession, n_bytes)
            yield from (
                (work.resample_of(unit), part)
                for (unit, _), part in zip(batch, parts)
                if part is not None
            )


def _build_block_table(work: TrainingPlan, design: Design) -> BlockTable:
    """Pack the training rows into blocks.

    Single-pass learners keep the existing partitioning. For other learners, the rows are repartitioned evenly,
    sorted deterministically and cached.
    """
    training_df = _select_fitting_rows(work, design)
    if work.family.takes_one_pass:
        return BlockTable(
            training_df.mapInArrow(lambda batches: work.pack(batches), BLOCK_SCHEMA)
        )
    spark = training_df.sparkSession
    n_rows = sum(encoding.n_fitted for encoding in work.encodings.values())
    target_partitions = max(
        min(n_rows // _MIN_PARTITION_ROWS, get_parallelism(spark)),
        math.ceil(n_rows / get_rows_per_task(spark)),
        2,
    )
    n_partitions = min(
        target_partitions,
        max(
            _MAX_PARTITIONS_PER_CORE * get_parallelism(spark),
            get_shuffle_partitions(spark),
        ),
    )
    n_values = sum(
        encoding.n_fitted * encoding.width for encoding in work.encodings.values()
    )
    n_partitions = max(n_partitions, math.ceil(n_values / _MAX_PARTITION_VALUES))
    # Use as few partitions per unit as load balancing allows, because each one returns partial sums for that unit.
    partitions_per_unit = min(math.ceil(4 * n_partitions / work.n_units), n_partitions)
    partition_id_sql = f"int(({UNIT} * {partitions_per_unit}L + pmod(shiftright({SEED}, 32), {partitions_per_unit})) % {n_partitions})"
    partitioned_df = (
        derive(training_df, _place=partition_id_sql)
        .repartitionById(n_partitions, "_place")
        .sortWithinPartitions(UNIT, SEED)
    )
    return BlockTable(
        partitioned_df.mapInArrow(
            lambda batches: work.pack(batches), BLOCK_SCHEMA
        ).persist(),
        n_partitions,
    )


def _group_by_task(work: TrainingPlan, df: DataFrame) -> GroupedData:
    tasks_per_unit = work.tasks_per_unit
    replicated_df = derive(
        df,
        _task=f"explode(sequence({UNIT} * {tasks_per_unit}, {UNIT} * {tasks_per_unit} + {tasks_per_unit - 1}))",
    )
    return replicated_df.repartitionById(
        work.n_units * tasks_per_unit, "_task"
    ).groupBy("_task")


def _train_parts_in_tasks(
    work: TrainingPlan, design: Design
) -> Iterator[tuple[int, ModelPart]]:
    def train(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        for part in work.train_task(key[0].as_py(), table):
            yield pa.record_batch(
                {
                    RESAMPLE: pa.repeat(table[RESAMPLE][0], 1),
                    "part": [pickle.dumps(part)],
                }
            )

    task_groups = _group_by_task(work, _add_unit_column(work, design).where(IN_FIT_SET))
    parts_df = materialize(
        task_groups.applyInArrow(train, f"{RESAMPLE} int, part binary")
    )
    check_model_size(
        parts_df.sparkSession,
        aggregate(parts_df, size="coalesce(sum(length(part)), 0)").first().size,
    )
    return (
        (resample, pickle.loads(part)) for resample, part in parts_df.toLocalIterator()
    )


def _assess_in_tasks(
    work: TrainingPlan, design: Design, passthrough_columns: Sequence[str]
) -> DataFrame:
    def score(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return work.assess_task(
            key[0].as_py(), pa.Table.from_batches(list(batches)), passthrough_columns
        )

    df = _add_unit_column(work, design, passthrough_columns)
    output_columns = work.output_columns
    schema = project(
        df,
        [RESAMPLE, *passthrough_columns],
        **{CANDIDATE: "0"},
        **dict.fromkeys(output_columns, "0D"),
    ).schema.toNullable()
    partial_scores_df = _group_by_task(work, df).applyInArrow(score, schema)
    return aggregate(
        partial_scores_df,
        [RESAMPLE, CANDIDATE, *passthrough_columns],
        **{SCORES_COLUMN: array(f"sum({column})" for column in output_columns)},
    )
