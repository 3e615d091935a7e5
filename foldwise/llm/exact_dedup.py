"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent, and each
row is compared in full with the previous row. Hashes are used only for partitioning, never to decide equality. A
heavily duplicated text is salted across several ranges, and their first rows are then compared on full content too.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    first,
    lag,
    length,
    lit,
    lower,
    regexp_replace,
    row_number,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from foldwise.functions.sql import as_column
from foldwise.llm.columns import sha256, text_or_empty
from foldwise.llm.hot_keys import SaltingPlan
from foldwise.runtime import materialize_parquet

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

# Range boundaries hold this many prefix bytes plus a hash of the full text, so the sample stays small for long texts.
SPLITTER_BYTES = 16
_ROW_OVERHEAD_BYTES = 64
_RANGE_KEY = ("leading", "digest", "slice")
_RUN_KEY = (*_RANGE_KEY, "run")


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to a single space, and trim."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = unchanged,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null text is treated as empty. Exactly one row per duplicate group is kept, even when rows or ids are duplicated; a
    row with a null id is kept only if all ids in its group are null. Other columns are ignored, and empty input gives
    empty output. Long texts are shuffled and compared in full, so a task holds a few copies of each in memory.
    """
    rows = docs.select(
        as_column(id_column).alias("id"), as_column(text_column).alias("text")
    )
    marked = _mark_duplicates(
        rows, normalise(text_or_empty("text")), keep, sha256("content")
    )
    return marked.select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        col("payload").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = unchanged,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, preserving all input columns regardless of their names."""
    rows = docs.select(as_column(id_column).alias("id"), struct("*").alias("document"))
    marked = _mark_duplicates(
        rows,
        normalise(text_or_empty(col("document")[text_column])),
        keep,
        col("document"),
        True,
    )
    return marked.where("kept").select("payload.*")


def _mark_duplicates(
    rows: DataFrame,
    text: Column,
    keep: KeepPolicy,
    payload: Column,
    kept_only: bool = False,
) -> DataFrame:
    """Sort ``rows`` by ``text`` and flag duplicates, carrying along ``payload``, which may reference ``content``."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}.")
    keep_order = asc_nulls_last("id") if keep == "smallest" else desc_nulls_last("id")
    runs = _dedup_within_slices(
        _range_partition(rows, text.cast("binary")), keep_order, payload
    )
    return _merge_salted_runs(
        materialize_parquet(runs.where("kept") if kept_only else runs), keep_order
    )


def _range_partition(rows: DataFrame, content: Column) -> DataFrame:
    keyed = rows.withColumns(
        {"leading": substring(content, 1, SPLITTER_BYTES), "digest": xxhash64(content)}
    )
    salting_plan = SaltingPlan.even(
        keyed, "digest", length(content) + _ROW_OVERHEAD_BYTES
    )
    return (
        salting_plan.deal(keyed, by="id")
        .repartitionByRange(*_RANGE_KEY)
        .withColumn("content", content)
    )


def _dedup_within_slices(
    partitioned: DataFrame, keep_order: Column, payload: Column
) -> DataFrame:
    """Flag duplicates within each salt bucket. Only the first rows of salted groups retain their content."""
    content_window = Window.partitionBy(*_RANGE_KEY).orderBy("content", keep_order)
    running_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = partitioned.withColumn(
        "kept", ~col("content").eqNullSafe(lag("content").over(content_window))
    )
    runs = flagged.select(
        *_RANGE_KEY,
        "id",
        "kept",
        count_if("kept").over(running_window).alias("run"),
        payload.alias("payload"),
        when(col("kept") & (col("slices") > 1), col("content")).alias("sliced_content"),
    )
    return runs.withColumns(
        _build_dedup_columns(Window.partitionBy(*_RUN_KEY).orderBy(keep_order), lit(1))
    )


def _merge_salted_runs(runs: DataFrame, keep_order: Column) -> DataFrame:
    """Merge the results of each salted text across its buckets. There are at most four per shuffle partition."""
    content_window = Window.partitionBy("sliced_content").orderBy(keep_order, "slice")
    first_rows = runs.where(col("sliced_content").isNotNull())
    merged_columns = _build_dedup_columns(content_window, col("group_size")) | {
        "kept": row_number().over(content_window) == 1
    }
    merged = first_rows.withColumns(merged_columns).select(
        *_RUN_KEY, struct(*merged_columns).alias("overall")
    )
    return runs.join(broadcast(merged), list(_RUN_KEY), "left").select(
        "id",
        "payload",
        coalesce("overall.keep_id", "keep_id").alias("keep_id"),
        coalesce("overall.group_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("overall.kept", lit(True))).alias("kept"),
    )


def _build_dedup_columns(
    ordered_window: WindowSpec, row_count: Column
) -> dict[str, Column]:
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "keep_id": first("id").over(group_window),
        "group_size": F.sum(row_count).over(group_window),
    }
