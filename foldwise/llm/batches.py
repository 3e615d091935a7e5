"""Arrow helpers for text columns in Python workers: size-bounded slicing, buffer access and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from foldwise.llm.columns import text_or_empty
from foldwise.runtime import ship_package

SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each at most ``max_bytes`` excluding its last text."""
    _, offsets = get_text_buffers(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // max_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to a DataFrame in slices to bound worker memory. Requires a non-null ``text`` column."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in iter_text_slices(batch["text"], max_bytes):
                yield func(batch[bounds])
                pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    text_column: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` in slices. Nulls are treated as empty strings."""

    def process_batch(texts):
        return pa.array(
            np.concatenate(
                [func(texts[bounds]) for bounds in iter_text_slices(texts, max_bytes)]
            )
        )

    ship_package(spark)
    return arrow_udf(process_batch, return_type)(text_or_empty(text_column))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the ``len(texts) + 1`` boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    if not len(binary_array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` split at ``offsets``. This is the inverse of ``get_text_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )
