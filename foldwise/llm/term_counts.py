"""Count the terms of a corpus by language and source.

A term is a run of ASCII letters and non-ASCII characters, with only A to Z lowercased. Terms can be identified from
the raw bytes, so workers tokenize and count them with vectorized operations and emit one row per distinct term and
group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.llm.batches import (
    to_binary_array,
    get_text_buffers,
    iter_text_slices,
    split_words,
)
from foldwise.runtime import ship_package

SLICE_BYTES = 4 << 20
MAX_HELD_COUNTS = 2**20

_GROUP_KEYS = ["lang", "term", "source"]
_SCHEMA = "lang string, term string, source string, n long, n_documents long"
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
        for byte in range(256)
    ],
    "u1",
)


def count_frequent_terms(rows: DataFrame, min_documents: int) -> DataFrame:
    """Return (lang, term, source, n, n_in_lang) for terms found in at least ``min_documents`` rows of their language.

    ``rows`` must have non-null ``lang``, ``source`` and ``text``. Counts are pre-aggregated within each task before
    the single shuffle by term, so neither a large source nor a common word causes skew.
    """
    ship_package(rows.sparkSession)
    partial_counts_df = rows.mapInArrow(_count_partition, _SCHEMA).repartition(
        "lang", "term"
    )
    counts_df = partial_counts_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents")
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "n_in_lang": F.sum("n").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
    }
    return (
        counts_df.withColumns(totals)
        .where(col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for batch in batches:
        for bounds in iter_text_slices(batch["text"], SLICE_BYTES):
            buffered_counts.append(_count_slice(batch[bounds]))
            if sum(map(len, buffered_counts)) > MAX_HELD_COUNTS:
                yield from _merged(buffered_counts)
                buffered_counts = []
            pa.default_memory_pool().release_unused()
    if buffered_counts:
        yield from _merged(buffered_counts)


def _merged(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(_GROUP_KEYS, use_threads=False)
    totals = grouped.aggregate([("n", "sum"), ("n_documents", "sum")])
    return (
        totals.select([*_GROUP_KEYS, "n_sum", "n_documents_sum"])
        .rename_columns(counts[0].schema.names)
        .to_batches(2**16)
    )


def _count_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
    rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang_ids, source_ids = (
        rows[name].dictionary_encode().indices.to_numpy() for name in ("lang", "source")
    )
    group_ids = np.cumsum(_change_mask(lang_ids) | _change_mask(source_ids))

    data, offsets = get_text_buffers(rows["text"])
    words, words_per_row = split_words(
        to_binary_array(_CASE_FOLD_TABLE.take(data), offsets).view(pa.large_string())
    )
    terms = words.dictionary_encode()
    occurrences = terms.indices.to_numpy() * np.int64(len(rows)) + np.arange(
        len(rows)
    ).repeat(words_per_row)
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    term_ids, row_indices = np.divmod(postings, len(rows))
    run_starts = np.flatnonzero(
        _change_mask(term_ids) | _change_mask(group_ids[row_indices])
    )
    columns = {
        "lang": rows["lang"].take(row_indices[run_starts]),
        "term": terms.dictionary.take(term_ids[run_starts]).cast(pa.string()),
        "source": rows["source"].take(row_indices[run_starts]),
        "n": np.add.reduceat(term_freqs, run_starts),
        "n_documents": np.diff(run_starts, append=len(postings)),
    }
    return pa.record_batch(columns)


def _change_mask(numbers: np.ndarray) -> np.ndarray:
    return np.diff(numbers, prepend=-1) != 0
