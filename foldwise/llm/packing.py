"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Executors tokenize and split the documents and compute a histogram of piece lengths. A packing plan built from that
histogram reserves slots for each length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from foldwise.functions.sql import as_column, to_sql_literal
from foldwise.llm.batches import (
    to_binary_array,
    enumerate_groups,
    map_slices,
    counts_to_offsets,
)
from foldwise.llm.bpe import ID_TYPE, SLICE_BYTES, broadcast_codec
from foldwise.llm.columns import text_or_empty
from foldwise.llm.hot_keys import SaltingPlan
from foldwise.llm.packing_plan import plan_sequences
from foldwise.operators.ordering import RangePartitionedTable
from foldwise.runtime import get_shuffle_partitions, materialize_parquet
from foldwise.sources.tables import create_local_table

MAX_CAPACITY = 1 << 16
MAX_SLOTS = 2_000_000
_PIECE_KEY = ("id", "piece", "ids_crc32")
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, first_offset long, per_sequence long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output has the id column, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    ``with_ids`` adds each piece's ``token_ids``, which ``assemble_sequences`` requires.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token. Only documents longer
    than ``capacity`` are split, into full-length pieces and a remainder. Duplicate rows and null ids are packed like
    any other row, other columns are ignored, and empty input gives empty output. The result is independent of row
    order.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be from 1 to {MAX_CAPACITY:,}.")
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        as_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = _cut(batch["id"], *get_codec().encode(batch["text"]), end_id, capacity)
        return pieces if with_ids else pieces.drop_columns("token_ids")

    schema = f"id {dict(texts.dtypes)['id']}, piece int, start long, length long, ids_crc32 long"
    pieces = map_slices(
        texts,
        tokenize_and_split,
        schema + (", token_ids binary" if with_ids else ""),
        SLICE_BYTES,
    )
    return _place(pieces, capacity).withColumnRenamed("id", id_column)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into rows of ``sequence_id``, ``n_tokens`` and ``token_ids``."""
    ordered_ids = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    token_ids = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("token_ids")
    )


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets) + 1
    doc_indices, piece_indices = enumerate_groups(-(-n_tokens // capacity))
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    token_ids = to_binary_array(
        np.insert(ids, offsets[1:], end_id),
        counts_to_offsets(lengths) * ID_TYPE.itemsize,
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": np.fromiter(map(zlib.crc32, token_ids.to_pylist()), np.int64),
            "token_ids": token_ids,
        }
    )


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence."""
    spark = pieces.sparkSession
    materialized = materialize_parquet(
        pieces.withColumn("arrival", monotonically_increasing_id())
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    slots = list(_iter_slots(histogram, capacity))
    if len(slots) > MAX_SLOTS:
        raise ValueError(f"The packing plan has more than {MAX_SLOTS:,} slots.")

    ranked = _in_ranges(materialized, histogram, capacity).sums(rank="1").rows
    rank_in_slot = col("rank_upto").between(col("first_rank"), col("last_rank"))
    assigned = ranked.join(
        broadcast(create_local_table(spark, slots, _SLOT_SCHEMA)), "length"
    ).where(rank_in_slot)
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (rank_upto - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank_upto - first_rank) % per_sequence * length AS offset",
    )


def _in_ranges(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> RangePartitionedTable:
    """Hash the pieces of each length into ranges that are smaller than a shuffle partition.

    Hashing cannot separate duplicates of a piece, so a heavily duplicated piece is salted by ``arrival`` across its own
    adjacent ranges. The duplicates receive the same set of ranks regardless of arrival order.
    """
    rows_per_range = max(
        sum(histogram.values()) // (2 * get_shuffle_partitions(pieces.sparkSession)), 1
    )
    n_ranges = to_sql_literal(
        [
            histogram.get(length, 0) // rows_per_range + 1
            for length in range(capacity + 1)
        ],
        "array<bigint>",
    )
    hashed = pieces.withColumn("digest", xxhash64(*_PIECE_KEY))
    with_salt_counts = SaltingPlan.even(hashed, "digest").with_slices(hashed)
    bucket_expr = f"if(slices > 1, digest, pmod(digest, {n_ranges}[int(length)]))"
    range_expr = (
        f"struct({bucket_expr} AS part, pmod(xxhash64(arrival), slices) AS slice)"
    )
    return RangePartitionedTable.by_range(
        with_salt_counts, ["length"], _PIECE_KEY, range_expr
    )


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each length in each pattern, with its range of piece ranks and its first piece's position."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, copies in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            last_rank = assigned_counts[length] + per_sequence * copies
            yield length, assigned_counts[
                length
            ] + 1, last_rank, first_sequence, offset, per_sequence
            assigned_counts[length] = last_rank
            offset += length * per_sequence
        first_sequence += copies
