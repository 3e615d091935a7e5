"""Encode text columns to token ids and decode them back using a BPE automaton.

Ids are stored as a binary column of little-endian unsigned 32-bit integers, the format that training jobs read.
Encoding and decoding process each row independently, so neither requires a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from foldwise.functions.arrow import to_list_array
from foldwise.functions.sql import as_column, quote
from foldwise.llm.batches import (
    to_binary_array,
    map_slices,
    counts_to_offsets,
    get_text_buffers,
)
from foldwise.llm.bpe_automaton import Vocabulary, uses_end_of_word_suffix
from foldwise.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
MAX_MEMO_BYTES = 64 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens`` and ``token_ids``, matching the output of the ``tokenizers`` library.

    Texts are encoded in full without adding special tokens, and a null text produces no tokens. Null and duplicate
    document ids are preserved, other columns are dropped, and empty input produces empty output.
    """
    return _encode(docs, tokenizer_file, id_column, text_column, and_decode=False)


def encode_and_decode(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``encode``, but also decode the token ids into a ``decoded`` column in the same pass."""
    return _encode(docs, tokenizer_file, id_column, text_column, and_decode=True)


def decode(
    encoded_df: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and its ``decoded`` text, joining tokens as configured in the tokenizer file.

    Special tokens are included, out-of-vocabulary ids are skipped, and null token ids decode to an empty string.
    """
    get_codec = broadcast_codec(encoded_df.sparkSession, tokenizer_file)
    df = encoded_df.select(
        as_column(id_column).alias("id"),
        coalesce(as_column(ids_column), lit(b"")).alias("text"),
    )

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = get_text_buffers(batch["text"])
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"{ids_column} does not hold whole 32-bit ids.")
        decoded = get_codec().decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)
        return pa.record_batch({id_column: batch["id"], "decoded": decoded})

    return map_slices(
        df,
        decode_batch,
        f"{quote(id_column)} {dict(df.dtypes)['id']}, decoded string",
        SLICE_BYTES,
    )


def broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Validate and broadcast a tokenizer file, and return a function that loads its codec on a worker."""
    definition = Path(tokenizer_file).read_text("utf-8")
    uses_end_of_word_suffix(json.loads(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: _load_codec(broadcast_definition.value)


class Codec:
    """Encodes and decodes Arrow arrays, caching results so each distinct text chunk is tokenized once."""

    def __init__(self, definition: str):
        self._vocabulary = Vocabulary(definition)
        self._labels = pa.array([*self._vocabulary.labels, None], pa.binary())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the ``len(texts) + 1`` boundary offsets."""
        data, offsets = get_text_buffers(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids_per_chunk = self._ids_of(chunks.dictionary).take(chunks.indices)
        id_offsets = ids_per_chunk.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return ids_per_chunk.values.to_numpy().astype(
            ID_TYPE, copy=False
        ), id_offsets.astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids by joining their labels. This inverts ``encode`` unless the tokenizer is lossy."""
        labels = self._labels.take(np.minimum(ids, len(self._labels) - 1))
        counts = np.diff(
            counts_to_offsets(labels.is_valid().to_numpy(zero_copy_only=False))[offsets]
        )
        joined = pc.binary_join(
            to_list_array(labels.drop_null(), counts), self._vocabulary.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding only those missing from the cache."""
        if self._chunks.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            self._forget()
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )

        new_ids, counts = [], []
        for tokens in map(
            self._vocabulary.encode,
            new_chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        ):
            new_ids += tokens
            counts.append(len(tokens))
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                to_list_array(pa.array(new_ids, pa.uint32()), np.array(counts, int)),
            ]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets that never split a word: text boundaries, and ASCII whitespace known to follow non-whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    candidates = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_unicode_space = (data[candidates - 1] >= 0x80) & np.isin(
        data[candidates - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~may_follow_unicode_space]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str,
    text_column: str,
    and_decode: bool,
) -> DataFrame:
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)
    df = docs.select(
        as_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_codec().encode(batch["text"])
        packed_ids = to_binary_array(ids, offsets * ID_TYPE.itemsize).cast(pa.binary())
        columns = {
            id_column: batch["id"],
            "n_tokens": np.diff(offsets),
            "token_ids": packed_ids,
        }
        return pa.record_batch(
            columns
            | ({"decoded": get_codec().decode(ids, offsets)} if and_decode else {})
        )

    schema = (
        f"{quote(id_column)} {dict(df.dtypes)['id']}, n_tokens long, token_ids binary"
    )
    return map_slices(
        df,
        encode_batch,
        schema + (", decoded string" if and_decode else ""),
        SLICE_BYTES,
    )
