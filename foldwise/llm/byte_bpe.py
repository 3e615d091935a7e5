"""Lossless byte-level BPE tokenization of text columns using a rank file, with streaming decoding.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. Rows are processed independently, so
there is no shuffle; only the compiled merge table is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from foldwise.functions.sql import as_column, quote
from foldwise.llm.batches import to_binary_array, map_slices, get_text_buffers
from foldwise.llm.bpe_transducer import MergeTable, BpeTransducer
from foldwise.llm.columns import text_or_empty
from foldwise.llm.text_pieces import SPLIT_PATTERN, pretokenize
from foldwise.llm.utf8_stream import Utf8Stream

ID_TYPE = np.dtype("<u4")
IDS_PER_STEP = 2**17
SLICE_BYTES = 4 << 20

_worker_codecs: dict[tuple[bytes, str], ByteCodec] = {}


def encode(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return its id, ``n_tokens`` and ``token_ids``.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Null or empty text yields no
    tokens, and malformed UTF-8 is replaced with U+FFFD. Long texts are not truncated, so memory use is proportional to
    text length. Null and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    return _encode_documents(
        docs, rank_file, pattern, id_column, text_column, and_decoded=False
    )


def round_trip(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize like ``encode``, and decode the token ids into a ``decoded`` column in the same pass."""
    return _encode_documents(
        docs, rank_file, pattern, id_column, text_column, and_decoded=True
    )


def decode(
    encoded: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids and return its id and the ``decoded`` text.

    A character may span several tokens. Invalid UTF-8 is replaced with U+FFFD, out-of-vocabulary ids are skipped, and
    null token ids decode to an empty string.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, rank_file, SPLIT_PATTERN)
    rows = encoded.select(
        as_column(id_column).alias("id"),
        coalesce(as_column(ids_column), lit(b"")).alias("text"),
    )

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {id_column: batch["id"], "decoded": get_codec().decode(batch["text"])}
        )

    return map_slices(
        rows,
        decode_batch,
        f"{quote(id_column)} {dict(rows.dtypes)['id']}, decoded string",
        SLICE_BYTES,
    )


class ByteCodec:
    """Vectorized byte-level BPE encoder and decoder for Arrow arrays."""

    def __init__(self, merges: MergeTable, pattern: str = SPLIT_PATTERN):
        self._transducer = BpeTransducer(merges)
        self._pattern = pattern
        self._labels = pa.array(
            [merges.labels.get(token, b"") for token in range(max(merges.labels) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Pre-tokens are deduplicated, so each is encoded only once."""
        pretokens, text_offsets = pretokenize(texts, self._pattern)
        pretokens = pretokens.dictionary_encode()
        ids, offsets = self._transducer.encode(*get_text_buffers(pretokens.dictionary))
        encoded_dictionary = to_binary_array(
            ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize
        )
        packed_ids, pretoken_offsets = get_text_buffers(
            encoded_dictionary.take(pretokens.indices)
        )
        return to_binary_array(packed_ids, pretoken_offsets[text_offsets]).cast(
            pa.binary()
        )

    def decode(
        self, packed_ids: pa.Array, ids_per_step: int = IDS_PER_STEP
    ) -> pa.Array:
        """Decode each row of packed token ids, using one streaming UTF-8 decoder and chunks of ``ids_per_step`` ids."""
        data, offsets = get_text_buffers(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Token ids must be whole 32-bit integers.")
        ids = data.view(ID_TYPE)
        row_ends = offsets[1:] // ID_TYPE.itemsize
        stream = Utf8Stream()
        chunks = [np.zeros(0, np.uint8)]
        text_offsets = np.zeros(len(offsets), np.int64)
        n_bytes = 0
        for start in range(0, len(ids), ids_per_step):
            chunk_ids = np.minimum(
                ids[start : start + ids_per_step], len(self._labels) - 1
            )
            token_bytes, token_offsets = get_text_buffers(self._labels.take(chunk_ids))
            completed_rows = slice(
                *np.searchsorted(
                    row_ends, [start, start + len(chunk_ids)], side="right"
                )
            )
            chunk, text_ends = stream.feed(
                token_bytes, token_offsets[row_ends[completed_rows] - start]
            )
            text_offsets[1:][completed_rows] = n_bytes + text_ends
            chunks.append(chunk)
            n_bytes += len(chunk)
        return (
            to_binary_array(np.concatenate(chunks), text_offsets)
            .view(pa.large_string())
            .cast(pa.string())
        )


@lru_cache(maxsize=1)
def _load_merges(rank_file: bytes) -> MergeTable:
    return MergeTable.parse(rank_file)


def _broadcast_codec(
    spark: SparkSession, rank_file: str, pattern: str
) -> Callable[[], ByteCodec]:
    """Broadcast the rank file's merge table and return a getter for the codec, which workers cache across tasks."""
    content = Path(rank_file).read_bytes()
    merges = spark.sparkContext.broadcast(_load_merges(content))
    cache_key = hashlib.sha256(content).digest(), pattern
    return lambda: _get_worker_codec(
        cache_key, lambda: ByteCodec(merges.value, pattern)
    )


def _get_worker_codec(
    cache_key: tuple[bytes, str], build_codec: Callable[[], ByteCodec]
) -> ByteCodec:
    if cache_key not in _worker_codecs:
        _worker_codecs.clear()
        _worker_codecs[cache_key] = build_codec()
    return _worker_codecs[cache_key]


def _encode_documents(
    docs: DataFrame,
    rank_file: str,
    pattern: str,
    id_column: str,
    text_column: str,
    and_decoded: bool,
) -> DataFrame:
    get_codec = _broadcast_codec(docs.sparkSession, rank_file, pattern)
    rows = docs.select(
        as_column(id_column).alias("id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed_ids = get_codec().encode(batch["text"])
        n_tokens = np.diff(get_text_buffers(packed_ids)[1]) // ID_TYPE.itemsize
        columns = {
            id_column: batch["id"],
            "n_tokens": n_tokens,
            "token_ids": packed_ids,
        }
        return pa.record_batch(
            columns
            | ({"decoded": get_codec().decode(packed_ids)} if and_decoded else {})
        )

    schema = (
        f"{quote(id_column)} {dict(rows.dtypes)['id']}, n_tokens long, token_ids binary"
    )
    return map_slices(
        rows,
        encode_batch,
        schema + (", decoded string" if and_decoded else ""),
        SLICE_BYTES,
    )
