"""Substring deduplication: remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo p is a set of residues such that any two positions can be shifted into it by a common offset
less than p. Two identical windows of w words therefore contain an identical anchor of w - p + 1 words that starts at a
cover position in both documents. Only these anchors are compared across the whole corpus. Matching anchors are then
extended left and right into the full windows around them, and those windows determine what is removed.

Neither comparison generates document pairs. Occurrences are hash-partitioned into buckets, and each input slice sends
a given hash to its bucket only once, so a passage shared by a third of all documents causes no more skew than it would
in a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, nvl2, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from foldwise.functions.arrow import contiguous, to_list_array
from foldwise.functions.sql import as_column
from foldwise.llm.batches import (
    enumerate_groups,
    map_slices,
    counts_to_offsets,
    split_words,
)
from foldwise.llm.columns import text_or_empty
from foldwise.llm.hot_keys import SaltingPlan
from foldwise.runtime import get_shuffle_partitions, materialize_parquet

TEXT_BYTES_PER_BUCKET = 20 << 20
MAX_PERIOD = 31
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ID_CELLS = 1 << 18
_LIST_COLUMNS = ("keys", "ids", "variants")


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every value modulo ``period``."""
    candidates = (
        (0, *others)
        for size in range(period)
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    period: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns one row per document with its integer id, ``n_words``, ``n_removed`` and ``text`` (the remaining words
    joined by spaces).

    Words are delimited by ASCII whitespace. A word is removed if it lies in a window of ``window_words`` words that
    also appears in the original text of a document with a smaller id. ``period`` affects only performance: a longer
    period gives fewer, shorter anchors. Windows are compared by hash, with about one false match per 10^13 windows
    regardless of corpus size.

    Null and blank texts have no words. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored, and empty input produces empty output. Each text is
    hashed in full within one task, so memory use is proportional to its word count.
    """
    if not 1 <= period <= min(window_words, MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window length, and at most {MAX_PERIOD}."
        )
    texts_df = docs.select(
        as_column(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * (
        text_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET) + 1
    )
    # An anchor hash collision only costs an unnecessary extension, so anchors use 32-bit rather than 64-bit keys.
    anchor_matcher = _NgramMatcher(
        window_words - period + 1, "int", n_buckets, tell_earliest=True
    )
    window_matcher = _NgramMatcher(
        window_words, "bigint", n_buckets, tell_earliest=False
    )
    cover = _AnchorCover(period, difference_cover(period), anchor_matcher)

    texts_df = _add_variant_hash(texts_df)
    join_keys = partial(
        _with_keys,
        texts_df,
        SaltingPlan.even(
            _add_address_hash(texts_df), "address", octet_length("text") + 1
        ),
    )
    anchor_matches_df = anchor_matcher.matches(
        texts_df.where("id IS NOT NULL"), cover.anchor_starts
    )
    # Blank out unmatched texts instead of filtering them, so that both joins reuse the same shuffle of the texts.
    candidates_df = join_keys(anchor_matches_df).withColumn(
        "text", nvl2("keys", "text", lit(""))
    )
    window_matches_df = window_matcher.matches(
        candidates_df.fillna({"id": 0}), cover.extended_starts
    )
    schema = "id long, n_words long, n_removed long, text string"
    deduplicated_df = map_slices(
        join_keys(window_matches_df),
        partial(_remove_matched_windows, window_matcher),
        schema,
    )
    return deduplicated_df.withColumnRenamed("id", id_column)


class _HashedWords:
    """The flattened words of a slice of documents, with two independent hashes per word."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.text, self.counts = split_words(batch["text"])
        self.document, self.place = enumerate_groups(self.counts)
        encoded = self.text.dictionary_encode()
        digests = b"".join(
            map(
                xxh3_128_digest,
                encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        self.key_hashes, self.bucket_hashes = (
            half[encoded.indices.to_numpy()] for half in digest_halves
        )

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of ``length`` words fits within the document."""
        return self.place + length <= self.counts[self.document]


class _Occurrences(NamedTuple):
    buckets: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    variants: np.ndarray

    def select(self, mask: np.ndarray) -> _Occurrences:
        return _Occurrences(*(values[mask] for values in self))


@dataclass(frozen=True)
class _NgramMatcher:
    """Finds n-grams of ``length`` words that occur in multiple documents.

    Matched keys are reported per document. The earliest document containing an n-gram is included only if
    ``tell_earliest`` is set. An n-gram's bucket and key come from independent hashes, so keys only need to be unique
    within a bucket, whose size does not grow with the corpus.
    """

    length: int
    key_type: str
    n_buckets: int
    tell_earliest: bool

    def matches(
        self, rows: DataFrame, select_starts: Callable[[_HashedWords], np.ndarray]
    ) -> DataFrame:
        """Compare the n-grams at the positions from ``select_starts`` and return each document's matched ``keys``."""
        block_schema = f"bucket int, settled boolean, keys array<{self.key_type}>, ids array<bigint>, variants array<int>"
        by_ngram_df = map_slices(rows, partial(self._deal, select_starts), block_schema)
        by_document_df = _map_buckets(by_ngram_df, self._judge_bucket, block_schema)
        return _map_buckets(
            by_document_df,
            _group_keys_by_document,
            f"id long, variant int, keys array<{self.key_type}>",
        )

    def matched(self, words: _HashedWords, starts: np.ndarray) -> np.ndarray:
        """Filter ``starts`` to the positions whose n-gram is among its document's matched ``keys``."""
        matched_keys = words.batch["keys"]
        starts = starts[
            matched_keys.is_valid().to_numpy(zero_copy_only=False)[
                words.document[starts]
            ]
        ]
        key_doc_indices = np.repeat(
            np.arange(len(matched_keys)),
            pc.list_value_length(matched_keys).fill_null(0).to_numpy(),
        )

        def to_composite_keys(keys: np.ndarray, doc_indices: np.ndarray) -> pa.Array:
            return pa.array(
                keys.astype(np.uint64)
                + doc_indices.astype(np.uint64) * _HASH_MULTIPLIER
            )

        probe_keys = to_composite_keys(
            self._keys(words, starts), words.document[starts]
        )
        return starts[
            pc.is_in(
                probe_keys,
                to_composite_keys(matched_keys.flatten().to_numpy(), key_doc_indices),
            ).to_numpy(zero_copy_only=False)
        ]

    def _hashes(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.length):
            hashes = (hashes + word_hashes[offset:][starts]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes

    def _keys(self, words: _HashedWords, starts: np.ndarray) -> np.ndarray:
        return self._hashes(words.key_hashes, starts).astype(
            np.int32 if self.key_type == "int" else np.int64
        )

    def _judge(self, occurrences: _Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the occurrences with the earliest id, and the occurrences to report as matches.

        Each mask selects at most one occurrence per n-gram and document.
        """
        order = np.lexsort(occurrences[::-1])
        is_new_ngram = _differs_from_previous(
            occurrences.buckets[order]
        ) | _differs_from_previous(occurrences.keys[order])
        is_new_id = is_new_ngram | _differs_from_previous(occurrences.ids[order])
        is_new_document = is_new_id | _differs_from_previous(
            occurrences.variants[order]
        )
        is_earliest = is_new_ngram[is_new_id]
        is_match = (
            ~(is_earliest & np.roll(is_earliest, -1))
            if self.tell_earliest
            else ~is_earliest
        )
        id_run = np.cumsum(is_new_id, dtype=np.int32) - 1
        masks = np.empty((2, len(order)), bool)
        masks[:, order] = (
            is_earliest[id_run] & is_new_document,
            is_match[id_run] & is_new_document,
        )
        return masks[0], masks[1]

    def _deal(
        self, select_starts: Callable[[_HashedWords], np.ndarray], batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Pack a slice's occurrences by bucket. Matches within the slice are resolved before the shuffle."""
        words = _HashedWords(batch)
        starts = select_starts(words)
        buckets = (self._hashes(words.bucket_hashes, starts) % self.n_buckets).astype(
            np.int32
        )
        doc_columns = (
            batch[name].to_numpy()[words.document[starts]] for name in ("id", "variant")
        )
        occurrences = _Occurrences(buckets, self._keys(words, starts), *doc_columns)
        earliest, matches = map(occurrences.select, self._judge(occurrences))
        return pa.concat_batches(
            [_pack_occurrences(earliest, settled=False), self._settle(matches)]
        )

    def _judge_bucket(self, blocks: pa.Table) -> pa.Table:
        resolved, pending = (
            _unpack_occurrences(blocks.filter(pc.equal(blocks["settled"], flag)))
            for flag in (True, False)
        )
        matches = pending.select(self._judge(pending)[1])
        return pa.Table.from_batches([self._settle(resolved), self._settle(matches)])

    def _settle(self, matches: _Occurrences) -> pa.RecordBatch:
        """Re-bucket matches by document and pack them as resolved."""
        doc_buckets = (
            (
                (matches.ids ^ matches.variants).astype(np.uint64) * _HASH_MULTIPLIER
                >> 32
            )
            % self.n_buckets
        ).astype(np.int32)
        return _pack_occurrences(matches._replace(buckets=doc_buckets), settled=True)


@dataclass(frozen=True)
class _AnchorCover:
    period: int
    residues: tuple[int, ...]
    anchors: _NgramMatcher

    def anchor_starts(self, words: _HashedWords) -> np.ndarray:
        is_covered = np.isin(np.arange(self.period), self.residues)
        return np.flatnonzero(
            is_covered[words.place % self.period] & words.has_room(self.anchors.length)
        )

    def extended_starts(self, words: _HashedWords) -> np.ndarray:
        """Return the start positions of all full windows that contain a matched anchor."""
        matched_starts = self.anchors.matched(words, self.anchor_starts(words))
        is_candidate = _coverage_mask(
            np.maximum(matched_starts - self.period + 1, 0),
            matched_starts + 1,
            len(words.place),
        )
        return np.flatnonzero(
            is_candidate & words.has_room(self.anchors.length + self.period - 1)
        )


def _map_buckets(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket's blocks.

    Buckets are assigned to partitions round-robin, because hash partitioning so few keys would cause skew.
    """
    partitioned_df = blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )


def _group_keys_by_document(blocks: pa.Table) -> pa.Table:
    matches = _unpack_occurrences(blocks)
    return pa.table(
        _group_by([matches.ids, matches.variants], matches.keys),
        names=["id", "variant", "keys"],
    )


def _add_variant_hash(rows: DataFrame) -> DataFrame:
    """Add ``variant``, a hash that distinguishes texts with the same id so that each gets only its own matches.

    Ids are hashed into a fixed number of cells. Unless its cell contains a duplicate id, a row's variant is 0, which
    adds almost nothing to the shuffle size. Texts whose hashes collide simply share a list of matches.
    """
    cell = pmod(xxhash64("id"), lit(_ID_CELLS)).alias("cell")
    duplicate_cells_df = materialize_parquet(
        rows.groupBy("id").count().where("count > 1").groupBy(cell).count()
    )
    variant = nvl2("count", F.hash("text"), lit(0)).alias("variant")
    return (
        rows.select("*", cell)
        .join(broadcast(duplicate_cells_df), "cell", "left")
        .select("id", variant, "text")
    )


def _add_address_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("address", xxhash64("id", "variant"))


def _with_keys(rows: DataFrame, slicing: SaltingPlan, matches: DataFrame) -> DataFrame:
    """Left join each row to its matched ``keys``. Heavily duplicated rows are salted to avoid join skew."""
    salted_df = slicing.deal(_add_address_hash(rows), by="id")
    replicated_df = slicing.repeat(_add_address_hash(matches))
    return salted_df.join(replicated_df, ["id", "variant", "slice"], "left").select(
        "id", "variant", "text", "keys"
    )


def _remove_matched_windows(
    windows: _NgramMatcher, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = _HashedWords(batch)
    duplicate_starts = windows.matched(
        words, np.flatnonzero(words.has_room(windows.length))
    )
    keep_mask = ~_coverage_mask(
        duplicate_starts, duplicate_starts + windows.length, len(words.place)
    )
    n_kept = np.diff(counts_to_offsets(keep_mask)[counts_to_offsets(words.counts)])
    text = pc.binary_join(
        to_list_array(words.text.filter(keep_mask).cast(pa.string()), n_kept), " "
    )
    n_removed = words.counts - n_kept
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "text": text,
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one [start, end) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _group_by(
    by: list[np.ndarray], *columns: np.ndarray
) -> list[np.ndarray | pa.ListArray]:
    """Return the distinct keys of ``by``, followed by each column's values collected per key in input order."""
    order = np.lexsort(by[::-1])
    group_starts = np.flatnonzero(
        np.any([_differs_from_previous(values[order]) for values in by], axis=0)
    )
    counts = np.diff(group_starts, append=len(order))
    list_columns = [
        to_list_array(pa.array(values[order]), counts) for values in columns
    ]
    return [values[order[group_starts]] for values in by] + list_columns


def _pack_occurrences(occurrences: _Occurrences, settled: bool) -> pa.RecordBatch:
    buckets, *list_columns = _group_by(
        [occurrences.buckets], occurrences.keys, occurrences.ids, occurrences.variants
    )
    return pa.record_batch(
        [buckets, np.full(len(buckets), settled), *list_columns],
        names=["bucket", "settled", *_LIST_COLUMNS],
    )


def _unpack_occurrences(blocks: pa.Table) -> _Occurrences:
    """Flatten the blocks of a single bucket into occurrences."""
    keys, ids, variants = (
        contiguous(blocks[name]).flatten().to_numpy() for name in _LIST_COLUMNS
    )
    return _Occurrences(np.zeros(len(keys), np.int8), keys, ids, variants)
