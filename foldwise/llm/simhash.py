"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m segments. Distinct
fingerprints are therefore indexed by segment, each fingerprint probes a small Hamming ball around each of its segments,
and candidate pairs are verified on all 64 bits. Clusters are the connected components of the verified pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    md5,
    shiftrightunsigned,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from foldwise.functions.sql import as_column
from foldwise.llm.batches import (
    enumerate_groups,
    counts_to_offsets,
    map_texts,
    get_text_buffers,
    split_words,
)
from foldwise.llm.columns import text_or_empty
from foldwise.llm.components import find_component_roots, build_spanning_edges
from foldwise.llm.hot_keys import SaltingPlan
from foldwise.runtime import get_broadcast_threshold, materialize_parquet

FINGERPRINT_BITS = 64
_BYTES_PER_ROW_KEY = 64


@dataclass(frozen=True)
class SimHash:
    """Parameters for fingerprinting texts and matching near-duplicate fingerprints.

    ``segments`` and ``bucket_size`` affect only performance. Using a few wide segments keeps false candidates rare
    among billions of fingerprints. An index bucket with more than ``bucket_size`` members is salted into slices, all of
    which are searched.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segments: int = 2
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bucket_size, self.max_distance + 1) < 1
            or not 2 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "SimHash needs positive sizes, a distance of at least 0 and 2 to 64 segments."
            )

    def fingerprint(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the fingerprint as a long, with each bit set if it is set in over half of the text's shingle hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words for a full shingle is
        treated as a single shingle. A null, empty or blank text has fingerprint 0.
        """
        return map_texts(spark, self._fingerprints, "long", text)

    def neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Return all near-duplicate pairs of distinct ``fingerprint`` values as ``node`` and ``neighbours`` rows."""
        entries = fingerprints.select(
            "fingerprint", inline(self._probes(radius=0))
        ).drop("flipped")
        salt_counts = entries.groupBy("bucket").agg(
            ceil(F.count("*") / self.bucket_size).alias("slices")
        )
        salting = SaltingPlan(
            "bucket", materialize_parquet(salt_counts.where("slices > 1"))
        )
        index = salting.deal(entries, by="fingerprint").groupBy("bucket", "slice")
        index = materialize_parquet(
            index.agg(collect_list("fingerprint").alias("members"))
        )
        probes = fingerprints.select(
            "fingerprint", inline(self._probes(self.max_distance // self.segments))
        )

        def is_neighbour(member: Column) -> Column:
            query = col("fingerprint")
            return (col("flipped") | (member < query)) & (
                bit_count(member.bitwiseXOR(query)) <= self.max_distance
            )

        # Force a sort-merge join: Spark's size estimate ignores that each fingerprint has many probes, so it could
        # otherwise broadcast them.
        candidates = salting.repeat(probes).join(
            index.hint("merge"), ["bucket", "slice"]
        )
        verified = candidates.select(
            col("fingerprint").alias("node"),
            F.filter("members", is_neighbour).alias("neighbours"),
        )
        return verified.where(size("neighbours") > 0)

    def _probes(self, radius: int) -> Column:
        """Return the index buckets within ``radius`` bits of each segment.

        For each pair of segment values, only the larger one probes the other.
        """

        def build_segment_probes(low: int, high: int) -> Column:
            value = shiftrightunsigned("fingerprint", low).bitwiseAND(
                lit((1 << high - low) - 1)
            )
            bit_flips = (
                bits
                for count in range(radius + 1)
                for bits in combinations(range(high - low), count)
            )
            masks = expr(
                f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_flips)})"
            )

            def build_probe(mask: Column) -> Column:
                bucket = xxhash64(lit(low), value.bitwiseXOR(mask))
                return struct(bucket.alias("bucket"), (mask != 0).alias("flipped"))

            return transform(
                F.filter(masks, lambda mask: value.bitwiseXOR(mask) <= value),
                build_probe,
            )

        boundaries = [
            FINGERPRINT_BITS * segment // self.segments
            for segment in range(self.segments + 1)
        ]
        return concat(
            *(build_segment_probes(low, high) for low, high in pairwise(boundaries))
        )

    def _fingerprints(self, texts: pa.Array) -> np.ndarray:
        hashes, n_shingles = self._shingle_hashes(texts)
        fingerprints = np.zeros(len(texts), np.uint64)
        non_empty = np.flatnonzero(n_shingles)
        hash_offsets = counts_to_offsets(n_shingles)[non_empty]
        for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
            bit_counts = np.add.reduceat((hashes >> bit) & 1, hash_offsets)
            fingerprints[non_empty] |= (2 * bit_counts > n_shingles[non_empty]).astype(
                np.uint64
            ) << bit
        return fingerprints.view(np.int64)

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the shingle hashes of all texts, and the number of shingles per text."""
        words, n_words = split_words(pc.ascii_lower(texts))
        word_buffer, word_starts = get_text_buffers(
            pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        )
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        text_indices, shingle_indices = enumerate_groups(n_shingles)
        first_words = counts_to_offsets(n_words)[text_indices] + shingle_indices
        starts = word_starts[first_words]
        ends = (
            word_starts[
                first_words + np.minimum(n_words, self.shingle_words)[text_indices]
            ]
            - 1
        )
        data, seed = word_buffer.tobytes(), self.seed
        hashes = (
            xxh64_intdigest(data[start:end], seed)
            for start, end in zip(starts.data, ends.data)
        )
        return np.fromiter(hashes, np.uint64, len(first_words)), n_shingles


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate cluster.

    Null and blank texts have fingerprint 0 and are matched like any other. Matching uses only the text, so duplicate
    rows and ids each produce their own output row. ``component_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input gives empty output. A very long text is hashed in a single task, using
    memory proportional to its word count.
    """
    fingerprint = simhash.fingerprint(docs.sparkSession, text_column)
    fingerprints = materialize_parquet(
        docs.select(as_column(id_column).alias("id"), fingerprint.alias("fingerprint"))
    )
    members = _cluster_fingerprints(fingerprints, col("id"), simhash)
    component_ids = materialize_parquet(
        members.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    labels = members.join(component_ids, "root").select("fingerprint", "component_id")
    salting = SaltingPlan.even(fingerprints, "fingerprint")
    labelled = salting.deal(fingerprints, by="id").join(
        salting.repeat(labels), ["fingerprint", "slice"]
    )
    return labelled.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns regardless of their names.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the text.

    If the keys of the rows to drop are few enough to broadcast, the documents are filtered with a broadcast anti join
    and only exact duplicate rows are shuffled. Otherwise all documents go through a shuffle join. Both strategies keep
    the same rows.
    """
    doc_id = as_column(id_column)
    row_key = unhex(
        md5(concat_ws(":", text_or_empty(doc_id), text_or_empty(text_column)))
    ).alias("row_key")
    sort_key = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), row_key)
    fingerprint = simhash.fingerprint(docs.sparkSession, text_column)
    fingerprints = materialize_parquet(
        docs.select(sort_key.alias("preference"), fingerprint.alias("fingerprint"))
    )
    members = _cluster_fingerprints(fingerprints, col("preference"), simhash)
    keys_to_keep = (
        members.groupBy("root")
        .agg(F.min("first")["row_key"].alias("row_key"))
        .drop("root")
    )
    all_keys = fingerprints.select("preference.row_key", lit(1).alias("change"))
    drop_counts = all_keys.unionByName(
        keys_to_keep.withColumn("change", lit(-1))
    ).groupBy("row_key")
    drop_counts = drop_counts.agg(
        F.sum("change").alias("n_going"), (F.min("change") < 0).alias("one_stays")
    )
    keys_to_drop = materialize_parquet(drop_counts.where("n_going > 0"))
    n_drop_keys, n_keys_to_deduplicate = keys_to_drop.agg(
        F.count("*"), count_if("one_stays")
    ).first()

    keyed_docs = docs.select(row_key, struct("*").alias("document"))
    if n_drop_keys * _BYTES_PER_ROW_KEY > get_broadcast_threshold(docs.sparkSession):
        return (
            _deduplicate_by_key(keyed_docs)
            .join(keys_to_keep.hint("merge"), "row_key", "semi")
            .select("document.*")
        )
    deduplicated = keyed_docs.join(broadcast(keys_to_drop), "row_key", "anti")
    if n_keys_to_deduplicate:
        deduplicated = deduplicated.union(
            _deduplicate_by_key(
                keyed_docs.join(
                    broadcast(keys_to_drop.where("one_stays")), "row_key", "semi"
                )
            )
        )
    return deduplicated.select("document.*")


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``.

    Spark also applies the window limit before the shuffle, so each partition emits a heavily duplicated row only once.
    """
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("repeat", row_number).where("repeat = 1").drop("repeat")


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, simhash: SimHash
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``sort_key`` as ``first`` and its component's ``root``."""
    distinct = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        build_spanning_edges(simhash.neighbours(distinct.select("fingerprint")))
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize_parquet(
        members.withColumn("root", coalesce("root", "fingerprint"))
    )
