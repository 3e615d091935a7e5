"""Document fingerprints: bottom-k sketches of word shingle hashes, as column expressions.

A sketch is the sorted array of the k smallest distinct hashes of a text's shingles. It is a uniform sample of the
shingle set, consistent across texts, so sketches can be merged and compared without rereading the texts. Estimates are
exact for sets with fewer than k elements; for larger sets the standard error is about 1 / sqrt(k) or less.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldwise.functions.sql import as_column
from foldwise.llm.columns import WORD_PATTERN, evaluate_once, hex64, text_or_empty
from foldwise.operators.ordering import top_per_group

SHINGLES_PER_PART = 4096
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of up to ``k`` hashes of ``shingle_words``-word shingles. Null sketches are treated as empty."""

    k: int = 64
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs k of at least 2 and shingles of at least one word."
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text. Long texts are sketched in chunks, which are then merged.

        Words are split on ASCII whitespace and are not normalised. A text with fewer than ``shingle_words`` words forms
        a single shingle, and null, empty or blank text yields an empty sketch.
        """

        def sketch_words(words: Column) -> Column:
            last_start = greatest(size(words) - self.shingle_words + 1, lit(1))

            def hash_shingle(start: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.shingle_words)), 1
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start, least(chunk_start + SHINGLES_PER_PART - 1, last_start)
                )
                return self.merge(acc, transform(starts, hash_shingle))

            chunk_starts = sequence(lit(1), last_start, lit(SHINGLES_PER_PART))
            return when(
                size(words) > 0, aggregate(chunk_starts, _empty_sketch(), merge_chunk)
            ).otherwise(_empty_sketch())

        return evaluate_once(
            regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(
            sort_array(array_union(_hashes(left), _hashes(right))), 1, self.k
        )

    def merge_groups(
        self, df: DataFrame, by: Sequence[str], sketch_column: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group, such as a source or a chunked document. Null keys form their own group.

        Each task emits only its k smallest hashes per group, so skewed groups are safe.
        """
        group_key = struct(*map(as_column, by)).alias("key")
        hashes = df.select(
            group_key, explode_outer(as_column(sketch_column)).alias("hash")
        ).distinct()
        bottom_k = top_per_group(hashes, "hash NULLS LAST", self.k, ["key"])
        merged = bottom_k.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return merged.select("key.*", col("merged").alias(sketch_column))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches; 1 if both are empty."""
        intersection = array_intersect(_hashes(left), _hashes(right))
        return evaluate_once(
            self.merge(left, right),
            lambda union: coalesce(_share(union, intersection), lit(1.0)),
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query``'s shingles that occur in ``reference``; 1 if ``query`` is empty.

        Returns null when the reference set is so much larger that its k-th hash is below the query's smallest hash.
        """
        query, reference = _hashes(query), _hashes(reference)
        threshold = coalesce(get(reference, self.k - 1), lit(_MAX_HASH))
        comparable = evaluate_once(
            threshold, lambda limit: F.filter(query, lambda value: value <= limit)
        )
        return when(size(query) == 0, 1.0).otherwise(
            evaluate_once(comparable, lambda sample: _share(sample, reference))
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range spanned by the k smallest."""

        def estimate(hashes: Column) -> Column:
            range_fraction = get(hashes, self.k - 1) / float(_MAX_HASH)
            return coalesce((self.k - 1) / range_fraction, size(hashes).cast("double"))

        return evaluate_once(_hashes(sketch), estimate)


def with_fingerprints(
    docs: DataFrame,
    sketcher: BottomKSketcher = BottomKSketcher(),
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``sketch`` and ``distinct_shingles`` columns.

    Rows are processed independently, so there is no shuffle, and duplicate rows and equal texts get the same values.
    Empty input gives empty output.
    """
    sketched = docs.withColumn("sketch", sketcher.sketch(text_column))
    return sketched.withColumn(
        "distinct_shingles", sketcher.distinct_shingles("sketch")
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return array_join(transform(_hashes(sketch), hex64), "")


def _empty_sketch() -> Column:
    return array().cast("array<bigint>")


def _hashes(sketch: Column | str) -> Column:
    return coalesce(as_column(sketch), _empty_sketch())


def _share(sample: Column, reference: Column) -> Column:
    return try_divide(size(array_intersect(sample, reference)), size(sample))
