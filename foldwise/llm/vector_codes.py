"""Compress embeddings to a few bytes each with product quantisation (Jégou, Douze and Schmid 2011).

Components are floored to fixed-point integers, so sums are exact and results do not depend on partitioning or row
order. Each dimension then has low cardinality. For each batch, every dimension is dictionary-encoded and gets a lookup
table of squared differences between its values and the centroids, so a distance is a sum of table rows and needs no
per-vector multiplication. Vectors are never shuffled: a training iteration transfers only the per-cluster sums.
"""

from __future__ import annotations

import hashlib
import math
import statistics
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, forall, struct

from foldwise.functions.arrow import call_arrow_udf, from_matrix, to_matrix
from foldwise.functions.sql import as_column, quote
from foldwise.llm.batches import to_binary_array, get_text_buffers
from foldwise.operators.summing import sum_batches

MAX_ENTRIES = 256
# Rows that are dictionary-encoded together. This caps the lookup table size, which bounds worker memory.
_DICTIONARY_ROWS = 4096
_CACHE_BLOCK_ROWS = 256


@dataclass(frozen=True)
class ProductQuantizer:
    """Splits vectors into ``parts`` contiguous subvectors and learns up to ``entries`` centroids for each.

    Training runs for ``rounds`` iterations. A component x is represented as floor(scale * x). Subvector lengths differ
    by one when the dimension is not divisible by ``parts``.
    """

    parts: int = 4
    entries: int = MAX_ENTRIES
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self):
        if not (
            1 <= self.entries <= MAX_ENTRIES and self.parts >= 1 and self.scale >= 1
        ):
            raise ValueError(
                f"Use at least one part, a positive scale and 1 to {MAX_ENTRIES} entries."
            )

    def fit(
        self, df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> Codebooks:
        """Train the codebooks with k-means, initialising the centroids from the vectors with the smallest ids.

        Each iteration scans all rows, including duplicates. Null ids sort last and ties are broken by vector. Vectors
        that are null, empty or contain a null or non-finite component are ignored, as are those whose length differs
        from the most common length among the initial vectors. If no vector is valid, the codebooks are empty.
        """
        vectors_df = df.select(
            as_column(id_column).alias("id"), as_column(vector_column).alias("vector")
        )
        vectors_df = vectors_df.where(_is_valid_vector("vector"))
        initial_vectors = self._first_vectors(vectors_df)
        if not initial_vectors:
            return Codebooks(np.zeros((0, 0), np.int64), self.parts, self.scale)
        width = statistics.mode(map(len, initial_vectors))
        vectors_df = vectors_df.where(F.size("vector") == width)
        if any(len(vector) != width for vector in initial_vectors):
            initial_vectors = self._first_vectors(vectors_df)
        codebooks = Codebooks(
            _to_fixed_point(np.array(initial_vectors, float), self.scale),
            self.parts,
            self.scale,
        )
        vectors_df = vectors_df.select("vector")
        n_partitions = vectors_df.rdd.getNumPartitions()
        for _ in range(self.rounds):
            codebooks = codebooks.moved_to_means(
                sum_batches(vectors_df, codebooks.member_sums, n_partitions)
            )
        return codebooks

    def _first_vectors(self, df: DataFrame) -> list[list[float]]:
        return [
            row.vector
            for row in df.orderBy(asc_nulls_last("id"), "vector").take(self.entries)
        ]


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. Row i of ``entries`` concatenates centroid i of every subspace."""

    entries: np.ndarray
    parts: int
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[1]

    @property
    def spans(self) -> list[slice]:
        """The slice of dimensions covered by each subspace."""
        return [
            slice(*ends)
            for ends in pairwise(
                self.width * part // self.parts for part in range(self.parts + 1)
            )
        ]

    @property
    def digest(self) -> str:
        """SHA-256 of all components by subspace, centroid and position. Identifies the codebooks used for encoding."""
        components = (
            value
            for span in self.spans
            for value in self.entries[:, span].ravel().tolist()
        )
        return hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()

    def encode(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Replace each vector with its ``code`` (one byte per subvector) and squared ``error`` in fixed-point units.

        Each subvector is assigned its nearest centroid, with ties going to the lowest index. Rows whose vector is null,
        empty or contains a null or non-finite component are dropped. Vectors whose length does not match the codebooks
        produce nulls. Other columns pass through unless their name collides with an output column.
        """
        valid_df = df.where(_is_valid_vector(vector_column))
        encoded = call_arrow_udf(
            valid_df.sparkSession,
            self._encode,
            "struct<code: binary, error: long>",
            quote(vector_column),
        )
        replaced_names = vector_column.lower(), "code", "error"
        passthrough = [
            as_column(name)
            for name in valid_df.columns
            if name.lower() not in replaced_names
        ]
        return valid_df.select(
            struct(*passthrough).alias("others"), encoded.alias("coded")
        ).select("others.*", "coded.*")

    def decode(
        self, df: DataFrame, code_column: str = "code", output_column: str = "embedding"
    ) -> DataFrame:
        """Add the vector reconstructed from each code, or null if the code is null or invalid for these codebooks."""
        return df.withColumn(
            output_column,
            call_arrow_udf(
                df.sparkSession, self._decode, "array<double>", quote(code_column)
            ),
        )

    def nearest(self, fixed_point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid per subspace and its total squared distance to those centroids."""
        codes = np.zeros((len(fixed_point), self.parts), np.uint8)
        errors = np.zeros(len(fixed_point), np.int64)
        for rows in _slices(len(fixed_point), _DICTIONARY_ROWS):
            for part, span in enumerate(self.spans):
                distances = _subvector_distances(
                    fixed_point[rows, span], self.entries[:, span]
                )
                codes[rows, part] = distances.argmin(axis=1)
                errors[rows] += distances[np.arange(len(distances)), codes[rows, part]]
        return codes, errors

    def member_sums(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield, per subspace, the count and component-wise sum of the batch's vectors assigned to each centroid."""
        if not len(batch):
            return
        fixed_point = _to_fixed_point(to_matrix(batch["vector"]), self.scale)
        codes, _ = self.nearest(fixed_point)
        for part, span in enumerate(self.spans):
            sums = np.zeros_like(self.entries[:, span])
            np.add.at(sums, codes[:, part], fixed_point[:, span])
            # Use Python integers so that summing across batches cannot overflow.
            yield part, (
                np.bincount(codes[:, part], minlength=len(sums)),
                sums.astype(object),
            )

    def moved_to_means(
        self, cluster_sums: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> Codebooks:
        """Return codebooks with each centroid set to its floored cluster mean. Empty clusters keep their centroid."""
        centroids = self.entries.copy()
        for part, (counts, sums) in cluster_sums.items():
            centroids[counts > 0, self.spans[part]] = (
                sums[counts > 0] // counts[counts > 0, None]
            )
        return replace(self, entries=centroids)

    def _encode(self, vectors: pa.Array) -> pa.Array:
        matches_width = pc.equal(pc.list_value_length(vectors), self.width).to_numpy(
            zero_copy_only=False
        )
        codes, errors = self.nearest(
            _to_fixed_point(to_matrix(vectors.filter(matches_width)), self.scale)
        )
        packed = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * self.parts
        ).cast(pa.binary())
        return _scatter_with_nulls(
            matches_width,
            pa.StructArray.from_arrays([packed, pa.array(errors)], ["code", "error"]),
        )

    def _decode(self, packed: pa.Array) -> pa.Array:
        is_valid = pc.binary_length(packed).fill_null(0).to_numpy() == self.parts
        codes = get_text_buffers(packed.filter(is_valid))[0].reshape(-1, self.parts)
        in_range = (codes < len(self.entries)).all(axis=1)
        is_valid[is_valid] = in_range
        fixed_point = np.hstack(
            [
                self.entries[codes[in_range, part], span]
                for part, span in enumerate(self.spans)
            ]
        )
        return _scatter_with_nulls(
            is_valid, from_matrix((fixed_point + 0.5) / self.scale)
        )


def _is_valid_vector(vector_column: str) -> Column:
    vector = as_column(vector_column)
    return (F.size(vector) > 0) & forall(
        vector, lambda component: F.abs(component) < math.inf
    )


def _to_fixed_point(vectors: np.ndarray, scale: int) -> np.ndarray:
    fixed_point = np.floor(vectors * scale)
    limit = math.isqrt(np.iinfo(np.int64).max // max(vectors.shape[1], 1)) // 2
    if np.abs(fixed_point).max(initial=0) > limit:
        raise ValueError(
            f"Squared distances of components beyond {limit / scale:,.0f} overflow; lower the scale."
        )
    return fixed_point.astype(np.int64)


def _subvector_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (vectors, centroids), using one lookup table per dimension."""
    max_difference = int(
        np.abs(vectors).max(initial=0) + np.abs(centroids).max(initial=0)
    )
    dtype = (
        np.int32
        if vectors.shape[1] * max_difference**2 <= np.iinfo(np.int32).max
        else np.int64
    )
    distances = np.zeros((len(vectors), len(centroids)), dtype)
    for components, centroid_components in zip(
        vectors.T.astype(dtype), centroids.T.astype(dtype, order="C")
    ):
        dictionary, codes = np.unique(components, return_inverse=True)
        lookup_table = np.square(dictionary[:, None] - centroid_components)
        for rows in _slices(len(codes), _CACHE_BLOCK_ROWS):
            distances[rows] += lookup_table.take(codes[rows], axis=0)
    return distances


def _slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _scatter_with_nulls(mask: np.ndarray, values: pa.Array) -> pa.Array:
    """Place ``values`` in order at the positions where ``mask`` is true, with nulls elsewhere."""
    return values.take(pa.array(np.cumsum(mask) - 1, mask=~mask))
