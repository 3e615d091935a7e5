"""Compact serialization of NumPy arrays to reduce shuffle size."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Losslessly compress arrays with zstd, grouping bytes of equal significance to improve the compression ratio."""
    entries = []
    for values in map(np.ascontiguousarray, arrays):
        byte_planes = (
            values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.ravel()
        )
        entries.append(
            (
                values.dtype.str,
                values.shape,
                pa.compress(byte_planes, "zstd", asbytes=True),
            )
        )
    return pickle.dumps(entries)


def restored(payload: bytes) -> list[np.ndarray]:
    """Decompress a payload produced by ``compress_arrays`` into the original arrays."""
    arrays = []
    for dtype, shape, compressed in pickle.loads(payload):
        values = np.empty(math.prod(shape), dtype)
        byte_planes = np.frombuffer(
            pa.decompress(compressed, values.nbytes, "zstd"), np.uint8
        )
        for byte_offset, plane in enumerate(
            byte_planes.reshape(values.itemsize, len(values))
        ):
            values.view(np.uint8)[byte_offset :: values.itemsize] = plane
        arrays.append(values.reshape(shape))
    return arrays


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def delta_encode(positions: np.ndarray) -> np.ndarray:
    """Encode mostly ascending positions as small deltas. A cumulative sum restores the original values."""
    return np.diff(positions.astype(np.int32), prepend=np.int32(0))
