"""Deterministic random values derived from a row's key.

The values are independent of partitioning and row order, so they are reproducible across
task retries and reruns on other clusters.
"""

from __future__ import annotations

import math

import numpy as np

from foldwise.functions.sql import text

DEFAULT_SEED = 123
HASH_DIGITS = 13

# SplitMix64 constants.
_GOLDEN_GAMMA = np.array(0x9E3779B97F4A7C15, np.uint64)
_MULTIPLIERS = [
    np.array(value, np.uint64) for value in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
]
_SHIFTS = [np.array(value, np.uint64) for value in (30, 27, 31)]

_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_BY_DRAW = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)


def keyed_digest(seed: int, salt: str, *key_exprs: str) -> str:
    """Build SQL for the first 13 hex digits of MD5('seed:salt:key:...'), which is reproducible in any engine."""
    message = ", ".join(
        [text(f"{seed}:{salt}"), *(f"string({expr})" for expr in key_exprs)]
    )
    return f"left(md5(concat_ws(':', {message})), {HASH_DIGITS})"


def keyed_hash(seed: int, salt: str, *key_exprs: str) -> str:
    """Build SQL for ``keyed_digest`` as an integer. Both have the same sort order, but the digest is cheaper."""
    return f"bigint(conv({keyed_digest(seed, salt, *key_exprs)}, 16, 10))"


def fast_hash(seed: int, salt: str, *key_exprs: str) -> str:
    """Build SQL for a 64-bit keyed hash, for use when cross-engine reproducibility is not required."""
    return f"xxhash64({seed}, {text(salt)}, {', '.join(key_exprs)})"


def uniform(*key_exprs: str) -> str:
    """Build SQL for a cheap uniform sample from [0, 1), keyed by the given expressions."""
    return f"(shiftrightunsigned(xxhash64({', '.join(key_exprs)}), 11) / {2**53}D)"


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator (Steele, Lea and Flood 2014) to unsigned 64-bit states."""
    z = state + _GOLDEN_GAMMA
    z = (z ^ (z >> _SHIFTS[0])) * _MULTIPLIERS[0]
    z = (z ^ (z >> _SHIFTS[1])) * _MULTIPLIERS[1]
    return z ^ (z >> _SHIFTS[2])


def derive_stream_seeds(
    seed: int | np.ndarray, stream_ids: int | np.ndarray
) -> np.ndarray:
    """Derive an independent 64-bit seed for each random stream, e.g. one per tree in a forest."""
    return splitmix64(
        splitmix64(np.atleast_1d(seed).astype(np.uint64))
        + np.asarray(stream_ids).astype(np.uint64)
    )


def poisson_weights(stream_seeds: np.ndarray, row_seeds: np.ndarray) -> np.ndarray:
    """Draw a Poisson(1) bootstrap weight (Oza and Russell 2001) for each pair of stream seed and row seed."""
    return _POISSON_BY_DRAW.take(_draw_random_bits(stream_seeds, row_seeds))


def draw_bernoulli(
    stream_seeds: np.ndarray, row_seeds: np.ndarray, probability: np.ndarray
) -> np.ndarray:
    """Draw a Bernoulli sample for each pair of stream seed and row seed, using that stream's ``probability``."""
    return (
        _draw_random_bits(stream_seeds, row_seeds)
        < np.ceil(probability * 2**_DRAW_BITS).astype(np.int64)[:, None]
    )


def _draw_random_bits(stream_seeds: np.ndarray, row_seeds: np.ndarray) -> np.ndarray:
    return (
        ((stream_seeds | np.uint64(1))[:, None] * row_seeds)
        >> np.uint64(64 - _DRAW_BITS)
    ).view(np.int64)
