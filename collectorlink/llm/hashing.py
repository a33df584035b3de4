"""64-bit hashes of byte strings in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: A random odd number for each byte.
BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, factor: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, factor, dtype=np.uint64))])


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of ``FACTOR``, or of its inverse, modulo 2^64."""
    size = 1 << max(14, (n - 1).bit_length())
    return _powers(size, pow(FACTOR, -1, 1 << 64) if inverse else FACTOR)[:n]
