"""Vectorised hashes over runs of bytes.

A polynomial hash is taken over the whole buffer once (prefix sums modulo
2**64); the hash of any run of bytes is then two lookups and one product, so
hashing every word or every k-gram costs the same few array passes whatever
their length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random-looking 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown by doubling and kept for the process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        out = np.empty(size, np.uint64)
        out[0] = 1
        done = 1
        while done < size:
            step = np.uint64(pow(base, done, 1 << 64))
            np.multiply(out[:done], step, out=out[done : 2 * done])
            done *= 2
        _powers[base] = have = out
    return have[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash: one more entry than there are bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def run_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Scrambled hash of the bytes [start, end) for arrays of runs."""
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def gram_hash(prefix: np.ndarray, k: int) -> np.ndarray:
    """Scrambled hash of every k-gram, by start position."""
    n = max(0, len(prefix) - k)
    return mix((prefix[k:] - prefix[:n]) * powers(_INVERSE, len(prefix))[:n])
