"""Word shingles of texts, hashed, and signatures of their sets."""

from __future__ import annotations

import numpy as np

from gridspark.llm.rolling import mix, prefix_hash, run_hash

WORDS = 5
BANDS = 48
BAND_ROWS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTORS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
_FACTORS[0] |= 1


def shingles(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text after text in ascending order, and where each text's begin.

    Words are what stands between white space, with A-Z in lower case.  A text
    of fewer words is one shingle; a text without words has none.
    """
    encoded = [(x or "").encode() for x in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)] if encoded else np.zeros(0, np.uint8)
    edges = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    space = np.concatenate([[True], _SPACE[data], [True]])
    start = np.flatnonzero(space[:-1] & ~space[1:])
    end = np.flatnonzero(~space[:-1] & space[1:])
    word = run_hash(prefix_hash(data), start, end)
    first = np.searchsorted(start, edges)
    counts = np.diff(first)
    factor = np.uint64(0xD6E8FEB86659FD93)
    grams = np.zeros(len(word), np.uint64)
    size = len(word) - words + 1
    if size > 0:
        for i in range(words):
            grams[:size] = mix(grams[:size] * factor + word[i : i + size])
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(word)) - first[owner]
    keep = inside <= counts[owner] - words
    for doc in np.flatnonzero((counts > 0) & (counts < words)):
        value = np.zeros(1, np.uint64)
        for w in word[first[doc] : first[doc + 1]]:
            value = mix(value * factor + w)
        grams[first[doc]] = mix(value + np.uint64(counts[doc]))[0]
        keep[first[doc]] = True
    grams, owner = grams[keep], owner[keep]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *out]), np.cumsum([0, *map(len, out)])


def band_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of keys per set: each hashes the least shingles under a few of many random orders.

    Two sets agree on a key with the probability of their Jaccard similarity
    to the power of BAND_ROWS.  No set may be empty.
    """
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.empty((BANDS * BAND_ROWS, len(bounds) - 1), np.uint32)
    for i, (a, b) in enumerate(_FACTORS.T):
        least[i] = np.minimum.reduceat(short * a + b, bounds[:-1])
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + least[row * BANDS : (row + 1) * BANDS])
    return keys.T
