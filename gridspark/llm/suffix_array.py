"""Suffix arrays and common prefixes with array operations."""

from __future__ import annotations

import numpy as np

LANES = 4096


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions in the order of what follows them.

    Larsson-Sadakane refinement: suffixes are sorted by their first 7 bytes;
    groups that tie are sorted by the rank of what lies behind the bytes
    already compared, which doubles the compared length every round.  Suffixes
    that are alone in their group are not touched again.
    """
    n = len(data)
    padded = np.zeros(n + 7, np.int64)
    padded[:n] = data.astype(np.int64) + 1  # 0 is the end of the text, so a byte takes 9 bits
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = key << 9 | padded[i : i + n]
    order, slots, compared = np.argsort(key), np.arange(n), 7
    rank = np.zeros(n + 1, np.int64)  # the end of the text ranks before all
    key, moved = key[order], order
    while len(slots):
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[moved] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        tied = ~(first & np.concatenate([first[1:], [True]]))
        slots = slots[tied]
        moved = order[slots]
        key = rank[moved] << 32 | rank[np.minimum(moved + compared, n)]
        turn = np.argsort(key)
        moved, key = moved[turn], key[turn]
        order[slots] = moved
        compared *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the array, up to `limit`.

    Kasai's method: from one text position to the next, the common prefix
    loses at most one byte, so counting goes on from there.  Many stretches of
    the text are followed side by side.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data.astype(np.int16), np.full(limit + 1, -1, np.int16)])
    step = max(1, -(-n // LANES))
    at = np.arange(0, n, step)
    end = np.minimum(at + step, n)
    shared = np.zeros(len(at), np.int64)
    out = np.zeros(n, np.int64)
    while len(at):
        left, right = at + shared, before[at] + shared
        same = (shared < limit) & (right < n) & (padded[left] == padded[np.minimum(right, n)])
        shared[same] += 1
        done = ~same
        out[at[done]] = shared[done]
        shared[done] = np.maximum(shared[done] - 1, 0)
        at = at + done
        open_ = at < end
        if not open_.all():
            at, end, shared = at[open_], end[open_], shared[open_]
    return out[order]
