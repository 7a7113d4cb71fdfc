"""Exact top-k search with a bit-sliced index.

The integer attributes of many rows are stored by bit: slice b of an attribute
is a bitmap of the rows whose value has that bit.  A weighted sum of
attributes over all rows is then arithmetic on bitmaps, 64 rows a word: slices
of equal weight go through full adders until one is left, carries move to the
next weight.  The best rows come from the sum's slices, read from the most
significant one down; rows still tied at the border are taken by their id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.vector_search import every, search, usable

SCALE = 64


def add_slices(by_weight: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps of the given binary weights; returns the sum's slices, lowest first."""
    words = next(iter(by_weight.values())).shape[1]
    out, weight = [], 0
    while by_weight and weight <= max(by_weight):
        maps = by_weight.get(weight, np.zeros((0, words), np.uint64))
        carries = []
        while len(maps) > 1:
            third = -(-len(maps) // 3)
            a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third :]
            half = a[: len(b)] ^ b
            carry = a[: len(b)] & b
            carry[: len(c)] |= c & half[: len(c)]
            half[: len(c)] ^= c
            maps = np.concatenate([half, a[len(b) :]])
            carries.append(carry)
        if carries:
            by_weight[weight + 1] = np.concatenate([by_weight.get(weight + 1, np.zeros((0, words), np.uint64)), *carries])
        out.append(maps[0] if len(maps) else np.zeros(words, np.uint64))
        weight += 1
    return out


class SlicedIndex:
    """Slices of a matrix of integers, one row of the matrix a bit."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.least = values.min(axis=0)
        above = (values - self.least).astype(np.uint64)
        self.bits = max(1, int(above.max()).bit_length())
        self.words = -(-self.rows // 64)
        self.slices = np.zeros((self.bits, values.shape[1], self.words), np.uint64)
        for b in range(self.bits):
            packed = np.packbits((above >> np.uint64(b) & np.uint64(1)).T.astype(bool), axis=1, bitorder="little")
            self.slices[b].view(np.uint8)[:, : packed.shape[1]] = packed
        self.all = self._bitmap(np.ones(self.rows, bool))

    def _bitmap(self, rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, bitorder="little")
        return np.pad(packed, (0, 8 * self.words - len(packed))).view(np.uint64)

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the rows' weighted sums, up to a constant; a negative weight adds the slices' complements."""
        size = np.abs(weights)
        by_weight: dict[int, list[np.ndarray]] = {}
        for c in range(int(size.max()).bit_length()):
            has = size >> c & 1 == 1
            plus, minus = has & (weights > 0), has & (weights < 0)
            for b in range(self.bits):
                by_weight.setdefault(b + c, []).extend([self.slices[b, plus], ~self.slices[b, minus]])
        return add_slices({w: np.concatenate(maps) for w, maps in by_weight.items()}) if by_weight else []

    def top(self, weights: np.ndarray, k: int, leave_out: np.ndarray) -> np.ndarray:
        """Positions of the k rows of the largest weighted sums, ties to the smaller position."""
        tied = self.all & ~self._bitmap(leave_out) if leave_out.any() else self.all
        sure = np.zeros(self.words, np.uint64)
        missing = k
        for piece in reversed(self.weighted_sum(weights)):
            larger = tied & piece
            n = int(np.bitwise_count(larger).sum())
            if n > missing:
                tied = larger
            else:
                sure, tied, missing = sure | larger, tied & ~piece, missing - n
            if not missing:
                break
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
        return np.concatenate([rows[0], rows[1][:missing]])


def top_rows(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of the largest integer inner product with each query; exact, ties to the smaller vec_id.

    Vectors hold whole numbers.  Returns query_id, rank, vec_id and score;
    nothing for empty tables, all other rows where there are fewer than k.
    """

    def find(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, weights = rows.astype(np.int64), wanted.astype(np.int64)
        index = SlicedIndex(values)
        found = []
        for q, weight in enumerate(weights):
            at = index.top(weight, k, ids == query_ids[q])
            found.append((np.full(len(at), q), at, values[at] @ weight))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return search(vectors, queries, k, find, "long")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best rows for every twentieth embedding, with components as whole 64ths."""
    vectors = tables.table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable("vector"))
    whole = vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))
    return top_rows(whole, every(whole, 20), 20)
