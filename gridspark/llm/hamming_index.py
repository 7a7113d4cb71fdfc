"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after rotations that are learnt from a
bounded sample so that signs keep as much of the vectors as they can.  Codes
are split into substrings of a byte, each with an index.  If two codes differ
in at most r bits, some substring differs in at most its share of r, so
probing every index for the near substrings finds every code within r; the
distance of the whole code and then the vectors themselves decide.

The radius is learnt too: it holds nearly all true neighbours in the sample.
Neighbours lie closer among more vectors, so it serves larger tables as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.vector_search import every, search, usable

SAMPLE_ROWS = 6000
ROTATIONS = 2
ROUNDS = 20
WITHIN = 0.97

_BYTES = np.arange(256, dtype=np.uint8)
_DISTANCE = np.bitwise_count(_BYTES[:, None] ^ _BYTES[None, :])


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Alternate between the signs of the rotated sample and the rotation that brings it closest to them."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes, padded to whole 64-bit words."""
    bits = np.packbits(vectors @ rotations > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))


def distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Number of bits in which a code differs from each of many."""
    return np.bitwise_count(many.view(np.uint64) ^ one.view(np.uint64)).sum(axis=1, dtype=np.int64)


def learn_radius(sample: np.ndarray, rotations: np.ndarray, k: int) -> int:
    """The code distance within which nearly all of the k nearest neighbours in the sample lie."""
    own = codes(sample, rotations)
    found = []
    for i in range(0, len(sample), max(1, len(sample) // 300)):
        score = sample @ sample[i]
        score[i] = -np.inf
        near = np.argpartition(-score, min(k, len(sample) - 1) - 1)[:k]
        found.append(distances(own[i], own[near]))
    return int(np.quantile(np.concatenate(found), WITHIN))


class SubstringIndex:
    """For each substring position and value: a bitmap of the codes that have a near value there."""

    def __init__(self, rows: np.ndarray, radius: int):
        self.rows = rows
        parts = rows.shape[1]
        share, rest = divmod(radius, parts)
        self.near = np.zeros((parts, 256, -(-len(rows) // 8)), np.uint8)
        for j in range(parts):
            has = np.packbits(rows[:, j] == _BYTES[:, None], axis=1, bitorder="little")
            # Differing in more than r bits follows if the first rest + 1 substrings exceed their share and the others reach it.
            within = share if j <= rest else share - 1
            for value in range(256):
                self.near[j, value] = np.bitwise_or.reduce(has[_DISTANCE[value] <= within], axis=0) if within >= 0 else 0
        self.radius = radius

    def within(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius."""
        probed = np.bitwise_or.reduce(self.near[np.arange(len(code)), code], axis=0)
        at = np.flatnonzero(np.unpackbits(probed, count=len(self.rows), bitorder="little"))
        return at[distances(code, self.rows[at]) <= self.radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The k nearest vectors of each query by inner product, found through codes and scored exactly.

    A query with fewer than k codes within the radius in a block is compared
    with the whole block, so every query gets k rows if there are as many.
    Returns query_id, rank, vec_id and score; nothing for empty tables.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    if not len(rows):
        return search(vectors, queries, k, lambda *_: (np.zeros(0, int), np.zeros(0, int), np.zeros(0)), "double")
    sample = np.stack(rows["vector"])
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotations = np.hstack([learn_rotation(sample, seed) for seed in range(ROTATIONS)])
    radius = learn_radius(sample, rotations, k) if len(sample) > 1 else rotations.shape[1]

    def find(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index = SubstringIndex(codes(rows, rotations), radius)
        found = []
        for q, code in enumerate(codes(wanted, rotations)):
            at = index.within(code)
            at = at[ids[at] != query_ids[q]]
            if len(at) < k:
                at = np.flatnonzero(ids != query_ids[q])
            score = rows[at] @ wanted[q]
            if len(at) > k:
                best = score >= np.partition(score, -k)[-k]
                at, score = at[best], score[best]
            found.append((np.full(len(at), q), at, score))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return search(vectors, queries, k, find, "double")


def document_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    vectors = tables.table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))
    return nearest(vectors, every(vectors, 20), 20)
