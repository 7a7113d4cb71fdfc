"""Searching a set of query vectors against all vectors, block by block.

Vectors are dealt into blocks of bounded size, and so are the queries.  Each
task holds one block of either and finds the block's best rows for its
queries; the best of all blocks remain.  Neither side is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 1 << 15
QUERIES_PER_BLOCK = 1 << 10

#: (vector ids, vectors, query ids, query vectors) -> (query position, vector position, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty, and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long arrays of doubles as a matrix; other rows are an error."""
    flat = column.combine_chunks()
    if len(flat) and len(set(flat.value_lengths().unique().to_pylist())) > 1:
        raise ValueError("vectors differ in length")
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def search(vectors: DataFrame, queries: DataFrame, k: int, find: Search, score_type: str) -> DataFrame:
    """The k best vectors of each query, best first, ties to the smaller id.

    Both sides have vec_id and vector (doubles, of one length).  `find`
    returns at least the k best vectors that a block has for each query, and
    none with the query's own id.
    """
    blocks = -(-vectors.count() // VECTORS_PER_BLOCK) or 1
    batches = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(own), copies)

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        kind = pa.int64() if score_type == "long" else pa.float64()
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), kind), strict=True)})
        left = left.sort_by("vec_id")
        ids, query_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        query, at, score = find(ids, as_matrix(left.column("vector")), query_ids, as_matrix(right.column("vector")))
        order = np.lexsort((ids[at], -score, query))
        query, at, score = query[order], at[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < k
        return pa.table([pa.array(query_ids[query[keep]]), pa.array(ids[at[keep]]), pa.array(score[keep], kind)], names=names)

    left = dealt(vectors, "block", blocks, "batch", batches).groupBy("block", "batch")
    right = dealt(queries, "batch", batches, "block", blocks).groupBy("block", "batch")
    found = left.cogroup(right).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every(vectors: DataFrame, step: int) -> DataFrame:
    """The vectors whose id is divisible by `step`, one for each id."""
    return vectors.where(F.col("vec_id") % step == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
