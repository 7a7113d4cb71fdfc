"""Joining documents whose word shingles overlap, by a blocked sparse matrix product.

Documents are the rows of an incidence matrix and shingles its columns; the
product of the matrix with its transpose counts what every two documents
share.  Only blocks that can hold a pair are formed: documents that agree on
any of many short signatures belong to one family, and two documents of
Jaccard similarity 0.8 end in different families with a probability below
1e-10.  Large families are cut into blocks of bounded size, and every two
blocks meet in a task of their own.  There, pairs whose sizes alone rule out
enough overlap are discarded, and the others are decided by exact counts.

Documents with equal shingles are one row of the matrix, so copies cost
nothing, and a task reports each row's group instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.components import components
from gridspark.llm.rolling import mix
from gridspark.llm.shingles import band_keys, shingles

SIMILARITY = 80  # per cent
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20
RARE = 16


def overlaps(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shared shingles of every two sets: the incidence matrix times its transpose."""
    rows = len(bounds) - 1
    _, column, many = np.unique(grams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    order = np.argsort(column, kind="stable")
    row, often = row[order], many[column[order]]
    out = np.zeros(rows * rows, np.int64)
    limit = min(RARE, rows)
    for n in range(2, limit + 1):  # columns with n entries add n * n counts each
        entries = row[often == n].reshape(-1, n)
        for at in range(0, len(entries), 1 << 14):
            part = entries[at : at + (1 << 14)]
            out += np.bincount((part[:, :, None] * rows + part[:, None, :]).ravel(), minlength=rows * rows)
    out = out.reshape(rows, rows)
    dense = often > limit
    row, column = row[dense], np.unique(column[order][dense], return_inverse=True)[1]
    for at in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
        here = (column >= at) & (column < at + 4096)
        block = np.zeros((rows, 4096), np.float32)
        block[row[here], column[here] - at] = 1
        out += (block @ block.T).astype(np.int64)
    return out


def groups(grams: np.ndarray, bounds: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the first one that it is linked to, directly or through others."""
    size = np.diff(bounds)
    shared = overlaps(grams, bounds)
    possible = 100 * np.minimum.outer(size, size) >= similarity * np.maximum.outer(size, size)
    linked = possible & (shared > 0) & (100 * shared >= similarity * (np.add.outer(size, size) - shared))
    np.fill_diagonal(linked, True)
    a, b = np.nonzero(linked)
    label = np.arange(len(size))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _sets(docs: DataFrame) -> DataFrame:
    """Per document: its text's key, the size and identity of its shingle set, and the set's signatures."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                grams, bounds = shingles(batch.column("text").to_pylist())
                size = np.diff(bounds)
                full = size > 0
                node = np.zeros(len(size), np.uint64)
                keys = np.zeros((len(size), 0), np.uint64)
                if full.any():
                    begins = bounds[:-1][full]
                    node[full] = mix(np.add.reduceat(mix(grams), begins) + size[full].astype(np.uint64))
                    found = band_keys(grams, np.append(begins, bounds[-1]))
                    keys = np.zeros((len(size), found.shape[1]), np.uint64)
                    keys[full] = found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(size), pa.array(node.view(np.int64)), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "node", "keys"],
                )

    return docs.select("doc_id", tables.text_key().alias("text_key"), "text").mapInArrow(describe, "doc_id long, text_key long, n_shingles long, node long, keys array<long>")


def _families(rows: DataFrame) -> DataFrame:
    """Nodes that may be similar to another: node, text_key, n_shingles and family."""
    keys = rows.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(shared, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return rows.select("node", "text_key", "n_shingles").join(components(pairs), "node")


def _links(docs: DataFrame, families: DataFrame, similarity: int) -> DataFrame:
    """Multiply each family's matrix block by block; returns edges (a, b) that connect linked nodes."""
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = families.join(families.groupBy("label").agg(parts.alias("parts")), "label")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = sized.withColumn("own", own)
    texts = docs.select(tables.text_key().alias("text_key"), "text").groupBy("text_key").agg(F.first("text").alias("text"))
    blocks = dealt.join(texts, "text_key").withColumn("other", other).select("label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "text")

    def multiply(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        first = groups(*shingles(block.column("text").to_pylist()), similarity)
        linked = first != np.arange(len(first))
        return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})

    return blocks.groupBy("label", "i", "j").applyInArrow(multiply, "a long, b long")


def join_similar(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest doc_id linked to it directly or through others.

    Two documents are linked when they share at least `similarity` per cent
    (80 or more) of the shingles they have together.  Null, empty and blank
    texts have no shingles and stay alone.  Rows that repeat a doc_id are
    documents of their own; a null doc_id is never a component's smallest
    unless it is the only one.  Other columns are not read.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"blocks are formed for a similarity of {SIMILARITY} per cent or more")
    sets = tables.staged(_sets(docs))
    full = sets.where("n_shingles > 0")
    rows = full.groupBy("node").agg(F.min(F.struct("text_key", "n_shingles")).alias("r"), F.first("keys").alias("keys"), F.min("doc_id").alias("doc_id")).select("node", "r.*", "keys", "doc_id")
    linked = components(_links(docs, tables.staged(_families(rows)), similarity))
    # Only linked nodes need their component's smallest id; the others have their own.
    own = full.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(linked, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = own.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = own.join(smallest, "label").select("node", "component_id")
    joined = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "node").join(found, "node").select("doc_id", "n_shingles", "component_id")
    return joined.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return join_similar(tables.table(spark, folder, "documents"))


def drop_similar(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Keep one document of each group of similar ones, that of the smallest doc_id.

    Documents without words all stay, and so do rows with a null doc_id that
    have no similar document with one.  Rows that repeat both id and text
    count as one.  Columns stay as they are.
    """
    kept, key = tables.free_name(docs, "kept"), tables.free_name(docs, "text_key")
    ids = join_similar(docs, similarity).where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias(kept)).distinct()
    found = docs.join(ids, F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi")
    return found.withColumn(key, tables.text_key()).dropDuplicates(["doc_id", key]).select(*docs.columns)
