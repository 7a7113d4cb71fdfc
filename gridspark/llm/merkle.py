"""A manifest of a corpus that proves single documents: a Merkle tree with a witness for each one.

The documents of a source, by doc_id, are the leaves of a tree in which every
three neighbours have a parent; the roots of all sources, by source, are the
leaves of one more tree.  A document's witness holds its siblings on each
level, so anyone who knows the root can tell whether the document is intact.

Trees grow by appending.  A node waits with its neighbours until their parent
is complete; then the witnesses of all leaves below get their new siblings.
Each task grows aligned blocks of leaves in this way, and the roots of the
blocks are appended to the next tree up, which is again cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.llm import tables

WIDTH = 3
BLOCK_LEVELS = 6
BLOCK = WIDTH**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def parent(nodes: list[bytes]) -> bytes:
    """The digest of a run of neighbours: SHA-256 of their digests as text."""
    return sha256(b"".join(nodes).hex().encode()).digest()


class Tree:
    """A tree that grows by appending; `witnesses` has the siblings of each leaf as far as they are known.

    A witness is a step for each level: a byte with the node's place among its
    neighbours and their number, then the digests of the others.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[bytes, range]]] = [[]]  # by level: nodes without a parent, and the leaves below each
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        """Add a leaf, and the parents that it completes."""
        self.witnesses.append(bytearray())
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: bytes, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            step = bytes([place << 4 | len(run)]) + b"".join(nodes[:place] + nodes[place + 1 :])
            for i in leaves:
                self.witnesses[i] += step
        self._add(level + 1, parent(nodes), range(run[0][1].start, run[-1][1].stop))

    def finish(self, levels: int | None = None) -> bytes:
        """Close what is open, up to the single node left, or through so many levels; returns the root."""
        level = 0
        while level < levels if levels is not None else len(self.open[level]) != 1 or any(self.open[level + 1 :]):
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf and the siblings in its witness lead to."""
    at = 0
    while at < len(witness):
        place, size = witness[at] >> 4, witness[at] & 15
        others = [witness[i : i + 32] for i in range(at + 1, at + 1 + 32 * (size - 1), 32)]
        leaf = parent([*others[:place], leaf, *others[place:]])
        at += 1 + 32 * (size - 1)
    return leaf


def siblings(witness: bytes) -> bytes:
    """All digests of a witness, level by level."""
    out, at = [], 0
    while at < len(witness):
        end = at + 1 + 32 * ((witness[at] & 15) - 1)
        out.append(witness[at + 1 : end])
        at = end
    return b"".join(out)


def document_digest(**changed: Column) -> Column:
    """The digest of a document over its fields, each with its length; `changed` replaces columns."""
    texts = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _wider(df: DataFrame, **more: str) -> StructType:
    """The schema of a table with further columns."""
    schema = StructType([*df.schema.fields])
    for name, kind in more.items():
        schema.add(name, kind)
    return schema


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add `place`, a node's position in its tree by `order`, without gathering a tree in one task.

    Each task counts the nodes of each tree in its range.  Only the tree that a
    range begins with can have nodes in earlier ranges, so what they add to
    the places is a table with at most one row for each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last, n = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column("tree"))
            place, start = np.arange(batch.num_rows), 0
            for tree, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                n = n if tree == last else 0
                place[start:end] += n - start
                last, n, start = tree, n + end - start, end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64()), pa.array(np.full(len(place), part), pa.int64())], names=[*batch.schema.names, "place", "part"])

    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order, "digest")
    found = tables.staged(dealt.mapInArrow(count, _wider(nodes, place="long", part="long")))
    counts = found.groupBy("tree", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    carried = counts.select("tree", "part", before.alias("before")).where("before > 0")
    return found.join(F.broadcast(carried), ["tree", "part"], "left").withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "before")


def _grown(nodes: DataFrame) -> DataFrame:
    """Grow each block of nodes; adds their `witness` in the block and the block's root as `top`."""
    names = [*nodes.columns, "witness", "top"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def finish() -> pa.RecordBatch:
            block = pa.Table.from_batches(held).combine_chunks()
            tree = Tree()
            for digest in block.column("digest").to_pylist():
                tree.append(digest)
            # A first block that isn't full is the whole tree; any other is as high as its neighbours.
            top = tree.finish(BLOCK_LEVELS if key[1] else None)
            columns = [*(c.combine_chunks() for c in block.columns), pa.array(map(bytes, tree.witnesses), pa.binary()), pa.array([top] * block.num_rows, pa.binary())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            blocks = pc.divide(batch.column("place"), BLOCK).to_pylist()
            trees = batch.column("tree").to_pylist()
            start = 0
            for i, own in enumerate(zip(trees, blocks, strict=True)):
                if own != key:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield finish()
                    key, start = own, i
            if batch.num_rows > start:
                held.append(batch.slice(start))
        if held:
            yield finish()

    dealt = nodes.repartition("tree", _block()).sortWithinPartitions("tree", "place")
    return tables.staged(dealt.mapInArrow(grow, _wider(nodes, witness="binary", top="binary")))


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _climbed(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """Grow trees to their roots: adds `witness`, `subroot` and `root`.

    Unless the trees are `joined` already, their roots become the leaves of one
    more tree, in the order of their names.
    """
    grown = _grown(nodes)
    tops = grown.where(F.col("place") % BLOCK == 0).select("tree", _block().alias("place"), F.col("top").alias("digest"))
    if not tops.where("place > 0").isEmpty():
        above = _climbed(tops, joined)
    elif joined:
        return grown.withColumns({"subroot": F.col("top"), "root": F.col("top")}).drop("top")
    else:
        roots = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
        above = _climbed(roots, joined=True).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("digest").alias("subroot"), "root")
    above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("witness").alias("_above"), "subroot", "root")
    found = grown.join(above, (F.col("tree") == F.col("_tree")) & (_block() == F.col("_place")))
    return found.withColumn("witness", F.concat("witness", "_above")).drop("top", "_tree", "_place", "_above")


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """Per document: doc_id, its `leaf`, `witness`, the `subroot` of its source and the `root` of all, as bytes.

    `carried` names further columns to keep, as expressions over `docs`.  A
    null source comes before all others; null fields have a mark of their own.
    Rows that share a doc_id are leaves of their own, in the order of their
    digests.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = tables.staged(docs.select(tree.alias("tree"), "doc_id", document_digest().alias("digest"), F.struct(F.lit(0), *[v.alias(k) for k, v in carried.items()]).alias("carried")))
    found = _climbed(_numbered(leaves, "doc_id"))
    return found.select("doc_id", F.col("digest").alias("leaf"), "witness", "subroot", "root", *[F.col("carried")[k].alias(k) for k in carried])


def verified(entries: DataFrame, received: str = "leaf") -> DataFrame:
    """Fold the digest of each received document with its witness; adds `folded_root`, `proof` and `verified`.

    `proof` is the digest of all siblings in the witness.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witnesses = batch.column("witness").to_pylist()
            roots = [fold(x, w) for x, w in zip(batch.column(received).to_pylist(), witnesses, strict=True)]
            proofs = [parent([siblings(w)]) for w in witnesses]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.binary()), pa.array(proofs, pa.binary())], names=[*batch.schema.names, "folded_root", "proof"])

    return entries.mapInArrow(check, _wider(entries, folded_root="binary", proof="binary")).withColumn("verified", F.col("folded_root") == F.col("root"))
