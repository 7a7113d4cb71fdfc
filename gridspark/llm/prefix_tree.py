"""The tree of shared beginnings of conversations, for storing or training on each beginning once.

Conversations are cut into blocks of a fixed number of turns, and each block
has a digest that stands for all turns up to its end.  Conversations are first
grouped by these digests, so copies and long shared beginnings become one
block early on.  Only where several blocks follow the same beginning are the
turns within them compared, to find the turn at which they part; any other
block is a plain run of nodes.

A node is known by its smallest conversation and its depth.  The nodes of a
conversation form one run, from where it leaves smaller conversations to its
end, so sums over subtrees need no walk through the tree: each run adds its
total to the nodes above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm import tables

BLOCK_TURNS = 8
WORD = r"[^\x20\x09-\x0D]+"
ID_BITS = 10  # conversation ids that share all but these low bits are joined to one text before hashing


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Cut conversations into blocks: conv_id and the block's `turns`.

    A turn's node is its depth and a digest of all turns up to it: the
    exclusive or of 128-bit hashes of each turn with its place.  The root is a
    block of its own.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), "turn", text("role").alias("role"), text("text").alias("text"))
    kind = dict(rows.dtypes)["turn"]
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().selectExpr("conv_id", "0 kind", f"cast(null as {kind}) turn", "'' role", "'' text")
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "text")
    depth = F.row_number().over(order) - 1
    hashed = lambda seed: F.when(F.col("kind") == 0, 0).otherwise(F.xxhash64(F.lit(seed), "depth", "role", "text"))
    found = roots.unionByName(rows).withColumns({"depth": depth, "last": F.lead("kind").over(order).isNull()})
    found = found.select("conv_id", "depth", "last", hashed(1).alias("a"), hashed(2).alias("b"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumns({"to_a": F.bit_xor("a").over(so_far), "to_b": F.bit_xor("b").over(so_far)})
    before = F.when(F.col("depth") > 0, _node(F.col("depth") - 1, F.col("to_a").bitwiseXOR(F.col("a")), F.col("to_b").bitwiseXOR(F.col("b"))))
    turn = F.struct(_node("depth", "to_a", "to_b").alias("node"), before.alias("parent"), "words", "last")
    return found.groupBy("conv_id", F.ceil(F.col("depth") / BLOCK_TURNS).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns")).drop("block")


def _node(depth: str | Column, a: str | Column, b: str | Column) -> Column:
    named = zip((depth, a, b), ("depth", "a", "b"), strict=True)
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in named])


def _nodes(blocks: DataFrame) -> DataFrame:
    """Find the nodes: node, parent, words of the last text, smallest conversation and number of conversations."""
    end = F.element_at("turns", -1)["node"]
    distinct = tables.staged(blocks.groupBy(end.alias("end")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")))
    start = F.get("turns", F.lit(0))["parent"]
    parting = distinct.groupBy(start.alias("start")).count().where("count > 1").select("start", F.lit(True).alias("parts"))
    marked = distinct.join(parting, start == F.col("start"), "left").select("conv_id", "n_convs", F.inline("turns"), "parts").drop("last")
    plain = marked.where("parts is null").drop("parts")
    refined = marked.where("parts").groupBy("node", "parent", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return plain.unionByName(refined)


def _end_digests(blocks: DataFrame) -> DataFrame:
    """For each node at which conversations end: SHA-256 of their ids, ascending, with commas between.

    Ids are first joined to texts of many; a task then streams the texts of a
    node through the hash, so even a node where most conversations end takes
    little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, sha256()
        kind = pa.schema([("ended", pa.struct([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])), ("ends", pa.string())])
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("ended").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own != node:
                    if node is not None:
                        done.append({"ended": node, "ends": hashed.hexdigest()})
                    node, hashed = own, sha256(ids.encode())
                else:
                    hashed.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist(done, schema=kind)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"ended": node, "ends": hashed.hexdigest()}], schema=kind)

    last = F.element_at("turns", -1)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = blocks.where(last["last"]).groupBy(last["node"].alias("ended"), F.shiftright("conv_id", ID_BITS).alias("ids_from")).agg(ids.alias("ids"))
    return texts.repartition("ended").sortWithinPartitions("ended", "ids_from").mapInArrow(digest, "ended struct<depth int, a long, b long>, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first, ties by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty, and rows
    without a conv_id belong to no conversation.  `conversations` names all
    conversations, with those that have no turns; by default those of `turns`.
    Other columns are not read.  Without any conversation there are no rows.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (words that storing each
    beginning once saves, in the subtree) and ends_sha256 (of the ids of the
    conversations that end there).
    """
    blocks = tables.staged(_blocks(turns, turns if conversations is None else conversations))
    nodes = tables.staged(_nodes(blocks))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("_node")).agg(F.count("*").alias("n_children"))
    up = Window.partitionBy("conv_id").orderBy(F.col("node.depth").desc())
    found = nodes.join(children, F.col("node") == F.col("_node"), "left").drop("_node").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    below = {"n_leaves": F.col("n_children") == 0, "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    found = tables.staged(found.withColumns({k: F.sum(v.cast("long")).over(up) for k, v in below.items()}))

    # Each run of nodes adds its total to the nodes above it, which its conversation shares with smaller ones.
    runs = found.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("node.depth").alias("top"), *[F.max(k).alias(k) for k in below])
    shared = blocks.join(runs, F.col("conv_id") == F.col("_conv")).where(F.get("turns", F.lit(0))["node"]["depth"] < F.col("top"))
    above = shared.select(F.inline("turns"), "top", *below).where(F.col("node.depth") < F.col("top"))
    above = above.groupBy(F.col("node").alias("_node")).agg(*[F.sum(k).alias(f"{k}_above") for k in below])

    owners = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = F.coalesce("ends", F.lit(sha256().hexdigest()))
    total = [(F.col(k) + F.coalesce(f"{k}_above", F.lit(0))).alias(k) for k in below]
    whole = found.join(above, F.col("node") == F.col("_node"), "left").join(_end_digests(blocks), F.col("node") == F.col("ended"), "left")
    whole = whole.select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent", "n_convs", "n_children", *total, ends.alias("ends_sha256"))
    return whole.join(owners, F.col("parent") == F.col("_parent"), "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
