"""The prefix tree of conversations and the manifest of documents against plain recursion over the same rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridspark.llm import merkle, prefix_tree


def conversations() -> list[tuple]:
    """Made-up turns: copies, shared beginnings, a long one, missing values, repeated and unordered turns."""
    r = random.Random(5)
    out = []
    for c in range(60):
        base = random.Random(c % 4)
        turns = [(i, base.choice(["user", "assistant"]), f"said {base.randint(0, 9)}\x0b here") for i in range(c % 7 * 3)]
        out += [(c, *t, "x") for t in turns[: r.choice([4, 9, 20])]]
    out += [(70, i, "user", "again  and again", "x") for i in range(300)]
    out += [(71, None, None, None, "x"), (71, 2, "user", "", "x"), (71, 2, "user", "", "x"), (71, 2, "assistant", "b", "x"), (None, 1, "user", "lost", "x")]
    r.shuffle(out)
    return out


def tree_of(chats: dict[int, list[tuple]]) -> set[tuple]:
    """Every node of the tree, by going down from the root."""
    found = set()

    def visit(members: list[int], depth: int, parent: int | None, words: int) -> tuple[int, int]:
        below: dict[tuple, list[int]] = {}
        for c in members:
            if len(chats[c]) > depth:
                below.setdefault(chats[c][depth], []).append(c)
        sums = [visit(m, depth + 1, members[0], len(re.findall(r"[^\x20\x09-\x0D]+", turn[1]))) for turn, m in below.items()]
        leaves, saved = sum(a for a, _ in sums) or 1, sum(b for _, b in sums) + (len(members) - 1) * words
        ends = ",".join(str(c) for c in members if len(chats[c]) == depth)
        found.add((members[0], depth, parent, len(members), len(below), leaves, saved, sha256(ends.encode()).hexdigest()))
        return leaves, saved

    visit(sorted(chats), 0, None, 0)
    return found


@pytest.mark.parametrize("block", [8, 1, 3])
def test_prefix_tree(spark, block, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", block)
    turns = spark.createDataFrame(conversations(), "conv_id long, turn int, role string, text string, node string").repartition(3)
    chats: dict[int, list[tuple]] = {99: []}
    for c, turn, role, text, _ in sorted((t for t in conversations() if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        chats.setdefault(c, []).append((role or "", text or ""))
    ids = turns.select("conv_id").union(spark.range(99, 100))
    found = prefix_tree.prefix_tree(turns, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == tree_of(chats)
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def digest_of(*values) -> str:
    return sha256("".join(values).encode()).hexdigest()


def climb(nodes: list[str]) -> str:
    """The root over nodes in order."""
    while len(nodes) > 1:
        nodes = [digest_of(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", [6, 1, 2])
def test_manifest(spark, levels, monkeypatch):
    """Made-up documents in sources of 1 to 100 rows; one gets another text after the manifest was made."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {None: 2, "": 1, "a": 100, "z": 27, "zz": 28, "é": 3}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i if i else None, s, "en" if i % 5 else None, i, None if i == 7 else f"Text\n{i % 9} ü", "x") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string").repartition(4)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r[0]: digest_of(*map(field, r[:5])) for r in rows}
    subroots = {s: climb([leaves[r[0]] for r in rows if r[1] == s]) for s in sizes}
    root = climb(list(subroots.values()))

    changed = F.when(F.col("doc_id") == 50, F.lit("Other text")).otherwise(F.col("text"))
    found = merkle.verified(merkle.manifest(docs, received=merkle.document_digest(text=changed), tree=F.col("tree")), "received").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["leaf"].hex() == leaves[r["doc_id"]] and r["root"].hex() == root and r["tree"] == "x"
        assert r["subroot"].hex() == subroots[sources[r["doc_id"] or 0]]
        assert merkle.fold(bytes(r["leaf"]), bytes(r["witness"])) == r["root"]
        assert r["verified"] == (r["doc_id"] != 50)
    assert merkle.verified(merkle.manifest(docs.limit(0))).count() == 0


def test_manifest_of_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, t) for t in "xxyz"], "doc_id long, source string, lang string, n_chars long, text string")
    found = merkle.verified(merkle.manifest(docs))
    assert found.count() == 4 and found.where("verified").count() == 4
