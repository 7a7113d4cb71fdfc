"""Repeats, similar documents, secrets and classifiers against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import ngram_join, repeats
from gridspark.llm.components import components
from gridspark.llm.quality import drop_junk, score_quality
from gridspark.llm.secret_scan import Scanner, find_secrets, redact_secrets
from gridspark.llm.suffix_array import common_prefixes, suffix_array
from gridspark.llm.toxicity import choose_cut, predict_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, keys string, _kept int"


def documents() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, short, blank and missing ones."""
    r = random.Random(4)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(60, 160))) for _ in range(12)]
    passage = " ".join(r.choices(words, k=70))
    out = base + base[:3] + [f"{b} {passage} {r.choice(words)}" for b in base[3:9]]
    for b in base[:6]:
        for edits in (1, 3, 5, 8):
            w = b.split()
            for _ in range(edits):
                w[r.randrange(len(w))] = r.choice(words)
            out.append("\n".join(w).upper())
    out += ["", "  \t ", None, "one two", "One  TWO", "a b c d e", "z" * 450, "y " * 300]
    return [(i, t, "x", 1) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_suffix_arrays():
    r = random.Random(3)
    for size in [1, 2, *range(5, 200, 9)]:
        data = bytes(r.choice(b"ab\0") for _ in range(size))
        order = suffix_array(np.frombuffer(data, np.uint8))
        assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
        shared = common_prefixes(np.frombuffer(data, np.uint8), order, 20)
        for k in range(1, size):
            a, b = data[order[k - 1] :], data[order[k] :]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y or i == 20), min(len(a), len(b), 20))


@pytest.mark.parametrize("shard", [4000, 5])
def test_repeats(docs, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", shard)
    texts = {d: (t or "").encode() for d, t, *_ in documents()}
    counts = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeat_digests(docs).collect()}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert found[doc_id] == (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    short = repeats.remove_repeats(docs)
    assert short.columns == docs.columns and short.count() == docs.count()
    assert repeats.repeat_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 4])
def test_similar_documents(docs, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    sets = {}
    for doc_id, text, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = min(label[a], label[b])
    found = {r["doc_id"]: tuple(r)[1:] for r in ngram_join.join_similar(docs).collect()}
    assert found == {d: (len(s), label[d]) for d, s in sets.items()}
    assert len(set(label.values())) < len(sets)
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(label.values())
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (95, 99), (7, 7)]
    found = {r["node"]: r["label"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | dict.fromkeys([90, 95, 99, 100], 90)


def test_secrets(spark):
    rules = [
        (0, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 12),
        (1, re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        (2, re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    ]
    r = random.Random(2)
    # Parts of credentials, all made up.
    parts = ["password", "Token", "SECRET", "api_key", "AKIA", "=", ":", " ", "'", '"', "é", "\n", "abc", "0123456789abcdef", "ABCDEF0123456789", "K", "deadbeef"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(4000)] + ["", "f" * 5000]
    for text, spans in zip(texts, Scanner().spans(texts), strict=True):
        assert [s for s in spans if s[1] < 3] == sorted((m.start(), k, m.end()) for k, rule, holds in rules for m in rule.finditer(text) if holds(m)), text
    docs = spark.createDataFrame([(1, "é token=abcdefghijklmnop, x", "s"), (2, None, "s"), (3, "ghp_" + "a1B2" * 9, "s")], "doc_id long, text string, secrets string")
    assert [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in find_secrets(docs).orderBy("doc_id").collect()] == [[("assign", 2, 24)], [], [("github", 0, 40)]]
    assert [r["text"] for r in redact_secrets(docs).orderBy("doc_id").collect()] == ["é [secret], x", None, "[secret]"]


def test_classifiers_on_held_out_rows(spark):
    r = random.Random(5)
    # Made-up words; "blarg" stands for an insult, signs between words for junk.
    def text(junk: bool, toxic: bool) -> str:
        words = ["".join(r.choices("aeiourstln", k=4)) + ("$$$" if junk else "") for _ in range(40)]
        return " ".join([*words, *["blarg"] * toxic, *words[:3]])

    rows = [(i, int(r.random() < 0.8), int(r.random() < 0.3)) for i in range(800)]
    docs = spark.createDataFrame([(i, text(not q, bool(t)), "s") for i, q, t in rows] + [(9000, None, "s"), (9001, "", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*rows, (5000, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in rows}
    good = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    toxic = {r["doc_id"]: r["p_toxic"] for r in score_toxicity(docs, labels, ["quality", "toxic"]).collect()}
    assert len(good) == len(toxic) == 802 and all(0 <= s <= 1 for s in good.values())
    assert np.mean([(good[i] >= 0.7) == q for i, (q, _) in truth.items()]) > 0.97
    assert np.mean([(toxic[i] >= 0.5) == t for i, (_, t) in truth.items()]) > 0.97
    both = docs.withColumn("_score", F.lit("x"))
    kept = drop_junk(both, labels)
    assert kept.columns == both.columns and {r["score"] for r in kept.select("score").distinct().collect()} == {"s"}
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_rare_and_inflected_insults_are_found(spark):
    r = random.Random(6)
    # Made-up words; "blarg" stands for an insult that takes a new ending each time.
    def text(toxic: bool) -> str:
        words = ["".join(r.choices("aeiourstln", k=5)) for _ in range(60)]
        return " ".join([*words, *("blarg" + "".join(r.choices("aeiourstln", k=4)) for _ in range(2 * toxic))])

    rows = [(i, 1, int(i % 12 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([(i, text(bool(t))) for i, _, t in rows], "doc_id long, text string")
    found = predict_toxicity(docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int")).where("held_out").collect()
    toxic = [r["predicted"] for r in found if r["doc_id"] % 12 == 0]
    others = [r["predicted"] for r in found if r["doc_id"] % 12]
    assert len(toxic) > 20 and np.mean(toxic) >= 0.9 and np.mean(others) <= 0.03


def test_cut_keeps_recall_and_few_false_alarms():
    labels = np.repeat([1, 0], [100, 1000])
    apart = np.concatenate([np.linspace(0.2, 0.9, 100), np.linspace(0, 0.1, 1000)])
    cut = choose_cut(apart, labels)
    assert (apart[:100] > cut).sum() == 95 and not (apart[100:] > cut).any()
    mixed = np.concatenate([np.linspace(0, 1, 100), np.linspace(0, 0.5, 1000)])
    assert (mixed[100:] > choose_cut(mixed, labels)).sum() == 10
    assert choose_cut(apart[:100], labels[:100]) == 0.5
