"""The whole pipeline over a small corpus folder: what it keeps, cuts, hides and packs."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    """Made-up words; junk has signs between words, and one text has a made-up credential."""
    r = random.Random(3)
    word = lambda: "".join(r.choices("aeiourstln", k=r.randint(3, 7)))
    prose = lambda n=80: " ".join(word() for _ in range(n))
    passage = prose(60)
    rows = [(i, prose() if i % 4 else " ".join(f"{word()}$$$" for _ in range(80))) for i in range(400)]
    rows += [(1000 + i, rows[1][1]) for i in range(5)]
    rows += [(2000 + i, f"{prose()} {passage} {prose()}") for i in range(3)]
    rows += [(3000, f"{prose()} password=abcdefghijkl0123 {prose()}"), (3001, None), (3002, "")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {d: tokenizer.decode(np.frombuffer(b"".join(p.ids), "<u4")[:-1].tolist()) for d, p in found.groupby("doc_id")}
    good = {i: t for i, t in rows if 0 < i < 400 and i % 4}
    assert {k: v for k, v in texts.items() if k < 2000} == good
    assert [passage in texts[2000 + i] for i in range(3)] == [False] * 3
    assert "[secret]" in texts[3000] and "abcdefghijkl0123" not in texts[3000]
    for _, pieces in found.groupby("sequence_id"):
        assert sum(map(len, pieces.ids)) == 4 * pieces.length.sum() <= 4096
