"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import vector_search
from gridspark.llm.bit_slices import top_rows
from gridspark.llm.hamming_index import nearest
from gridspark.llm.vector_search import as_matrix, every, usable


def brute(rows: dict[int, np.ndarray], k: int) -> dict[int, list[tuple]]:
    return {q: sorted(((-float(v @ w), i) for i, w in rows.items() if i != q))[:k] for q, v in rows.items() if q % 20 == 0}


def found(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((-float(r["score"]), r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_bit_sliced_top_rows_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 9)
    whole = np.random.default_rng(1).integers(-9, 9, (400, 7)).astype(float)  # many ties
    whole[3] = 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<double>")
    assert found(top_rows(df, every(df, 20), 20)) == brute(dict(enumerate(whole)), 20)
    few = df.where("vec_id < 5")
    assert found(top_rows(few, every(few, 20), 20)) == brute(dict(enumerate(whole[:5])), 20)
    assert top_rows(df.limit(0), df.limit(0), 20).count() == 0


def test_nearest_neighbours_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    expected, got = brute(dict(enumerate(vectors)), 10), found(nearest(df, every(df, 20), 10))
    assert np.mean([len({i for _, i in expected[q]} & {i for _, i in got[q]}) / 10 for q in expected]) >= 0.9
    assert nearest(df.limit(0), df.limit(0), 10).count() == 0


def test_unusable_vectors(spark):
    rows = [(1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("-inf"), 1.0]), (4, None), (5, []), (6, [0.0, 1.0])]
    assert [r["vec_id"] for r in spark.createDataFrame(rows, "vec_id long, vector array<double>").where(usable("vector")).collect()] == [6]


def test_vectors_of_unequal_length_are_an_error():
    with pytest.raises(ValueError, match="differ in length"):
        as_matrix(pa.chunked_array([[[1.0, 2.0, 3.0], [4.0]]]))
