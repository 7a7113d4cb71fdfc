"""Encoding, token store and packing against the tokenizer libraries, on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridspark.llm.byte_pairs import PATTERN, BytePairs, encode_texts, token_digests
from gridspark.llm.packing import pack_documents
from gridspark.llm.token_store import Codes, StoredTokens, TokenStore, blocks, manifest, read_tokens, token_checksums, write_tokens
from gridspark.llm.vocabulary import word_memory
from gridspark.llm.words import WordMemory

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for the tests: white space of all kinds, contractions, long runs, several scripts.
ODD = ["", " ", "  ", "a  b", " a", "a ", "\n a b", "a \n b", "a  b", "a᠎ b", "x　 y", "we'll 's don't", "a" * 3000, " " * 2000, "ab" * 1500, "é" * 501, "日本語" * 200, "<|endoftext|> x", "\x1c a", "a\x85 b"]


def texts() -> list[str]:
    r = random.Random(1)
    short = ["".join(r.choice("ab  e\n'st1,é ") for _ in range(r.randint(0, 60))) for _ in range(1500)]
    return ODD + short + ["".join(r.choice("aeth") for _ in range(r.randint(50, 400))) for _ in range(100)]


@pytest.fixture(scope="module")
def rows(spark):
    some = [(i, t, "x") for i, t in enumerate(texts()[:200])]
    return spark.createDataFrame([*some, (300, None, "x"), (300, "again", "x"), (None, "no id", "x")], "doc_id long, text string, ids string")


def reference(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_tree_encodes_like_the_library_and_decodes():
    pairs = BytePairs.from_file(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    memory = WordMemory(pairs.encode_parts, limit=500)
    for _ in range(2):
        for text, ids in zip(texts(), memory.encode(texts()), strict=True):
            assert array("I", library.encode_ordinary(text)).tobytes() == ids, text
            assert pairs.decode(memoryview(ids).cast("I")) == text.encode()


def test_vocabulary_encodes_like_whole_texts():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    whole = tokenizer.encode_batch(texts(), add_special_tokens=False)
    for text, ids, found in zip(texts(), word_memory(VOCABULARY).encode(texts()), whole, strict=True):
        assert array("I", found.ids).tobytes() == ids, text


def test_encoded_columns(spark, rows):
    found = encode_texts(rows, RANKS, decoded="bytes").collect()
    assert len(found) == 203 and all(bytes(r["bytes"]) == (r["text"] or "").encode() for r in found)
    assert token_digests(rows.limit(0), RANKS).count() == 0


def test_codes_give_any_token():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 65535, 65536, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    codes = Codes(Codes.pack(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert len(Codes(Codes.pack(ids[:0])).all()) == 0


def test_store_reads_back_in_order(spark, rows, tmp_path):
    write_tokens(rows, str(tmp_path / "tokens"), VOCABULARY)
    found = token_checksums(read_tokens(spark, str(tmp_path / "tokens"))).collect()
    expected = sorted(((d, reference(t) + [2]) for d, t, _ in rows.collect()), key=lambda x: (x[0] is not None, x[0]))
    found.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [d for d, _ in expected]
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in found) == sorted((d or -1, len(i), zlib.crc32(array("I", i).tobytes())) for d, i in expected)
    starts = np.cumsum([0, *(r["n_tokens"] for r in found)])
    assert [r["start"] for r in found] == starts[:-1].tolist()
    with pytest.raises(Exception, match="a store is written once"):
        write_tokens(rows.limit(1), str(tmp_path / "tokens"), VOCABULARY)
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == len(found)
    write_tokens(rows.limit(0), str(tmp_path / "none"), VOCABULARY)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_store_gives_any_token(spark, tmp_path, monkeypatch):
    path, r = str(tmp_path / "tokens"), np.random.default_rng(1)
    documents = [r.choice([0, 7, 256, 70_000, 2**32 - 1], n).astype("<u4") for n in (300_000, 300_000, 0, 50_000, 150_000, 3, 200_000, 0)]
    spark.dataSource.register(TokenStore)
    stored = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(documents)], "doc_id long, ids binary")
    stored.repartitionByRange(2, "doc_id").sortWithinPartitions("doc_id").write.format("token_store").mode("append").save(path)
    shards = manifest(path)
    assert len(shards) == 2 and max(sum(1 for _ in blocks(path, s["file"])) for s in shards) == 2
    monkeypatch.setattr(Codes, "all", None)  # a lookup decodes no block
    tokens, whole = StoredTokens(path), np.concatenate(documents)
    edges = [x for s in shards for x in (s["start"], s["start"] + s["tokens"] - 1)]
    places = [*edges, *range(599_990, 600_010), *r.integers(0, len(whole), 300).tolist()]
    assert len(tokens) == len(whole) and [tokens[i] for i in places] == whole[places].tolist()
    with pytest.raises(IndexError):
        tokens[len(whole)]


def test_packing_loses_and_pads_nothing(spark, rows):
    unique = rows.where("doc_id < 300")
    ids = {d: reference(t) + [0] for d, t, _ in unique.collect()}
    packed = pack_documents(unique, VOCABULARY).toPandas()
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        assert pieces.length.sum() == len(ids[doc_id]) == pieces.doc_tokens.iloc[0]
        assert pieces.start.tolist() == np.cumsum([0, *pieces.length])[:-1].tolist()
        assert [zlib.crc32(array("I", ids[doc_id][a : a + n]).tobytes()) for a, n in zip(pieces.start, pieces.length, strict=True)] == pieces.ids_crc32.tolist()
        assert b"".join(pieces.ids) == array("I", ids[doc_id]).tobytes()
    assert packed.doc_id.nunique() == len(ids)
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        size = int(pieces.length.sum())
        assert size <= 1024 and size & (size - 1) == 0
        assert pieces.offset.tolist() == np.cumsum([0, *pieces.length])[:-1].tolist()
    assert pack_documents(rows, VOCABULARY).agg({"length": "sum"}).first()[0] == sum(len(reference(t)) + 1 for _, t, _ in rows.collect())
    assert pack_documents(rows.limit(0), VOCABULARY).count() == 0
