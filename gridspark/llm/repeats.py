"""Removing passages that occur anywhere else in a corpus, byte for byte.

A byte goes if it lies in a string of 200 bytes that also begins elsewhere.
Strings that can meet are brought together first: among the short grams in
each string, the one of the least hash is its anchor, so equal strings have
equal anchors.  Neighbouring strings mostly share theirs and travel as one
segment, and only segments whose anchor occurs more than once travel at all.

Each shard of segments gets a suffix array, whose common prefixes tell equal
strings.  Shards that hold strings of the same anchors are merged by binary
search of one's strings among the other's.  Segments of equal content are
sent once, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.rolling import gram_hash, prefix_hash, run_hash
from gridspark.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 200
GRAM = 32
SHARD_SEGMENTS = 4000
_PLACE = np.uint64(32)


def segments(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of `length` bytes in a text into runs of one anchor.

    Returns the first and last start of each run, the anchor's hash and that
    of all the run's bytes.
    """
    prefix = prefix_hash(data)
    hashes = gram_hash(prefix, gram)[: len(data) - gram + 1]
    least = (hashes >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    anchor = (least[first] & np.uint64((1 << 32) - 1)).astype(np.int64)
    return first, last, hashes[anchor], run_hash(prefix, first, last + length)


class Shard:
    """The distinct strings of some segments, with how often each occurs."""

    def __init__(self, texts: list[bytes], copies: np.ndarray, length: int):
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(x) for x in texts])
        self.begins = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        whole = np.arange(len(data)) - self.begins[self.owner] <= sizes[self.owner] - length
        order = suffix_array(data)
        group = np.cumsum(common_prefixes(data, order, length) < length) - 1
        order, group = order[whole[order]], group[whole[order]]
        kinds, example, self.kind = np.unique(group, return_index=True, return_inverse=True)
        self.places = order
        self.counts = np.bincount(self.kind, copies[self.owner[order]], len(kinds)).astype(np.int64)
        # Strings are searched for by hash; both sides keep them in that order.
        self.hashes = run_hash(prefix_hash(data), order[example], order[example] + length)
        self.by_hash = np.argsort(self.hashes)

    def count_in(self, other: Shard) -> np.ndarray:
        """How often each of the strings occurs in another shard, by binary search."""
        ordered = other.hashes[other.by_hash]
        at = np.minimum(np.searchsorted(ordered, self.hashes), max(0, len(ordered) - 1))
        return np.where(ordered[at] == self.hashes, other.counts[other.by_hash[at]], 0) if len(ordered) else np.zeros(len(self.hashes), np.int64)

    def repeated(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of strings that occur more than once: segment, first and last start in it."""
        places = np.sort(self.places[counts[self.kind] > 1])
        owner = self.owner[places]
        cut = np.concatenate([[True], (places[1:] != places[:-1] + 1) | (owner[1:] != owner[:-1])])[: len(places)]
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(places))[: len(first)] - 1
        return owner[first], places[first] - self.begins[owner[first]], places[last] - self.begins[owner[first]]


def _distinct(docs: DataFrame) -> DataFrame:
    """Each text once: text_key, text and its number of copies."""
    return docs.select(tables.text_key().alias("text_key"), tables.whole_text().alias("text")).groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def _shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments whose anchor occurs more than once: text_key, first, last, anchor, content and copies."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "place", "anchor", "content", "copies"]
        for batch in batches:
            for key, text, copies in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "copies")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) >= length:
                    first, last, anchor, content = segments(data, length)
                    columns = [np.full(len(first), key), first << 16 | (last - first), anchor.view(np.int64), content.view(np.int64), np.full(len(first), copies)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    found = texts.mapInArrow(cut, "text_key long, place long, anchor long, content long, copies long")
    shared = found.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return found.join(shared, "anchor")


def _repeated_runs(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Find the repeated strings in every distinct segment: anchor, content and runs of starts in it."""
    kinds = shared.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_key", "place")).alias("at"))
    parts = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_SEGMENTS).cast("int").alias("parts"))
    placed = kinds.join(parts, "anchor").select("anchor", "content", "copies", "at.*", "parts")
    size = F.shiftrightunsigned("place", 16)
    bytes_ = F.encode("text", "utf-8").substr(size.cast("int") + 1, (F.col("place").bitwiseAND(0xFFFF) + length).cast("int"))
    own = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    shards = max(1, -(-shared.count() // (4 * SHARD_SEGMENTS)))
    dealt = (
        placed.join(texts.select("text_key", "text"), "text_key")
        .select("anchor", "content", "copies", own.alias("own"), "parts", bytes_.alias("data"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "anchor", "content", "copies", "data")
    )

    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("content")
        built, ranges = [], [(at, block.slice(at, SHARD_SEGMENTS)) for at in range(0, len(block), SHARD_SEGMENTS)]
        for _, part in ranges:
            built.append(Shard(part.column("data").to_pylist(), part.column("copies").to_numpy(), length))
        anchor, content = block.column("anchor").to_numpy(), block.column("content").to_numpy()
        out = []
        for (at, _), shard in zip(ranges, built, strict=True):
            counts = shard.counts + sum(shard.count_in(other) for other in built if other is not shard)
            owner, first, last = shard.repeated(counts)
            out.append((anchor[at + owner], content[at + owner], first, last))
        return pa.table(dict(zip(["anchor", "content", "first", "last"], map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = dealt.groupBy("shard", "i", "j").applyInArrow(search, "anchor long, content long, first long, last long")
    # An anchor's segments may have met in several tasks; each segment gets one row.
    return found.groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("found"))


def _removed(texts: DataFrame, length: int) -> DataFrame:
    """Per distinct text: text_key, text and the repeated runs as arrays of (first, last) starts."""
    shared = tables.staged(_shared_segments(texts, length))
    runs = _repeated_runs(texts, shared, length)
    start = F.shiftrightunsigned("place", 16)
    here = F.transform("found", lambda r: F.struct((start + r["first"]).alias("first"), (start + r["last"]).alias("last")))
    spans = shared.join(runs, ["anchor", "content"]).groupBy("text_key").agg(F.flatten(F.collect_list(here)).alias("runs"))
    return texts.select("text_key", "text").join(spans, "text_key", "left")


def _cut(data: bytes, runs: list[dict] | None, length: int) -> tuple[list[bytes], int]:
    """What is left of a text, and the number of stretches removed."""
    left, at, spans = [], 0, 0
    for run in sorted(runs or [], key=lambda r: r["first"]):
        if run["first"] > at or not spans:
            left.append(data[at : run["first"]])
            spans += 1
        at = max(at, run["last"] + length)
    return [*left, data[at:]], spans


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, how many of them are repeated, in how many stretches, and a digest of the rest.

    Null and empty texts, and texts shorter than `length`, lose nothing.
    Equal rows are documents of their own and so repeat each other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "runs")), strict=True):
                data = text.encode()
                left, spans = _cut(data, runs, length)
                kept = b"".join(left)
                rows.append((key, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _removed(_distinct(docs), length).mapInArrow(digest, "text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return docs.select("doc_id", tables.text_key().alias("text_key")).join(found, "text_key").drop("text_key")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeated passages.

    Characters that lose some of their bytes go whole.  Rows, columns and
    texts without repeats stay as they are, null texts included.
    """

    key, short = tables.free_name(docs, "text_key"), tables.free_name(docs, "short")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(_cut(t.encode(), r, length)[0]).decode(errors="ignore") for t, r in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(texts, pa.string())], names=[key, short])

    found = _removed(_distinct(docs), length).where("runs is not null").mapInArrow(shorten, f"{key} long, {short} string")
    joined = docs.withColumn(key, tables.text_key()).join(found, key, "left")
    return joined.withColumn("text", F.coalesce(short, "text")).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of a corpus folder repeats."""
    return repeat_digests(tables.table(spark, folder, "documents"))
