"""Packing documents into fixed-length training sequences without padding.

Context lengths form tiers: the longest window and its halves down to the
shortest.  Each document gives as many of the longest windows as it fills; its
remainder is routed to the shortest tier that holds it.  Every tier is packed,
longest first: what a window leaves open is filled with the best fitting
pieces of shorter tiers, and the last gap with part of one.  Windows of each
tier are then dealt to step groups of equal token counts.

Packing needs no shuffle: each task packs the documents it reads, in rounds
of bounded size.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridspark.llm import tables
from gridspark.llm.vocabulary import word_memory
from gridspark.llm.words import CHUNK_ROWS

WINDOW = 1024
SHORTEST = 64
STEP_TOKENS = 1 << 16
ROUND = 512

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step_id long, ids binary"
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
ARROW = {"tier": pa.int32(), "ids": pa.binary()}


class Packer:
    """Packs pieces of (length, number, doc_id, start, ids, document length) into windows."""

    def __init__(self, window: int, shortest: int, step_tokens: int, first_id: int):
        self.window, self.step_tokens = window, step_tokens
        self.tiers = [window]
        while self.tiers[-1] % 2 == 0 and self.tiers[-1] // 2 >= shortest:
            self.tiers.append(self.tiers[-1] // 2)
        self.next_id = self.first_id = first_id
        self.dealt = dict.fromkeys(self.tiers, 0)
        self.waiting: list[tuple] = []  # by length
        self.number = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut a document: full windows are written at once, the remainder waits for its tier."""
        tokens = len(ids) // 4
        full = tokens - tokens % self.window
        for start in range(0, full, self.window):
            self._write(self.window, [(self.window, 0, doc_id, start, ids[4 * start : 4 * (start + self.window)], tokens)])
        if tokens > full:
            self._wait(doc_id, full, ids[4 * full :], tokens)

    def _wait(self, doc_id: int | None, start: int, ids: bytes, tokens: int) -> None:
        self.number += 1
        insort(self.waiting, (len(ids) // 4, self.number, doc_id, start, ids, tokens), key=lambda p: p[:2])

    def _write(self, length: int, pieces: list[tuple]) -> None:
        tier = min((t for t in self.tiers if t >= length), default=self.window)
        step = (self.tiers.index(tier) << 32) + self.dealt[tier] // self.step_tokens
        self.dealt[tier] += tier
        offset = 0
        for size, _, doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, size, zlib.crc32(ids), tokens, self.next_id, offset, tier, self.first_id + step, ids))
            offset += size
        self.next_id += 1

    def _fill(self, room: int, pieces: list[tuple]) -> None:
        """Fill a window from the waiting pieces: best fit first, then part of the shortest that is too long."""
        while room and self.waiting:
            at = bisect_right(self.waiting, room, key=lambda p: p[0]) - 1
            if at >= 0:
                pieces.append(self.waiting.pop(at))
                room -= pieces[-1][0]
            else:
                size, number, doc_id, start, ids, tokens = self.waiting.pop(0)
                pieces.append((room, number, doc_id, start, ids[: 4 * room], tokens))
                self._wait(doc_id, start + room, ids[4 * room :], tokens)
                room = 0

    def pack(self, last: bool = False) -> list[tuple]:
        """Pack the waiting pieces, tier by tier; unless it is the last call, keep a window's worth back."""
        pieces: list[tuple]
        left = sum(p[0] for p in self.waiting)
        for tier in self.tiers:
            # A tier's own pieces are longer than half of it; shorter ones only fill its gaps.
            while self.waiting and left >= (tier if last else self.window) and self.waiting[-1][0] > (tier // 2 if tier > self.tiers[-1] else 0):
                pieces = []
                self._fill(tier, pieces)
                self._write(tier, pieces)
                left -= tier
        while last and left:  # fewer tokens than the shortest tier, or too few for their own: powers of two need no padding
            size = min(self.window, 1 << (left.bit_length() - 1))
            pieces = []
            self._fill(size, pieces)
            self._write(size, pieces)
            left -= size
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = WINDOW, shortest: int = SHORTEST, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Encode every whole text, end each document with `end_id`, and pack all into sequences of at most `window` tokens.

    Returns a row per piece: doc_id, where it starts in its document, its
    length and checksum, the document's length, the sequence and the offset
    there, the sequence's tier, its step group, and the piece's ids as
    little-endian unsigned 32-bit integers.  Each token lies in exactly
    one piece.  Null and empty texts hold the end id alone; rows with a null
    or repeated doc_id are packed like any other.  Other columns are not read.
    """
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        memory = word_memory(vocabulary)
        packer = Packer(window, shortest, step_tokens, TaskContext.get().partitionId() << 40)

        def out(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(x, ARROW.get(n, pa.int64())) for n, x in zip(NAMES, zip(*rows[at : at + 1000]), strict=True)], names=NAMES)

        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                for i, (doc_id, ids) in enumerate(zip(batch.column("doc_id").to_pylist(), memory.encode(texts), strict=True), 1):
                    packer.add(doc_id, ids + end)
                    if i % ROUND == 0 or i == len(texts):
                        yield from out(packer.pack())
        yield from out(packer.pack(last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the parts of all documents of a corpus folder lie in packed sequences."""
    return pack_documents(tables.table(spark, folder, "documents"), tables.tokenizer_file("byte_bpe_50k.json")).drop("ids")
