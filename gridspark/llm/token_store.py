"""Token ids in files that give any token without decoding a block.

Ids are stored as directly addressable codes: each id is cut into chunks of 8
bits; the first level holds the lowest chunk of every id, the next level the
next chunk of those ids that have one, and so on.  A bitmap per level marks
the ids that go on, and a directory of counts turns a position on one level
into the position on the next.  A lookup therefore reads one chunk per level
and the few bytes that lead to the next, wherever the token lies.  A footer in
each shard says where its blocks of codes begin and with which token.

A store is a folder of shard files in ascending doc_id order, with a manifest
that says at which token of the corpus each shard begins.  It is a Spark data
source: tasks write shards under names of their own, and the manifest, written
when all tasks have succeeded, names those that count, so retried or lost
tasks leave nothing that a reader would see.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from gridspark.llm import tables
from gridspark.llm.vocabulary import word_memory
from gridspark.llm.words import CHUNK_ROWS

LEVELS = 4
RANK_STEP = 512  # ids between two entries of a rank directory
BLOCK_TOKENS = 1 << 19
MANIFEST = "manifest.json"


def code_at(read: Callable[[int, int], bytes | memoryview], i: int) -> int:
    """The id at position `i` of packed codes; `read` gives so many bytes from an offset in them."""
    value, at = 0, 8 * LEVELS
    for level, n in enumerate(struct.unpack(f"<{LEVELS}Q", read(0, at))):
        bits_at = at + n
        ranks_at = bits_at + -(-n // 8)
        value |= read(at + i, 1)[0] << 8 * level
        step, within = divmod(i, RANK_STEP)
        bits = np.unpackbits(np.frombuffer(read(bits_at + step * RANK_STEP // 8, within // 8 + 1), np.uint8), bitorder="little")
        if not bits[within]:
            break
        i = int.from_bytes(read(ranks_at + 4 * step, 4), "little") + int(bits[:within].sum())
        at = ranks_at + 4 * -(-n // RANK_STEP)
    return value


class Codes:
    """A sequence of unsigned 32-bit ids as directly addressable codes over a buffer."""

    def __init__(self, buffer: bytes | memoryview):
        self.view = view = memoryview(buffer)
        sizes = struct.unpack_from(f"<{LEVELS}Q", view)
        at = 8 * LEVELS
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for n in sizes:
            chunks = np.frombuffer(view, np.uint8, n, at)
            at += n
            bits = np.frombuffer(view, np.uint8, -(-n // 8), at)
            at += len(bits) + 4 * -(-n // RANK_STEP)
            self.levels.append((chunks, bits))

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        """Write ids level by level."""
        sizes, out, rest = [], [], ids.astype(np.uint32, copy=False)
        for _ in range(LEVELS):
            more = rest > 255
            ones = np.add.reduceat(more, np.arange(0, len(rest), RANK_STEP), dtype=np.int64) if len(rest) else np.zeros(0, np.int64)
            sizes.append(len(rest))
            out += [rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), (np.cumsum(ones) - ones).astype("<u4").tobytes()]
            rest = rest[more] >> 8
        return b"".join([struct.pack(f"<{LEVELS}Q", *sizes), *out])

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        return code_at(lambda at, size: self.view[at : at + size], i)

    def all(self) -> np.ndarray:
        """Every id, decoded level by level."""
        out = self.levels[0][0].astype("<u4")
        where = np.arange(len(out))
        for level in range(1, LEVELS):
            chunks, bits = self.levels[level - 1]
            where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
            if not len(where):
                break
            out[where] |= self.levels[level][0].astype("<u4") << np.uint32(8 * level)
        return out


@dataclass
class Written(WriterCommitMessage):
    """One shard: its place in the order, its file and what it holds."""

    order: int
    file: str
    docs: int
    tokens: int


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1) if path.startswith("file:") else f"file://{path}")


class TokenStore(DataSource):
    """Data source `token_store`: rows of (doc_id, ids) in ascending doc_id order, partition by partition."""

    @classmethod
    def name(cls) -> str:
        return "token_store"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return ShardWriter(self.options["path"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return ShardReader(self.options["path"])


class ShardWriter(DataSourceArrowWriter):
    """Writes each partition as one shard: blocks of codes, each behind its documents' ids and ends, and a footer.

    The footer is an empty block's head, the offset and first token of each
    block's codes, and the number of blocks.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        from pyspark import TaskContext

        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        docs, tokens, held, index = 0, 0, [], []
        with store.open_output_stream(f"{folder}/{name}") as out:

            def flush() -> None:
                ids = np.concatenate([np.frombuffer(x, "<u4") for _, x in held])
                codes = Codes.pack(ids)
                keys = np.array([k or 0 for k, _ in held], "<i8")
                nulls = np.array([k is None for k, _ in held], np.uint8)
                ends = np.cumsum([len(x) // 4 for _, x in held]).astype("<i8")
                head = struct.pack("<QQ", len(held), len(codes)) + keys.tobytes() + nulls.tobytes() + ends.tobytes()
                index.append((out.tell() + len(head), tokens - len(ids)))
                out.write(head + codes)
                held.clear()

            waiting = 0
            for batch in iterator:
                for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                    held.append((key, ids))
                    docs, tokens, waiting = docs + 1, tokens + len(ids) // 4, waiting + len(ids) // 4
                    if waiting >= BLOCK_TOKENS:
                        flush()
                        waiting = 0
            if held:
                flush()
            out.write(struct.pack("<QQ", 0, 0) + np.array(index, "<u8").tobytes() + struct.pack("<Q", len(index)))
        return Written(TaskContext.get().partitionId(), name, docs, tokens)

    def commit(self, messages: Sequence[WriterCommitMessage | None]) -> None:
        store, folder = _open(self.path)
        if store.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound:
            raise FileExistsError(f"{self.path} holds a token store already; a store is written once")
        shards, start = [], 0
        for shard in sorted((m for m in messages if isinstance(m, Written)), key=lambda m: m.order):
            if shard.docs:
                shards.append({"file": shard.file, "start": start, "docs": shard.docs, "tokens": shard.tokens})
                start += shard.tokens
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps(shards).encode())

    def abort(self, messages: Sequence[WriterCommitMessage | None]) -> None:
        """Without a manifest nothing of the store is visible, so nothing needs undoing."""


@dataclass
class Shard(InputPartition):
    """One shard to read, and the corpus tokens before it."""

    file: str
    start: int


class ShardReader(DataSourceReader):
    """Reads shards back, one task each."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Shard]:
        return [Shard(s["file"], s["start"]) for s in manifest(self.path)] or [Shard("", 0)]

    def read(self, partition: Shard) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        start = partition.start
        for keys, ends, codes in blocks(self.path, partition.file) if partition.file else ():
            ids, ends = codes.all().tobytes(), np.concatenate([[0], ends])
            for at in range(0, len(keys), 1000):
                spans = ends[at : at + 1001]
                values = [ids[4 * a : 4 * b] for a, b in zip(spans, spans[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + 1000], pa.int64()), pa.array(spans[:-1] + start, pa.int64()), pa.array(values, pa.binary())], names=names)
            start += int(ends[-1])


def manifest(path: str) -> list[dict]:
    """The shards of a store in order: file, first corpus token, documents and tokens."""
    store, folder = _open(path)
    with store.open_input_stream(f"{folder}/{MANIFEST}") as data:
        return json.loads(data.read())


def blocks(path: str, file: str) -> Iterator[tuple[list[int | None], np.ndarray, Codes]]:
    """The blocks of a shard: documents, the end of each in tokens, and the codes."""
    store, folder = _open(path)
    with store.open_input_stream(f"{folder}/{file}") as data:
        while (head := struct.unpack("<QQ", data.read(16)))[0]:
            n, size = head
            keys = np.frombuffer(data.read(8 * n), "<i8").tolist()
            nulls = data.read(n)
            ends = np.frombuffer(data.read(8 * n), "<i8")
            yield [None if x else k for k, x in zip(keys, nulls, strict=True)], ends, Codes(data.read(size))


class StoredTokens:
    """The tokens of a store by their place in the corpus: `StoredTokens(path)[i]` reads a few bytes of one shard."""

    def __init__(self, path: str):
        self.store, self.folder = _open(path)
        self.shards = manifest(path)
        self.starts = [s["start"] for s in self.shards]
        self.indexes: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return self.starts[-1] + self.shards[-1]["tokens"] if self.shards else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        shard = self.shards[bisect_right(self.starts, i) - 1]
        i -= shard["start"]
        with self.store.open_input_file(f"{self.folder}/{shard['file']}") as data:
            if shard["file"] not in self.indexes:
                end = data.size() - 8
                size = 16 * int.from_bytes(data.read_at(8, end), "little")
                self.indexes[shard["file"]] = np.frombuffer(data.read_at(size, end - size), "<u8").reshape(-1, 2).astype(np.int64)
            index = self.indexes[shard["file"]]
            codes, first = index[np.searchsorted(index[:, 1], i, "right") - 1].tolist()
            return code_at(lambda at, size: data.read_at(size, codes + at), i - first)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = 2) -> None:
    """Encode every whole text, end each document with `end_id`, and store all in ascending doc_id order.

    Null and empty texts hold the end id alone.  Rows with a null doc_id come
    first; repeated doc_ids are ordered by their text.  Other columns are not
    read.  The folder must be one that all executors reach, and may not hold a
    store already.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                ids = [x + end for x in memory.encode([x or "" for x in batch.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    order = [F.col("doc_id"), F.col("copy")]
    rows = docs.select("doc_id", "text", tables.text_key().alias("copy")).repartitionByRange(*order).sortWithinPartitions(*order)
    docs.sparkSession.dataSource.register(TokenStore)
    rows.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary").write.format("token_store").mode("append").save(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, the corpus tokens before it, and its ids."""
    spark.dataSource.register(TokenStore)
    return spark.read.format("token_store").load(path)


def token_checksums(stored: DataFrame) -> DataFrame:
    """Per document: where it starts, how many tokens it has, and a checksum of its ids."""
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store in the shared folder, and check what reads back."""
    path = f"{tables.shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(tables.table(spark, folder, "documents"), path, tables.tokenizer_file("byte_bpe_50k.json"))
    return token_checksums(read_tokens(spark, path))
