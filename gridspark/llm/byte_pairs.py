"""Byte-level BPE encoding and decoding as a tree reduction.

Each match of the split pattern is halved until the halves are short, the
short ones are merged directly, and neighbours are joined on the way up.  Two
encodings are joined by encoding the bytes around their border anew, in a
window that grows until the tokens outside it provably stay: a sequence of
tokens is the encoding of its bytes exactly when every two neighbours are the
encoding of theirs, so it is enough that the window's outer tokens and the
tokens next to it form such pairs.  Decoding joins the tokens' bytes up the
same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from gridspark.llm import tables
from gridspark.llm.words import CHUNK_ROWS, WordMemory

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REPEATING = 10  # runs shorter than this recur in many words and are remembered
RUN = 4096


class BytePairs:
    """A vocabulary of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(PATTERN).findall
        self._stays: dict[tuple[int, int], bool] = {}
        self._merged = lru_cache(1 << 17)(self._merge)
        self._half = lru_cache(1 << 18)(self._tree)

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        parts: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        if len(parts) <= 24:
            none = len(self.ranks)
            found = [ranks.get(data[i : i + 2], none) for i in range(len(parts) - 1)]
            while found and (best := min(found)) < none:
                i = found.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del found[i]
                if i < len(found):
                    found[i] = ranks.get(parts[i] + parts[i + 1], none)
                if i:
                    found[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            return tuple([ranks[p] for p in parts])
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
                if (wider := both + parts[after[j]]) in ranks:
                    heapq.heappush(heap, (ranks[wider], i, wider))
            if before[i] >= 0 and (wider := parts[before[i]] + both) in ranks:
                heapq.heappush(heap, (ranks[wider], before[i], wider))
        return tuple([ranks[p] for p in parts if p is not None])

    def _pair_stays(self, left: int, right: int) -> bool:
        known = self._stays.get((left, right))
        if known is None:
            if len(self._stays) > 1 << 19:
                self._stays.clear()
            known = self._stays[left, right] = self._merged(self.tokens[left] + self.tokens[right]) == (left, right)
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the bytes of two encodings put together."""
        if not left or not right or self._pair_stays(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            data = b"".join([self.tokens[t] for t in left[-i:] + right[:j]])
            window = self._merged(data) if len(data) <= 64 else self._merge(data)
            left_stays = i >= len(left) or self._pair_stays(left[-i - 1], window[0])
            right_stays = j >= len(right) or self._pair_stays(window[-1], right[j])
            if left_stays and right_stays:
                return left[:-i] + window + right[j:]
            i, j = i if left_stays else min(2 * i, len(left)), j if right_stays else min(2 * j, len(right))

    def _tree(self, data: bytes) -> tuple[int, ...]:
        half = len(data) // 2
        if not half:
            return self._merge(data)
        encode = self._half if half < REPEATING else self._tree
        return self.join(encode(data[:half]), encode(data[half:]))

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        """Encode one match of the split pattern."""
        if data in self.ranks:
            return (self.ranks[data],)
        return self._tree(data)

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of each string as little-endian unsigned 32-bit integers."""
        for part in parts:
            yield array("I", [t for piece in self._split(part) for t in self.encode_piece(piece.encode())]).tobytes()

    def decode(self, ids: memoryview | array) -> bytes:
        """Concatenate the tokens' bytes up a tree of runs."""
        if len(ids) <= RUN:
            return b"".join([self.tokens[t] for t in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[BytePairs, WordMemory]:
    pairs = BytePairs.from_file(path)
    return pairs, WordMemory(pairs.encode_parts)


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add each whole text's ids as binary (little-endian unsigned 32-bit), and the bytes they decode to.

    Null and empty texts have no ids.  Every other column is kept; columns
    named like the added ones are replaced.
    """
    from pyspark.sql.types import BinaryType, StructField, StructType

    added = [x for x in (ids, decoded) if x]
    kept = docs.drop(*[x for x in added if x != text])
    schema = StructType([*kept.schema.fields, *(StructField(x, BinaryType()) for x in added)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, memory = _loaded(ranks_file)
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                found = memory.encode([x or "" for x in batch.column(text).to_pylist()])
                columns = [*batch.columns, pa.array(found, pa.binary())]
                if decoded:
                    columns.append(pa.array([pairs.decode(memoryview(x).cast("I")) for x in found], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes they decode to.

    The digests are taken where the text is encoded, so neither ids nor
    decoded bytes leave the task.  Null and empty texts have 0 tokens.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, memory = _loaded(ranks_file)
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                found = memory.encode([x or "" for x in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(x) // 4 for x in found], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in found]),
                        pa.array([hashlib.sha256(pairs.decode(memoryview(x).cast("I"))).hexdigest() for x in found]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every document through the byte-level vocabulary."""
    return token_digests(tables.table(spark, folder, "documents"), tables.tokenizer_file("byte_bpe_50k.tiktoken"))
