"""Encoding many texts by encoding each distinct word once.

Byte-level BPE vocabularies split a text by a pattern whose matches never
reach from a character that is not white space into a following space.  A text
may therefore be cut before every such space, and the parts encoded on their
own, without changing a single id.  Words repeat, so a bounded memory of
encoded parts saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=[^\s\u180e]) ")
_SPACES = frozenset(c for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e")
CHUNK_CHARACTERS = 1 << 23
CHUNK_ROWS = 2048  # what callers should encode at once: more texts share more words, and take more memory


class WordMemory:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering parts.

    `encode_parts` encodes a list of strings.  `encode_words` may be a faster
    way for strings that begin with a space and end in something else, which
    could as well be encoded as one text.  At most `limit` characters of parts
    are kept; the memory is then emptied and fills again.

    Texts are cut, and their ids put together, in Arrow arrays; Python only
    handles each distinct word of a chunk.
    """

    def __init__(self, encode_parts: Callable[[list[str]], Iterable[bytes]], encode_words: Callable[[list[str]], Iterable[bytes]] | None = None, limit: int = 10_000_000):
        self._encode_parts = encode_parts
        self._encode_words = encode_words or encode_parts
        self._limit = limit
        self._size = 0
        self._known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        out: list[bytes] = []
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > CHUNK_CHARACTERS or i == len(texts):
                out += self._encode_chunk(texts[start:i])
                start, size = i, 0
        return out

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        found = self._join(pc.split_pattern(pa.array(texts, pa.large_string()), " "))
        # White space before a space may belong to it; such texts are cut with care.
        odd = [i for i, ids in enumerate(found) if ids is None]
        if odd:
            again = self._join(pa.array([_CUT.split(texts[i]) for i in odd], pa.list_(pa.large_string())))
            for i, ids in zip(odd, again, strict=True):
                found[i] = ids
        if self._size > self._limit:
            self._known, self._size = {}, 0
        pa.default_memory_pool().release_unused()
        return found

    def _join(self, parts: pa.ListArray) -> list[bytes | None]:
        """Encode texts from their parts; None where a part ends in white space, though another follows."""
        starts = parts.offsets.to_numpy()
        first, last, n = starts[:-1], starts[1:] - 1, len(parts)
        flat = parts.flatten()
        coded = flat.dictionary_encode()
        index = coded.indices.to_numpy()
        inner = np.ones(len(index), bool)
        inner[first] = inner[last] = False
        used = np.unique(index[inner])
        words = coded.dictionary.take(pa.array(used)).to_pylist()
        self._learn(words)
        ids = [self._known[x] for x in words]

        # The first part of a text has no space before it, and the last may end in white space.
        heads, tails = flat.take(pa.array(first)).to_pylist(), flat.take(pa.array(last)).to_pylist()
        ends = list(self._encode_parts([*heads, *(f" {x}" if more else "" for x, more in zip(tails, first < last))]))
        place = np.zeros(len(coded.dictionary), np.int32)
        place[used] = np.arange(len(used))
        index = place[index]
        index[last] = len(used) + n + np.arange(n)
        index[first] = len(used) + np.arange(n)
        values = pa.array([*(x or b"" for x in ids), *ends], pa.large_binary())
        single = first == last
        whole = values.take(pa.array(index))
        cuts = np.frombuffer(whole.buffers()[1], np.int64)[starts].tolist() if len(whole) else [0]
        data = memoryview(whole.buffers()[2] or b"")

        loose = np.array([x is None for x in ids] + [x[-1:] in _SPACES for x in heads] + [False] * n, bool)[index]
        loose[first[single]] = False
        odd = np.add.reduceat(loose, first) > 0 if n else []
        return [None if bad else bytes(data[a:b]) for bad, a, b in zip(odd, cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Put new words into the memory; those that end in white space without ids."""
        new = [x for x in words if x not in self._known]
        whole = [x for x in new if x and x[-1] not in _SPACES]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(whole, self._encode_words([" " + x for x in whole]), strict=True))
        self._size += sum(map(len, new))
