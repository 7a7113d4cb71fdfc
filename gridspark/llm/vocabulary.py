"""Encoding texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.words import WordMemory

JOINED = 50


@lru_cache(maxsize=2)
def word_memory(path: str, limit: int = 10_000_000) -> WordMemory:
    """An encoder for a byte-level BPE file, kept for the life of the Python worker.

    It remembers words of `limit` characters in all.

    Texts get no special tokens, and the strings of special tokens in a text
    count as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(parts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(parts), 2000):
            for found in tokenizer.encode_batch_fast(parts[at : at + 2000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    # Each character of a byte-level token stands for one byte.
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: list[str]) -> Iterator[bytes]:
        joined = ["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        ids = array("I")
        for at in range(0, len(joined), 200):  # an encoded text takes far more memory than its ids
            for found in tokenizer.encode_batch_fast(joined[at : at + 200], add_special_tokens=False):
                ids.extend(found.ids)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        cuts = [0, *(4 * (np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, np.uint32)]), ends) + 1)).tolist()]
        data = ids.tobytes()
        return (data[a:b] for a, b in zip(cuts, cuts[1:]))

    return WordMemory(encode, encode_words, limit)
