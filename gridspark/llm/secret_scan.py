"""Finding credentials in texts with one automaton for all rules.

All rules are scanned in one pass over the bytes, from the end of each text,
which marks every place where a match of a rule begins.  Matches are then
taken from the left without overlaps, each as long as it can be, by running
the rule's own automaton from those places alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from gridspark.llm import tables
from gridspark.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression for what leads to it, one for itself, and the fewest characters of the latter."""

    kind: str
    lead: str
    secret: str
    least: int = 1
    ignore_case: bool = False


#: Assigned passwords and tokens, access key ids and long hexadecimal keys.
BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12, True),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", "", r"[0-9a-f]+", 16),
)
#: Tokens and keys that say by their form what they are.
MORE = (
    Rule("github", "", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("pem", "", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\x0D\x0A]+-----END ([A-Z]+ )?PRIVATE KEY-----"),
)
RULES = BASE + MORE
JOINED_BYTES = 1 << 22
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


class Scanner:
    """The rules, compiled."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        # A run of one class of bytes would begin a match at each of its bytes, so its least length is part of the scan.
        runs = [not r.lead and r.secret.startswith("[") and r.secret.endswith("]+") for r in rules]
        scanned = [f"{r.secret[:-1]}{{{r.least},}}" if run else r.lead + r.secret for r, run in zip(rules, runs, strict=True)]
        self.begins = Automaton([(x, r.ignore_case) for x, r in zip(scanned, rules, strict=True)], anywhere=True, backwards=True)
        self.whole = [Automaton([(r.lead + r.secret, r.ignore_case)], anywhere=False, backwards=False) for r in rules]
        self.lead = [Automaton([(r.lead, r.ignore_case)], anywhere=False, backwards=False) if r.lead else None for r in rules]

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Per text: (start, rule number, end) in characters, by start and rule."""
        out: list[list[tuple[int, int, int]]] = []
        encoded = [t.encode() for t in texts]
        at = 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(encoded[end]) < JOINED_BYTES):
                size += len(encoded[end])
                end += 1
            out += self._joined(texts[at:end], encoded[at:end])
            at = end
        return out

    def _joined(self, texts: list[str], encoded: list[bytes]) -> list[list[tuple[int, int, int]]]:
        # 0xFF is in no text and no rule, so no match reaches from one text into the next.
        joined = np.frombuffer(b"\xff".join(encoded), np.uint8)
        begins = self.begins.scan(joined[::-1])[::-1]
        hits = np.flatnonzero(begins)
        edges = np.cumsum([0, *(len(x) + 1 for x in encoded)])
        owners = np.searchsorted(edges, hits, "right") - 1
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, rule in enumerate(self.rules):
            mine = (begins[hits] >> number & 1).astype(bool)
            owner, past = -1, 0
            for doc, start in zip(owners[mine].tolist(), (hits[mine] - edges[owners[mine]]).tolist(), strict=True):
                if doc != owner:
                    owner, past = doc, 0
                if start < past:
                    continue
                past = self.whole[number].longest(encoded[doc], start)
                lead = self.lead[number].longest(encoded[doc], start) if rule.lead else start
                if past - lead >= rule.least:
                    found[doc].append((start, number, past))
        for doc, spans in enumerate(found):
            spans.sort()
            if spans and not texts[doc].isascii():
                before = np.concatenate([[0], np.cumsum(np.frombuffer(encoded[doc], np.uint8) & 0xC0 != 0x80)])
                found[doc] = [(int(before[a]), number, int(before[b])) for a, number, b in spans]
        return found


@lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _by_text(rules: tuple[Rule, ...], batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str | None], list[list[tuple[int, int, int]]]]]:
    for at in range(0, batch.num_rows, 1000):
        part = batch.slice(at, 1000)
        texts = part.column(column).to_pylist()
        yield part, texts, _scanner(rules).spans([x or "" for x in texts])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `secrets`: an array of (kind, start, end) per text, in characters, end exclusive, by start and rule order.

    Matches of one rule never overlap; those of different rules may.  Null and
    empty texts have none.  Every other column is kept; one named `secrets` is
    replaced.
    """
    kept = docs.drop("secrets") if text != "secrets" else docs
    schema = StructType([*kept.schema.fields, StructField("secrets", ArrayType(SPAN))])
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part, _, found in _by_text(rules, whole, text):
                spans = [[{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in x] for x in found]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, pa.list_(item))], names=schema.names)

    return kept.mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by `mark`; overlapping ones by a single mark.

    Documents, columns and texts without secrets stay as they are, null texts included.
    """

    def replaced(value: str, spans: list[tuple[int, int, int]]) -> str:
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part, texts, found in _by_text(rules, whole, text):
                clean = pa.array([replaced(x, spans) if spans else x for x, spans in zip(texts, found, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([clean if n == text else part.column(n) for n in part.schema.names], names=part.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets of every document."""
    found = find_secrets(tables.table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [r.kind for r in BASE]
    of_base = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(joined(of_base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
