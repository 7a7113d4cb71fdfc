"""Linear classifiers over hashed word n-grams, trained by follow-the-regularised-leader updates.

A word is a run of letters, of digits or of other signs.  A text's features
are its distinct words and pairs of neighbouring words, hashed to a fixed
number of slots; a text is scored by adding the weights of its slots.  On
request the beginnings of longer words count as words too, so that a word is
known again with endings that no training text had.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import tables
from gridspark.llm.rolling import mix, prefix_hash, run_hash

BITS = 20
HELD_OUT = 2
FOLDS = 4

_KINDS = np.full(256, 3, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1


def features(texts: list[str | None], starts: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of each text, text after text, and where each text's slots begin (one more entry than texts).

    `starts` are the lengths in bytes of the word beginnings that count as words.
    """
    data = np.frombuffer(b"\n".join([(x or "").encode() for x in texts]) + b"\n", np.uint8)
    kinds = _KINDS[data]
    cuts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    start = np.concatenate([[0], cuts])
    end = np.concatenate([cuts, [len(data)]])
    word = kinds[start] > 0
    start, end = start[word], end[word]
    edges = np.cumsum([0, *(len((x or "").encode()) + 1 for x in texts)])
    owner = np.searchsorted(edges, start, "right").astype(np.uint64) - np.uint64(1)
    prefixes = prefix_hash(data)
    one = run_hash(prefixes, start, end)
    same = owner[1:] == owner[:-1]
    two = mix(one[:-1] * np.uint64(3) + one[1:])[same]
    shift = np.uint64(64 - BITS)
    found = [owner << np.uint64(BITS) | one >> shift, owner[1:][same] << np.uint64(BITS) | two >> shift]
    for length in starts:
        longer = end - start > length
        found.append(owner[longer] << np.uint64(BITS) | run_hash(prefixes, start[longer], start[longer] + length) >> shift)
    slots = np.unique(np.concatenate(found))
    bounds = np.searchsorted(slots, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (slots & np.uint64((1 << BITS) - 1)).astype(np.uint32), bounds


@dataclass
class Leader:
    """A logistic regression under follow-the-regularised-leader-proximal updates.

    `extra` more slots behind the hashed ones take real values, such as
    the probabilities of other classifiers.
    """

    extra: int = 0
    rate: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1 + self.extra)
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, rows: list[np.ndarray], labels: np.ndarray, values: np.ndarray, passes: int = 3) -> Leader:
        """Update on every row in order, some times over; `values` holds the extra slots' values by row."""
        tail = np.arange(1 << BITS, len(self.z))
        for _ in range(passes):
            for row, label, value in zip(rows, labels, values, strict=True):
                at = np.concatenate([row, tail])
                x = np.concatenate([np.ones(len(row) + 1), value])
                w = self.weights(at)
                slope = (probability(w @ x) - label) * x
                n = self.n[at]
                self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * w
                self.n[at] = n + slope * slope
        return self


def probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def score(weights: np.ndarray, slots: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Probability of each text: a sparse dot product with the weights."""
    total = np.concatenate([[0], np.cumsum(weights[slots], dtype=np.float64)])
    tail = weights[1 << BITS :]
    return probability(total[bounds[1:]] - total[bounds[:-1]] + tail[0] + values @ tail[1:])


@dataclass(frozen=True)
class Chain:
    """What a chain of classifiers has learnt: a row of weights per category, and above which probability the last one holds."""

    weights: np.ndarray
    starts: tuple[int, ...] = ()
    cut: float = 0.5


def train_chain(labelled: DataFrame, categories: list[str], starts: tuple[int, ...] = (), choose_cut: Callable[[np.ndarray, np.ndarray], float] | None = None) -> Chain:
    """Train one classifier per category, each also fed the probabilities of those before it.

    What later classifiers see of earlier ones while training are predictions
    for rows left out of the earlier one's training, as it will be for new
    texts.  `labelled` has doc_id, text and a 0/1 column per category (null:
    unknown) and must be a bounded sample, since one task learns from it.
    `choose_cut` sets the last category's cut from such predictions and the
    labels.  Without rows all weights are 0.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found, bounds = features(batch.column("text").to_pylist(), starts)
                packed = pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(c) for c in categories), packed], names=["doc_id", *categories, "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rows = pa.Table.from_batches(found).sort_by([("order", "ascending"), ("slots", "ascending")])
        texts = [np.frombuffer(x, np.uint32) for x in rows.column("slots").to_pylist()]
        fold = np.arange(len(texts)) % FOLDS
        values = np.zeros((len(texts), 0))
        cut = Chain.cut
        weights = np.zeros((len(categories), (1 << BITS) + len(categories)), np.float32)
        for k, category in enumerate(categories):
            labels = np.array([np.nan if x is None else x for x in rows.column(category).to_pylist()], float)
            known = ~np.isnan(labels)

            def fit(use: np.ndarray, labels: np.ndarray = labels, values: np.ndarray = values, k: int = k) -> np.ndarray:
                which = np.flatnonzero(use)
                return Leader(extra=k).learn([texts[i] for i in which], labels[which], values[which]).weights()

            weights[k, : (1 << BITS) + 1 + k] = fit(known)
            last = k + 1 == len(categories)
            if not last or choose_cut:
                unseen = np.zeros(len(texts))
                for f in range(FOLDS):
                    w = fit(known & (fold != f))
                    for i in np.flatnonzero(fold == f):
                        unseen[i] = probability(w[texts[i]].sum() + w[1 << BITS] + values[i] @ w[(1 << BITS) + 1 :])
                if last:
                    cut = float(choose_cut(unseen[known], labels[known]))
                values = np.column_stack([values, unseen])
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in weights], pa.binary()), pa.array(range(len(categories))), pa.array([cut] * len(categories))], names=["weights", "category", "cut"])

    fields = ", ".join(f"`{c}` int" for c in categories)
    packed = labelled.select("doc_id", "text", *(F.col(c).cast("int").alias(c) for c in categories)).mapInArrow(slots, f"doc_id long, {fields}, slots binary")
    # One row for each labelled id, however often the id occurs.
    single = packed.groupBy("doc_id").agg(F.min(F.struct("slots", *categories)).alias("row")).select(F.xxhash64("doc_id").alias("order"), "row.*")
    trained = single.repartition(1).mapInArrow(learn, "weights binary, category long, cut double").orderBy("category").collect()
    if not trained:
        return Chain(np.zeros((len(categories), (1 << BITS) + len(categories)), np.float32), starts)
    return Chain(np.stack([np.frombuffer(r["weights"], np.float32) for r in trained]), starts, trained[-1]["cut"])


def held_out() -> F.Column:
    """Whether a document is kept from training, to measure on: a quarter of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == HELD_OUT


def training_sample(docs: DataFrame, labels: DataFrame, categories: list[str], limit: int) -> DataFrame:
    """Texts and labels of at most `limit` labelled documents outside the held-out quarter, spread evenly by a hash of the id."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(*(F.max(c).alias(c) for c in categories))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `limit` bounds what is broadcast


def add_probabilities(docs: DataFrame, chain: Chain, names: list[str]) -> DataFrame:
    """Add each category's probability for every whole text; null and empty texts have no words and get the base rate.

    Every other column is kept; columns named like the added ones are replaced.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *(StructField(n, DoubleType()) for n in names)])
    shared = docs.sparkSession.sparkContext.broadcast(chain.weights)
    starts = chain.starts

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                slots, bounds = features(batch.column("text").to_pylist(), starts)
                values = np.zeros((batch.num_rows, 0))
                for k, w in enumerate(shared.value):
                    values = np.column_stack([values, score(w[: (1 << BITS) + 1 + k], slots, bounds, values)])
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v) for v in values.T)], names=schema.names)

    return kept.mapInArrow(predict, schema)


def labelled_tables(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.table(spark, folder, "documents"), tables.table(spark, folder, "labels")
