"""Toxicity by a chain of classifiers.

Categories are predicted one after the other, and each classifier sees the
probabilities of those before it besides the text.  The labels table marks
junk (quality 0) and toxic documents; the chain predicts junk first, since
spoilt writing changes which words to expect, and then toxicity.

Toxic documents are few, so their probabilities stay low where the evidence is
a single rare word.  The cut therefore comes from the training documents, each
scored by a classifier that has not seen it: it is the highest one that still
finds 95 % of the toxic ones, or the lowest that flags at most 1 % of the
others, whichever is higher.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import linear

RECALL = 0.95
FALSE_ALARMS = 0.01
WORD_STARTS = (4, 5, 6, 7, 8)
TRAINING_ROWS = 12_000


def choose_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score above which a document counts as toxic; 0.5 unless both kinds occur."""
    toxic, others = np.sort(scores[labels == 1]), np.sort(scores[labels == 0])[::-1]
    if not len(toxic) or not len(others):
        return 0.5
    return max(np.nextafter(toxic[int((1 - RECALL) * len(toxic))], 0), others[int(FALSE_ALARMS * len(others))])


def train(docs: DataFrame, labels: DataFrame, categories: list[str], limit: int = TRAINING_ROWS) -> linear.Chain:
    """Learn the chain from at most `limit` labelled rows, none of them of the held-out quarter."""
    return linear.train_chain(linear.training_sample(docs, labels, categories, limit), categories, WORD_STARTS, choose_cut)


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], limit: int = TRAINING_ROWS) -> DataFrame:
    """Add the probability `p_<category>` of each 0/1 column of `labels`, in the chain's order.

    Null and empty texts get the base rate.
    """
    return linear.add_probabilities(docs, train(docs, labels, categories, limit), [f"p_{c}" for c in categories])


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by labels of quality and toxicity; `predicted` is 1 where the score is above the learnt cut."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = train(docs, marked, ["junk", "toxic"])
    scored = linear.add_probabilities(docs.select("doc_id", "text"), chain, ["p_junk", "score"])
    return scored.select("doc_id", linear.held_out().alias("held_out"), "p_junk", "score", (F.col("score") > chain.cut).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a corpus folder and say which are toxic."""
    return predict_toxicity(*linear.labelled_tables(spark, folder))
