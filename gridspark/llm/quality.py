"""Telling well-written documents from junk with a hashed word n-gram classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import linear, tables

THRESHOLD = 0.7
TRAINING_ROWS = 12_000


def score_quality(docs: DataFrame, labels: DataFrame, training_docs: DataFrame | None = None, limit: int = TRAINING_ROWS, name: str = "score") -> DataFrame:
    """Add `name`, the probability that a document's label is 1, learnt from at most `limit` labelled rows.

    The text alone decides a score.  Training skips the held-out quarter of
    the documents, and labels that are null; without any label every score is
    0.5.  Texts for training come from `training_docs`, by default `docs`.
    """
    sample = linear.training_sample(docs if training_docs is None else training_docs, labels, ["quality"], limit)
    return linear.add_probabilities(docs, linear.train_chain(sample, ["quality"]), [name])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, and predict its label at the threshold."""
    docs, labels = linear.labelled_tables(spark, folder)
    scored = score_quality(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", linear.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_junk(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Keep the documents whose score is at least `least`; columns stay as they are."""
    score = tables.free_name(docs, "score")
    return score_quality(docs, labels, limit=TRAINING_ROWS, name=score).where(F.col(score) >= least).drop(score)
