"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node it is connected to: columns node and label.

    Alternates two steps until nothing moves: each node links its larger
    neighbours, then itself and its smaller ones, to the least among them.
    Stars grow until each component is one.  Every round starts from files.
    """
    now = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node whose larger neighbours have moved on keeps its own link to the least.
        large = large.union(least.where("a > m")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = staged(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).union(now.select("b", "b").distinct())
        seen = state
