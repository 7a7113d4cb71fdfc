"""Exact medians of weighted values, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n, least, most, median) of a table (keys..., value, weight).

    A value counts as often as its weight, a positive whole number.  Each
    group's range is cut into buckets; their counts tell which bucket holds the
    middle, and only values in there are ranked.  Groups should be few enough
    to join with; their values may be many.
    """
    stats = values.groupBy(*keys).agg(F.sum("weight").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    width = F.col("most") - F.col("least")
    bucket = F.when(width > 0, F.floor((F.col("value") - F.col("least")) / width * BUCKETS)).otherwise(0)
    placed = values.join(stats, keys).withColumn("bucket", bucket)
    in_order = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    totals = placed.groupBy(*keys, "bucket").agg(F.sum("weight").alias("_w"), F.max("n").alias("_n")).withColumn("_end", F.sum("_w").over(in_order))
    ranks = {"low": F.floor((F.col("_n") + 1) / 2), "high": F.floor(F.col("_n") / 2) + 1}
    start = F.col("_end") - F.col("_w")
    middle = totals.where((start < ranks["high"]) & (F.col("_end") >= ranks["low"])).select(*keys, "bucket", start.alias("_before"), "_n")
    by_value = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    same = placed.join(middle, [*keys, "bucket"]).groupBy(*keys, "bucket", "value", "_before", "_n").agg(F.sum("weight").alias("_w"))
    ranked = same.withColumn("_to", F.col("_before") + F.sum("_w").over(by_value))
    holds = lambda rank: (F.col("_to") >= rank) & (F.col("_to") - F.col("_w") < rank)
    picked = ranked.groupBy(*keys).agg(*[F.max(F.when(holds(r), F.col("value"))).alias(k) for k, r in ranks.items()])
    return stats.join(picked, keys).select(*keys, "n", "least", "most", ((F.col("low") + F.col("high")) / 2).alias("median"))
