"""A readings table that merges feed revisions by key.

Key is (feed_id, reading_date, reading_time) at every minute.  The store keeps
an append-only log of the distinct valid rows it has seen, one folder per
merged batch named by the batch's content hash, and derives the readings from
the log: the latest ``published_at`` wins, ties average their measures and take
the least zone, and ``revisions`` counts the distinct rows seen for the key.
Because the log is a set, the result equals applying all valid rows in any
order and any batching, and merging the same rows again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.tasks import dealt
from gridspark.session import shared_dir
from gridspark.sources import meter
from gridspark.sources.tables import read_table

KEY = ["feed_id", "reading_date", "reading_time"]
LOG_COLUMNS = ("feed_id", "reading_date", "reading_time", "zone", *meter.MEASURES, "published_at")


def revision_rows(raw: DataFrame) -> DataFrame:
    """Distinct valid feed rows at every minute, with the date typed."""
    v = meter.valid_meter_rows(raw)
    return v.select("feed_id", F.col("reading_day").alias("reading_date"), "reading_time", "zone",
                    *meter.MEASURES, "published_at").distinct()


def merged_readings(log: DataFrame) -> DataFrame:
    """One row per key from a set of revisions; see the module docstring.

    One shuffle on the key, into tasks of a bounded size: the removal of repeats,
    the window and the final aggregate all reuse its partitioning, and a key only
    ever holds its own revisions, at most once for each batch.
    """
    d = dealt(log.select(*LOG_COLUMNS), KEY, log.count()).distinct()
    w = Window.partitionBy(*KEY)
    d = d.withColumn("revisions", F.count(F.lit(1)).over(w)).withColumn("_latest", F.max("published_at").over(w))
    top = d.where(F.col("published_at") == F.col("_latest"))
    return top.groupBy(*KEY).agg(
        F.min("zone").alias("zone"), *[F.avg(m).alias(m) for m in meter.MEASURES],
        F.max("published_at").alias("published_at"), F.max("revisions").cast("int").alias("revisions"))


class MeterRevisionStore:
    """Append-only revision log under ``path``; readings and quarantine derive from it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch_id(self, rows: DataFrame) -> str | None:
        h = rows.select(F.xxhash64(*rows.columns).alias("h")).agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x")).first()
        if not h or h["n"] == 0:
            return None
        return f"{h['n']:x}-{h['x'] & 0xFFFFFFFFFFFFFFFF:016x}"

    def merge(self, raw: DataFrame) -> str | None:
        """Merge a batch of raw feed rows; returns the batch id (None when nothing valid)."""
        rows = revision_rows(raw)
        bad = meter.meter_quarantine(raw).distinct()
        batch = self._batch_id(rows)
        if batch is not None:
            rows.write.mode("overwrite").parquet(f"{self.path}/log/batch={batch}")
        qid = self._batch_id(bad)
        if qid is not None:
            bad.write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={qid}")
        return batch

    def log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/log").drop("batch")

    def readings(self) -> DataFrame:
        return merged_readings(self.log())

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/quarantine").drop("batch").distinct()


READINGS_SCHEMA = [
    ("feed_id", "bigint"), ("reading_date", "date"), ("reading_time", "string"), ("zone", "string"),
    *[(m, "double") for m in meter.MEASURES], ("published_at", "timestamp_ntz"), ("revisions", "int"),
]


def merge_meter_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the study's feed merged by key, latest published revision winning.

    With a shared folder configured (``spark.checkpoint.dir``) the feed is
    merged into a fresh store there and the stored table is returned; without
    one the same result is computed directly from the rows.
    """
    raw = read_table(spark, data_dir, "meter_readings")
    base = shared_dir(spark)
    if base:
        store = MeterRevisionStore(spark, f"{base}/meter-revisions-{uuid.uuid4().hex}")
        if store.merge(raw) is not None:
            out = store.readings()
        else:
            out = merged_readings(revision_rows(raw))
    else:
        out = merged_readings(revision_rows(raw))
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in READINGS_SCHEMA])
