"""Daily consumption and net exports per zone, kept current as feed rows arrive.

The stream reads feed files in arrival order.  Each micro-batch appends its
valid on-the-hour rows to a log (one folder per batch id, rewritten whole if
the batch is replayed) and recomputes only the days it touched: current
readings of those days come from the whole log, so a late revision, however
late, updates its own day, and a restart from the checkpoint replays a batch
without counting it twice.  Daily results live in a table partitioned by day
and are replaced day by day with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import shared_dir
from gridspark.sources import meter
from gridspark.sources.tables import read_table

RESULT_SCHEMA = [("zone", "string"), ("day", "date"), ("consumption_mwh", "double"),
                 ("net_export_mwh", "double"), ("hours", "bigint")]


def daily_zone_totals(current: DataFrame) -> DataFrame:
    """Per zone and calendar day of ts: sums over feeds and hours of the current readings."""
    return current.groupBy("zone", F.to_date("ts").alias("day")).agg(
        F.sum("consumption_mw").alias("consumption_mwh"),
        (-F.sum("exchange_mw")).alias("net_export_mwh"),
        F.count(F.lit(1)).alias("hours"))


def _hourly_log_rows(batch: DataFrame) -> DataFrame:
    """Valid on-the-hour rows of a raw batch, shaped like the feed, with their day."""
    v = meter.valid_meter_rows(batch).where(F.col("minute") == 0)
    return v.select("feed_id", "zone", F.date_format("reading_day", "yyyy-MM-dd").alias("reading_date"),
                    "reading_time", *meter.MEASURES, "published_at", F.col("reading_day").alias("day"))


class DailyZoneLoadSink:
    """foreachBatch target: appends to the log and rewrites the days a batch touched."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = _hourly_log_rows(batch)
        if rows.isEmpty():
            return
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.out_dir}/log/batch_id={batch_id}")
        spark = batch.sparkSession
        log = spark.read.parquet(f"{self.out_dir}/log")
        days = spark.read.parquet(f"{self.out_dir}/log/batch_id={batch_id}").select("day").distinct()
        touched = log.join(days, "day", "left_semi").drop("batch_id", "day")
        current = meter.current_hourly_readings(touched)
        daily = daily_zone_totals(current)
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{self.out_dir}/daily"))


def start_daily_zone_load(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over feed files in ``source_dir``; returns the StreamingQuery."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    w = stream.writeStream.foreachBatch(DailyZoneLoadSink(spark, out_dir)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    d = spark.read.parquet(f"{out_dir.rstrip('/')}/daily")
    return d.select(*[F.col(c).cast(t).alias(c) for c, t in RESULT_SCHEMA])


def stream_daily_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily zone load of the study's feed, computed by the stream when a shared folder is set."""
    base = shared_dir(spark)
    if not base:
        cur = meter.current_hourly_readings(read_table(spark, data_dir, "meter_readings"))
        return daily_zone_totals(cur).select(*[F.col(c).cast(t).alias(c) for c, t in RESULT_SCHEMA])
    out = f"{base}/daily-zone-load-{uuid.uuid4().hex}"
    # The feed is one file in the study's folder, or a folder of part files.
    name = "meter_readings.parquet"
    single = read_table(spark, data_dir, "meter_readings").inputFiles()[0].endswith(f"/{name}")
    q = (start_daily_zone_load(spark, data_dir, out, file_glob=name) if single
         else start_daily_zone_load(spark, f"{data_dir.rstrip('/')}/{name}", out))
    q.awaitTermination()
    return read_daily(spark, out)
