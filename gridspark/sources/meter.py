"""Ingest of the metered system feed.

The feed carries one row per feed and local quarter-hour, half-hour or hour,
plus text footers, empty rows, late rows and revisions.  ``current_hourly_readings``
turns it into one typed row per (feed_id, ts): valid rows at minute 00, the
latest published revision, exact repeats counted once and remaining ties
averaged.  Everything downstream uses these current readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

MEASURES = (
    "consumption_mw", "exchange_mw", "solar_mw", "wind_mw", "nuclear_mw", "river_mw", "lake_mw",
)
RAW_COLUMNS = ("feed_id", "zone", "reading_date", "reading_time", *MEASURES, "published_at")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def tag_meter_rows(raw: DataFrame) -> DataFrame:
    """Add the parsed date, hour and minute and a quarantine ``reason`` (null when valid)."""
    day = F.when(F.col("reading_date").rlike(DATE_PATTERN),
                 F.try_to_date(F.col("reading_date"), "yyyy-MM-dd"))
    time_ok = F.coalesce(F.col("reading_time").rlike(TIME_PATTERN), F.lit(False))
    any_measure_null = F.lit(False)
    for m in MEASURES:
        any_measure_null = any_measure_null | F.col(m).isNull()
    reason = (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(~time_ok, F.lit("bad_time"))
        .when(F.col("zone").isNull(), F.lit("missing_zone"))
        .when(F.col("published_at").isNull(), F.lit("missing_published_at"))
        .when(any_measure_null, F.lit("missing_measure"))
    )
    return raw.select(
        *RAW_COLUMNS,
        day.alias("_day"),
        F.when(time_ok, F.substring("reading_time", 1, 2).cast("int")).alias("_hour"),
        F.when(time_ok, F.substring("reading_time", 4, 2).cast("int")).alias("_minute"),
        reason.alias("reason"),
    )


def valid_meter_rows(raw: DataFrame) -> DataFrame:
    """Valid rows at every minute, with ``reading_day`` as a date."""
    t = tag_meter_rows(raw)
    return t.where(F.col("reason").isNull()).select(
        "feed_id", F.col("_day").alias("reading_day"), "reading_time", "zone", *MEASURES,
        "published_at", F.col("_hour").alias("hour_of_day"), F.col("_minute").alias("minute"),
    )


def latest_revision(rows: DataFrame, keys: list[str], order_col: str,
                    means: list[str], least: list[str] = ()) -> DataFrame:
    """Latest revision per key: rows with the greatest ``order_col`` win, exact
    repeats count once, and remaining ties give the mean of ``means`` and the
    least of ``least``.

    Exact repeats are removed first: ``distinct`` combines map-side, so any
    number of copies of one row collapse before they move.  The window and the
    final aggregate then share one hash partitioning on ``keys``, where a key
    holds only its distinct revisions, so no partition grows with a hot zone,
    feed or block of copies.
    """
    w = Window.partitionBy(*keys)
    latest = (
        rows.distinct()
        .withColumn("_latest", F.max(order_col).over(w))
        .where(F.col(order_col) == F.col("_latest"))
        .drop("_latest")
    )
    return latest.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in least],
        *[F.avg(c).alias(c) for c in means],
        F.max(order_col).alias(order_col),
    )


def current_hourly_readings(raw: DataFrame) -> DataFrame:
    """One row per (feed_id, ts) from the raw feed; see the module docstring."""
    v = valid_meter_rows(raw).where(F.col("minute") == 0)
    hourly = v.select(
        "feed_id",
        F.make_timestamp_ntz(F.year("reading_day"), F.month("reading_day"),
                             F.dayofmonth("reading_day"), F.col("hour_of_day"),
                             F.lit(0), F.lit(0)).alias("ts"),
        "zone", *MEASURES, "published_at",
    )
    cur = latest_revision(hourly, ["feed_id", "ts"], "published_at", list(MEASURES), ["zone"])
    return cur.select("feed_id", "ts", "zone", *MEASURES, "published_at")


def meter_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid rows as given, with the reason they failed."""
    return tag_meter_rows(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def counted_quarantine(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """Invalid rows with their reasons, and counts of all rows that the same scan fills in.

    The observation has kept, dropped_minute (valid, but not on the hour) and
    quarantined once the rows have been written or counted.
    """
    ok, counts = F.col("reason").isNull(), Observation("meter rows")
    seen = tag_meter_rows(raw).observe(
        counts,
        F.count_if(ok & (F.col("_minute") == 0)).alias("kept"),
        F.count_if(ok & (F.col("_minute") != 0)).alias("dropped_minute"),
        F.count_if(~ok).alias("quarantined"))
    return seen.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason"), counts
