"""Ingest of day-ahead wind and solar forecasts.

Dates are day first with or without leading zeros, times are ``HH:MM`` of
which only the hour counts, and the technology label may carry stray case or
spaces.  The result has one row per (feed_id, technology, ts): exact repeats
count once, the latest issue wins and remaining ties are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import strip_ws
from gridspark.sources.meter import TIME_PATTERN, latest_revision

RAW_COLUMNS = ("feed_id", "technology", "forecast_date", "forecast_time", "day_ahead_mw", "issued_at")
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
FORECAST_TECHNOLOGIES = ("wind", "solar")


def _tag(raw: DataFrame) -> DataFrame:
    d = F.col("forecast_date")
    iso = F.concat_ws(
        "-",
        F.regexp_extract(d, DAY_FIRST_PATTERN, 3),
        F.lpad(F.regexp_extract(d, DAY_FIRST_PATTERN, 2), 2, "0"),
        F.lpad(F.regexp_extract(d, DAY_FIRST_PATTERN, 1), 2, "0"),
    )
    day = F.when(d.rlike(DAY_FIRST_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))
    time_ok = F.coalesce(F.col("forecast_time").rlike(TIME_PATTERN), F.lit(False))
    tech = F.lower(strip_ws("technology"))
    reason = (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(~time_ok, F.lit("bad_time"))
        .when(~F.coalesce(tech.isin(*FORECAST_TECHNOLOGIES), F.lit(False)), F.lit("unknown_technology"))
    )
    return raw.select(
        *RAW_COLUMNS, day.alias("_day"),
        F.when(time_ok, F.substring("forecast_time", 1, 2).cast("int")).alias("_hour"),
        tech.alias("_tech"), reason.alias("reason"),
    )


def typed_forecasts(raw: DataFrame) -> DataFrame:
    t = _tag(raw).where(F.col("reason").isNull())
    rows = t.select(
        "feed_id",
        F.col("_tech").alias("tech_norm"),
        F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                             F.col("_hour"), F.lit(0), F.lit(0)).alias("ts"),
        "day_ahead_mw", "issued_at",
        # raw text, so that only exact repeats collapse before averaging
        F.col("technology").alias("_raw_tech"), F.col("forecast_date").alias("_raw_date"),
        F.col("forecast_time").alias("_raw_time"),
    ).withColumnRenamed("tech_norm", "technology")
    cur = latest_revision(rows, ["feed_id", "technology", "ts"], "issued_at", ["day_ahead_mw"])
    return cur.select("feed_id", "technology", "ts", "day_ahead_mw", "issued_at")


def forecast_quarantine(raw: DataFrame) -> DataFrame:
    return _tag(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
