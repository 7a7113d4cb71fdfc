"""Representative weeks from current hourly readings.

A slot is (week, hour): ``week`` is the two-month season (1..6) and ``hour``
the hour of the week with hour 1 on Sunday 00:00.  Slots come from the
timestamp alone, never from row order, so gaps and shuffled input cannot
shift them.  Zone values are sums over feeds of each feed's slot mean, which
keeps a feed with more readings from weighing more than one with fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import hour_of_week, week_of

MEASURE_NAMES = ("consumption", "exchange", "solar", "wind", "nuclear", "river", "lake")


def hourly_slots(current: DataFrame) -> DataFrame:
    """Tag each current reading with calendar fields and its slot."""
    return current.select(
        "feed_id", "ts", "zone",
        F.year("ts").alias("year"), F.month("ts").alias("month"),
        F.dayofweek("ts").alias("weekday"),
        week_of("ts").alias("week"), hour_of_week("ts").alias("hour"),
    )


def with_slot(current: DataFrame) -> DataFrame:
    return current.withColumns({"year": F.year("ts"), "week": week_of("ts"), "hour": hour_of_week("ts")})


def zone_slot_sums(current: DataFrame, measures: list[str], by_year: bool = False) -> DataFrame:
    """Per zone and slot (and year), the sum over feeds of each feed's mean, in MW.

    Two aggregations: the first (feed level) combines map-side, the second only
    sees one row per feed and slot, so a busy zone costs no more than its feeds.
    """
    keys = ["zone", "year", "week", "hour"] if by_year else ["zone", "week", "hour"]
    feed = with_slot(current).groupBy(*keys, "feed_id").agg(*[F.avg(m).alias(m) for m in measures])
    return feed.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def representative_load(current: DataFrame) -> DataFrame:
    z = zone_slot_sums(current, ["consumption_mw", "exchange_mw"])
    cons = F.col("consumption_mw") / 1000.0
    exp = -F.col("exchange_mw") / 1000.0
    return z.select("zone", "week", "hour", cons.alias("consumption_gw"), exp.alias("exports_gw"),
                    (cons + exp).alias("load_gw"))


def representative_profiles(current: DataFrame) -> DataFrame:
    """Every measure per zone and slot in GW; river pools years (year null), the rest per year."""
    yearly_measures = [f"{m}_mw" for m in MEASURE_NAMES if m != "river"]
    per_year = zone_slot_sums(current, yearly_measures, by_year=True)
    per_year_long = per_year.unpivot(
        ["zone", "year", "week", "hour"], yearly_measures, "measure", "value_mw")
    pooled = zone_slot_sums(current, ["river_mw"]).select(
        "zone", F.lit(None).cast("int").alias("year"), "week", "hour",
        F.lit("river_mw").alias("measure"), F.col("river_mw").alias("value_mw"))
    both = per_year_long.unionByName(pooled)
    return both.select(
        "zone", F.regexp_replace("measure", "_mw$", "").alias("measure"), "year", "week", "hour",
        (F.col("value_mw") / 1000.0).alias("value_gw"))


def annual_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("zone", F.year("ts").alias("year")).agg(
        (F.sum("consumption_mw") / 1e6).alias("consumption_twh"),
        (-F.sum("exchange_mw") / 1e6).alias("net_exports_twh"),
        F.count(F.lit(1)).alias("hours"),
    )


def seasonal_lake_inflows(current: DataFrame) -> DataFrame:
    """Lake energy per zone and season (GWh) and the same budget scaled to one week."""
    g = current.groupBy("zone", week_of("ts").alias("week")).agg(
        (F.sum("lake_mw") / 1000.0).alias("lake_gwh"), F.count(F.lit(1)).alias("hours"))
    return g.withColumn("weekly_gwh", F.try_divide(F.col("lake_gwh") * 168.0, F.col("hours")))
