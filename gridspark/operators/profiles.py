"""Capacity factors, availability and load factors per zone.

Seasonal capacities and availabilities are bounded by the calendar (six
seasons per zone and technology), so joins against them are broadcast-sized;
the large side is always the readings, which are reduced to one row per zone
and slot before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import null_if_any_null, season_of_month
from gridspark.operators.timeseries import zone_slot_sums


def seasonal_capacity(monthly: DataFrame) -> DataFrame:
    """Mean installed capacity (MW) per zone, season and technology, nulls skipped."""
    cap = monthly.where(F.col("kind") == "capacity_mw")
    return cap.groupBy("zone", season_of_month("month").alias("week"), "technology").agg(
        F.avg("value").alias("capacity_mw"))


def vre_capacity_factors(current: DataFrame, monthly: DataFrame) -> DataFrame:
    """(zone, week, hour, onshore, PV): slot output over the season's mean capacity.

    Solar is clamped at 0 after dividing, so a night slot of -4 and 2 gives 0.
    Wind keeps its sign.  Null or zero capacity gives null.
    """
    out = zone_slot_sums(current, ["wind_mw", "solar_mw"])
    cap = seasonal_capacity(monthly).groupBy("zone", "week").agg(
        F.max(F.when(F.col("technology") == "onshore", F.col("capacity_mw"))).alias("wind_cap"),
        F.max(F.when(F.col("technology") == "PV", F.col("capacity_mw"))).alias("pv_cap"))
    j = out.join(cap, ["zone", "week"], "left")
    wind = F.when(F.col("wind_cap") != 0, F.try_divide("wind_mw", "wind_cap"))
    pv = F.when(F.col("pv_cap") != 0, F.try_divide("solar_mw", "pv_cap"))
    return j.select("zone", "week", "hour", wind.alias("onshore"),
                    F.when(pv < 0, F.lit(0.0)).otherwise(pv).alias("PV"))


def wind_capacity_factor(factors: DataFrame) -> DataFrame:
    return factors.select("zone", "week", "hour", F.col("onshore").alias("capacity_factor"))


def solar_capacity_factor(factors: DataFrame) -> DataFrame:
    return factors.select("zone", "week", "hour", F.col("PV").alias("capacity_factor"))


def combined_vre_profiles(factors: DataFrame) -> DataFrame:
    """Wind and solar stacked long; both come from one slot aggregate, so every
    slot of either side has both rows, null where a factor is missing."""
    return factors.unpivot(["zone", "week", "hour"], ["onshore", "PV"], "technology", "value").select(
        "zone", "technology", "week", "hour", "value")


def zone_nuclear_capacity(plant_units: DataFrame) -> DataFrame:
    """Net nuclear MW per zone, each unit id once."""
    units = plant_units.groupBy("zone", "unit_id").agg(F.max("net_mw").alias("net_mw"))
    return units.groupBy("zone").agg(F.sum("net_mw").cast("double").alias("capacity_mw"))


def nuclear_availability(current: DataFrame, plant_units: DataFrame) -> DataFrame:
    """Mean over a season's slots of slot output / fleet capacity (a mean of means)."""
    out = zone_slot_sums(current, ["nuclear_mw"])
    cap = zone_nuclear_capacity(plant_units)
    j = out.join(cap, "zone", "left")
    factor = F.when(F.col("capacity_mw") != 0, F.try_divide("nuclear_mw", "capacity_mw"))
    return j.groupBy("zone", "week").agg(F.avg(factor).alias("availability"))


def assumed_availability(monthly: DataFrame, technologies=domain.ASSUMED_AVAILABILITY) -> DataFrame:
    """(week, technology, availability): mean of the season's months; a null month makes it null."""
    a = monthly.where((F.col("kind") == "availability") & F.col("technology").isin(*technologies))
    return a.groupBy(season_of_month("month").alias("week"), "technology").agg(
        null_if_any_null(F.avg("value"), F.col("value")).alias("availability"))


def availability_table(monthly: DataFrame, nuclear: DataFrame) -> DataFrame:
    """Eight dispatchable technologies per zone and week.

    Assumed national values are repeated for every zone of ``nuclear``;
    nuc_hist is the observed availability and nuc_retrofit copies it.  The two
    sides are fully joined on week: the zone x week spine is generated from
    the six seasons, and a spine row is kept when either side has that week.
    """
    assumed = assumed_availability(monthly)
    assumed_wide = assumed.groupBy("week").pivot("technology", list(domain.ASSUMED_AVAILABILITY)).agg(
        F.first("availability")).withColumn("_assumed", F.lit(True))
    zones = nuclear.select("zone").distinct()
    spine = zones.select("zone", F.explode(F.sequence(F.lit(1), F.lit(domain.N_WEEKS))).alias("week"))
    nuc = nuclear.select("zone", "week", F.col("availability").alias("nuc_hist"), F.lit(True).alias("_observed"))
    j = (spine.join(F.broadcast(assumed_wide), "week", "left")
         .join(nuc, ["zone", "week"], "left")
         .where(F.col("_assumed") | F.col("_observed"))
         .withColumn("nuc_retrofit", F.col("nuc_hist")))
    techs = list(domain.ASSUMED_AVAILABILITY) + ["nuc_hist", "nuc_retrofit"]
    long = j.select("zone", "week", *techs).unpivot(["zone", "week"], techs, "technology", "availability")
    return long.select("zone", "week", "technology", F.col("availability").cast("double"))


def average_load_factors(availability: DataFrame, factors: DataFrame) -> DataFrame:
    """Yearly average load factor per zone and technology; river gets none."""
    disp = availability.groupBy("zone", "technology").agg(
        null_if_any_null(F.avg("availability"), F.col("availability")).alias("load_factor"))
    scale = domain.DAYS_PER_YEAR / (domain.N_WEEKS * 7 * domain.HOURS_PER_YEAR)
    vre = factors.groupBy("zone").agg(
        (null_if_any_null(F.sum("onshore"), F.col("onshore")) * scale).alias("onshore"),
        (null_if_any_null(F.sum("PV"), F.col("PV")) * scale).alias("PV"),
    ).unpivot(["zone"], ["onshore", "PV"], "technology", "load_factor")
    return disp.unionByName(vre)


def reconcile_capacity_factor(current: DataFrame, monthly: DataFrame, factors: DataFrame) -> DataFrame:
    """January capacity factor from raw hours against the one implied by week 1.

    A zone's output is the sum of its feeds' mean outputs, so the factor does
    not depend on how many feeds share it.
    """
    feeds = current.where(F.month("ts") == 1).groupBy("zone", "feed_id").agg(
        F.avg("solar_mw").alias("solar"), F.avg("wind_mw").alias("wind"))
    jan = feeds.groupBy("zone").agg(F.sum("solar").alias("solar"), F.sum("wind").alias("wind"))
    jan_long = jan.unpivot(["zone"], ["solar", "wind"], "technology", "output_mw")
    cap = monthly.where((F.col("kind") == "capacity_mw") & (F.col("month") == 1)).select(
        "zone", F.when(F.col("technology") == "PV", "solar").otherwise("wind").alias("technology"),
        F.col("value").alias("capacity_mw"))
    wk = factors.where(F.col("week") == 1).groupBy("zone").agg(
        F.avg("PV").alias("solar"), F.avg("onshore").alias("wind")
    ).unpivot(["zone"], ["solar", "wind"], "technology", "week_factor")
    j = jan_long.join(cap, ["zone", "technology"], "left").join(wk, ["zone", "technology"], "left")
    raw = F.when(F.col("capacity_mw") != 0, F.try_divide("output_mw", "capacity_mw"))
    j = j.withColumn("raw_factor", raw)
    ratio = F.when(F.col("raw_factor") != 0, F.try_divide("week_factor", "raw_factor"))
    return j.select("zone", "technology", "raw_factor", "week_factor", ratio.alias("ratio"))
