"""Demand growth, yearly demand trajectories and hourly demand per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import domain

OUTLOOK_COLUMNS = {"DEC": "dec_twh", "DIV": "div_twh", "EFF": "eff_twh", "SOB": "sob_twh"}


def outlook_long(demand_outlook: DataFrame) -> DataFrame:
    """(zone, scenario, year, demand_twh); repeated (zone, year) rows give the mean of non-null demands."""
    wide = demand_outlook.select("zone", "year", *[F.col(c).alias(s) for s, c in OUTLOOK_COLUMNS.items()])
    long = wide.unpivot(["zone", "year"], list(OUTLOOK_COLUMNS), "scenario", "demand_twh")
    return long.groupBy("zone", "scenario", "year").agg(F.avg("demand_twh").alias("demand_twh"))


def base_year_totals(totals: DataFrame, year: int = domain.FIRST_YEAR) -> DataFrame:
    return totals.where(F.col("year") == year).select("zone", "consumption_twh", "net_exports_twh")


def demand_growth(outlook: DataFrame, totals: DataFrame, damped=("DEC",)) -> DataFrame:
    """g = (demand - exports) / (first-year demand - exports); damped scenarios give (g + 1) / 2."""
    zone_w = Window.partitionBy("zone")
    scen_w = Window.partitionBy("zone", "scenario")
    o = outlook.withColumn("_y0", F.min("year").over(zone_w))
    o = o.withColumn("_d0", F.max(F.when(F.col("year") == F.col("_y0"), F.col("demand_twh"))).over(scen_w))
    j = o.join(base_year_totals(totals), "zone", "left")
    e = F.col("net_exports_twh")
    den = F.col("_d0") - e
    g = F.when(den != 0, F.try_divide(F.col("demand_twh") - e, den))
    g = F.when(F.col("scenario").isin(*damped), (g + 1.0) / 2.0).otherwise(g)
    return j.select("zone", "scenario", "year", g.alias("growth"))


def demand_trajectory(growth: DataFrame, totals: DataFrame) -> DataFrame:
    j = growth.join(base_year_totals(totals), "zone", "left")
    twh = F.col("growth") * F.col("consumption_twh") + F.col("net_exports_twh")
    return j.select("zone", "scenario", "year", twh.alias("twh"))


def slot_demand(load: DataFrame, growth: DataFrame, zone: str = domain.DEFAULT_ZONE) -> DataFrame:
    """Hourly demand per scenario, model year and slot for one zone; exports do not grow.

    The result is bounded by 4 scenarios x 18 years x 1,008 slots, whatever the
    size of the readings, so later plan-level joins may broadcast it.
    """
    z = load.where(F.col("zone") == zone)
    rows = z.select("week", "hour", "consumption_gw", "exports_gw",
                    F.explode(F.array(*[F.lit(s) for s in domain.DEMAND_SCENARIOS])).alias("scenario"))
    rows = rows.withColumn("year", F.explode(F.array(*[F.lit(y) for y in domain.MODEL_YEARS])))
    g = growth.where(F.col("zone") == zone).select("scenario", "year", "growth")
    j = rows.join(F.broadcast(g), ["scenario", "year"], "left")
    return j.select("scenario", "year", "week", "hour",
                    (F.col("consumption_gw") * F.col("growth") + F.col("exports_gw")).alias("demand_gw"))
