"""Cost trajectories: annuities, variable costs, the cost cube, LCOE and the
annuities that calibrate LCOE onto target paths.

Every cost input is a fixed-size table (years x technologies x CO2 paths), so
joins among them are broadcast joins of bounded size; the zone dimension comes
from the load factors and is the only side that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import annuity, exponential_path, linear_path, variable_cost

SHEET_COLUMNS = {"Capex": "capex", "Fixed_OM": "fixed_om", "Fuel_costs": "fuel", "Efficiency": "efficiency"}
MILESTONE_YEARS = (2015, 2020, 2030, 2040, 2050)


def cost_table(costs_long: DataFrame) -> DataFrame:
    """(year, technology, capex, fixed_om, fuel, efficiency): the sheets fully joined on (year, technology)."""
    return costs_long.groupBy("year", "technology").agg(
        *[F.max(F.when(F.col("sheet") == s, F.col("value"))).alias(c) for s, c in SHEET_COLUMNS.items()])


def co2_long(co2_prices: DataFrame) -> DataFrame:
    return co2_prices.unpivot(["year"], list(domain.CO2_PATHS), "co2_path", "co2_price").select(
        F.col("year").cast("int"), "co2_path", F.col("co2_price").cast("double"))


def tech_params(params: DataFrame) -> DataFrame:
    return params.select("technology", "co2_content", "lifetime_years", "initial_capacity_mw",
                         "deploy_speed_gw", "reserve_rate", "ramp_rate")


def technology_annuities(costs: DataFrame, params: DataFrame) -> DataFrame:
    j = costs.join(F.broadcast(params.select("technology", "lifetime_years")), "technology", "left")
    a = annuity("capex", "lifetime_years")
    return j.select("year", "technology", a.alias("annuity"), (a + F.col("fixed_om")).alias("fixed_cost"))


def variable_costs(costs: DataFrame, co2: DataFrame, params: DataFrame) -> DataFrame:
    rows = costs.select("year", "technology", "fuel", "efficiency",
                        F.explode(F.array(*[F.lit(p) for p in domain.CO2_PATHS])).alias("co2_path"))
    j = (rows.join(F.broadcast(co2), ["year", "co2_path"], "left")
         .join(F.broadcast(params.select("technology", "co2_content")), "technology", "left"))
    return j.select(
        "year", "technology", "co2_path",
        variable_cost("fuel", "efficiency", "co2_content", "co2_price").alias("variable_cost"),
        variable_cost("fuel", "efficiency").alias("variable_no_co2"))


def national_cost_cube(costs: DataFrame, co2: DataFrame, params: DataFrame) -> DataFrame:
    """Costs, CO2 prices and technology parameters fully joined: a key missing
    from one input still appears, with nulls for that input's columns."""
    c = costs.join(co2, "year", "full")
    p = params.select("technology", "co2_content", "lifetime_years")
    return c.join(p, "technology", "full")


def cost_cube(costs: DataFrame, co2: DataFrame, params: DataFrame, load_factors: DataFrame) -> DataFrame:
    """One row per (zone, year, technology, co2_path) for the zones of ``load_factors``.

    The national cube is bounded (years x technologies x paths) and broadcast;
    each zone's technology spine is generated, not joined, so no cross join
    is planned.  River has no load factor and keeps a null.
    """
    nat = national_cost_cube(costs, co2, params)
    zones = load_factors.select("zone").distinct()
    spine = zones.select("zone", F.explode(F.array(*[F.lit(t) for t in domain.TECHNOLOGIES],
                                                   F.lit(None).cast("string"))).alias("technology"))
    lf = spine.join(load_factors, ["zone", "technology"], "left")
    j = lf.join(F.broadcast(nat), lf["technology"].eqNullSafe(nat["technology"]), "inner").drop(nat["technology"])
    return j.select("zone", "year", "technology", "co2_path", "capex", "fixed_om", "fuel", "efficiency",
                    "co2_price", "co2_content", "lifetime_years", "load_factor")


def lcoe_table(cube: DataFrame) -> DataFrame:
    hours = F.lit(float(domain.HOURS_PER_YEAR)) * F.col("load_factor")
    fixed = annuity("capex", "lifetime_years") + F.col("fixed_om")
    var = variable_cost("fuel", "efficiency", "co2_content", "co2_price")
    var0 = variable_cost("fuel", "efficiency")
    per_mwh = F.when(F.col("hours") != 0, F.try_divide(F.lit(1000.0) * F.col("fixed_cost"), F.col("hours")))
    return cube.select(
        "zone", "year", "technology", "co2_path", hours.alias("hours"), fixed.alias("fixed_cost"),
        var.alias("variable_cost"), var0.alias("variable_no_co2"),
    ).select("zone", "year", "technology", "co2_path", "hours", "fixed_cost", "variable_cost",
             (F.col("variable_cost") + per_mwh).alias("lcoe"),
             (F.col("variable_no_co2") + per_mwh).alias("lcoe_no_co2"))


def lcoe_targets(spark: SparkSession) -> DataFrame:
    """(technology, scenario, year, target) for 2015..2050 from the calibration table."""
    t = spark.createDataFrame(
        list(domain.LCOE_TARGETS), "technology string, scenario string, shape string, y1 double, y2 double")
    x1, x2 = float(domain.FIRST_YEAR), float(domain.LAST_YEAR)
    years = t.withColumn("year", F.explode(F.sequence(F.lit(domain.FIRST_YEAR), F.lit(domain.LAST_YEAR))))
    x = F.col("year").cast("double")
    target = (F.when(F.col("shape") == "exponential", exponential_path(x, F.lit(x1), F.lit(x2), "y1", "y2"))
              .when(F.col("shape") == "linear", linear_path(x, F.lit(x1), F.lit(x2), "y1", "y2"))
              .otherwise(F.col("y1")))
    return years.select("technology", "scenario", "year", target.alias("target"))


def calibrate_annuity(target, fuel, efficiency, load_factor, fixed_om):
    """The annuity that makes LCOE equal ``target``: the inverse of ``lcoe_table``."""
    hours = F.lit(float(domain.HOURS_PER_YEAR)) * load_factor
    return (target - variable_cost(fuel, efficiency)) * hours / F.lit(1000.0) - fixed_om


def calibrated_annuities(targets: DataFrame, costs: DataFrame, load_factors: DataFrame) -> DataFrame:
    j = (load_factors.join(F.broadcast(targets), "technology", "inner")
         .join(F.broadcast(costs.select("year", "technology", "fuel", "efficiency", "fixed_om")),
               ["year", "technology"], "left"))
    a = calibrate_annuity(F.col("target"), "fuel", "efficiency", F.col("load_factor"), F.col("fixed_om"))
    return j.select("zone", "technology", "scenario", "year", "target", a.alias("annuity"))


def capex_milestones(costs_long: DataFrame, years=MILESTONE_YEARS) -> DataFrame:
    rows = costs_long.where(F.col("sheet").isin("Capex", "Fixed_OM") & F.col("year").isin(*years))
    wide = rows.groupBy("sheet", "year").pivot("technology", list(domain.TECHNOLOGIES)).agg(F.max("value"))
    return wide.select("sheet", "year", *[F.col(t).cast("double") for t in domain.TECHNOLOGIES])


def onshore_annuity_series(calibrated: DataFrame) -> DataFrame:
    """Chart order: per zone, scenario descending then year ascending."""
    w = Window.partitionBy("zone").orderBy(F.col("scenario").desc(), F.col("year").asc())
    on = calibrated.where(F.col("technology") == "onshore")
    return on.select("zone", "scenario", "year", "annuity", F.row_number().over(w).cast("int").alias("position"))


def lcoe_chart_series(lcoe: DataFrame, co2_path: str = "low") -> DataFrame:
    """LCOE without carbon cost on one CO2 path, per zone in chart order:
    technology, then year (nulls last), numbered by ``position``.

    The window partitions by zone over at most 36 years x 11 technologies.
    """
    w = Window.partitionBy("zone").orderBy(F.col("technology").asc_nulls_last(), F.col("year").asc_nulls_last(),
                                           F.col("lcoe_no_co2").asc_nulls_last())
    rows = lcoe.where(F.col("co2_path") == co2_path)
    return rows.select("zone", "technology", "year", "lcoe_no_co2",
                       F.row_number().over(w).cast("int").alias("position"))
