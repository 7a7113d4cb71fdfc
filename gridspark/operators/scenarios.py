"""Scenario grid and per-scenario costs.

A scenario is five labels (demand, renewables cost, CO2 path, retrofit target,
new-nuclear cost) joined by underscores, e.g. ``EFF_low_high_40_high``.  The
grid is a fixed 432-row dimension generated by ``explode``; scenario costs
are fixed-size too (432 x 36 years x 11 technologies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import domain

AXES = (
    ("demand", domain.DEMAND_SCENARIOS),
    ("renewables", domain.RENEWABLE_COSTS),
    ("co2", domain.CO2_PATHS),
    ("retrofit", domain.RETROFIT_TARGETS),
    ("new_nuclear", domain.NEW_NUCLEAR_COSTS),
)
AXIS_NAMES = tuple(a for a, _ in AXES)


def scenario_grid(spark: SparkSession) -> DataFrame:
    """All 432 combinations of the five axes with their scenario id."""
    df = spark.range(1)
    for name, labels in AXES:
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in labels])))
    return df.select(F.concat_ws("_", *AXIS_NAMES).alias("scenario_id"), *AXIS_NAMES)


def scenarios_with_plans(plan_capacity: DataFrame, default: str = domain.DEFAULT_SCENARIO) -> DataFrame:
    """The grid with ``is_default`` and the number of candidate plans of each scenario."""
    plans = plan_capacity.select("scenario_id", "plan_id").distinct().groupBy("scenario_id").agg(F.count("plan_id").alias("plans"))
    found = scenario_grid(plan_capacity.sparkSession).join(plans, "scenario_id", "left")
    return found.withColumns({"plans": F.coalesce("plans", F.lit(0)), "is_default": F.col("scenario_id") == default})


def scenario_labels(scenario_id: str = "scenario_id") -> list:
    parts = F.split(F.col(scenario_id), "_")
    return [parts.getItem(i).alias(a) for i, a in enumerate(AXIS_NAMES)]


def override_label() -> F.Column:
    """The scenario label whose calibrated annuity replaces a technology's base annuity."""
    t = F.col("technology")
    return (F.when(t.isin(*domain.VRE), F.col("renewables"))
            .when(t == "nuc_retrofit", F.col("retrofit"))
            .when(t == "nuc_new", F.col("new_nuclear")))


OVERRIDDEN = ("onshore", "PV", "nuc_retrofit", "nuc_new", "nuc_hist")


def scenario_costs(scenarios: DataFrame, annuities: DataFrame, costs: DataFrame,
                   variable: DataFrame, calibrated_zone: DataFrame) -> DataFrame:
    """Fixed and variable cost per (scenario_id, year, technology).

    nuc_hist always takes its calibrated annuity; onshore and PV take the one
    of the renewables label, nuc_retrofit of the retrofit label and nuc_new of
    the new-nuclear label.  A missing override leaves the annuity null and
    sets ``override_missing``; it is never taken as 0.
    """
    rows = scenarios.select(
        "scenario_id", *AXIS_NAMES,
        F.explode(F.sequence(F.lit(domain.FIRST_YEAR), F.lit(domain.LAST_YEAR))).alias("year"))
    rows = rows.withColumn("technology", F.explode(F.array(*[F.lit(t) for t in domain.TECHNOLOGIES])))
    rows = rows.withColumn("_label", override_label())
    base = annuities.select("year", "technology", F.col("annuity").alias("_base"))
    om = costs.select("year", "technology", "fixed_om")
    cal = calibrated_zone.select("technology", F.col("scenario").alias("_cal_label"), "year",
                                 F.col("annuity").alias("_cal"))
    var = variable.select("year", "technology", F.col("co2_path").alias("co2"), "variable_cost")
    j = (rows.join(F.broadcast(base), ["year", "technology"], "left")
         .join(F.broadcast(om), ["year", "technology"], "left")
         .join(F.broadcast(var), ["year", "technology", "co2"], "left"))
    j = j.join(F.broadcast(cal),
               (j["technology"] == cal["technology"]) & (j["year"] == cal["year"])
               & j["_label"].eqNullSafe(cal["_cal_label"]), "left").drop(cal["technology"]).drop(cal["year"])
    overridden = F.col("technology").isin(*OVERRIDDEN)
    a = F.when(overridden, F.col("_cal")).otherwise(F.col("_base"))
    return j.select("scenario_id", "year", "technology", a.alias("annuity"),
                    (a + F.col("fixed_om")).alias("fixed_cost"), "variable_cost",
                    (overridden & F.col("_cal").isNull()).alias("override_missing"))


def cost_axis() -> F.Column:
    """The scenario axis a technology's fixed cost depends on, or ``none``."""
    t = F.col("technology")
    return (F.when(t.isin(*domain.VRE), F.lit("renewables")).when(t == "nuc_retrofit", F.lit("retrofit"))
            .when(t == "nuc_new", F.lit("new_nuclear")).otherwise(F.lit("none")))


def plan_fixed_costs(pairs: DataFrame, capacity: DataFrame, costs: DataFrame) -> DataFrame:
    """(plan_id, scenario_id, fixed_meur): sum of capacity x fixed cost over
    technologies and years, for each (plan, scenario) pair.

    ``pairs`` carries plan_id, scenario_id and the five labels; ``capacity``
    is (plan_id, technology, year, cap); ``costs`` is ``scenario_costs``.  A
    technology's fixed cost depends on a scenario through one label at most,
    so each plan is summed once per (axis, label) - at most 12 parts - instead
    of once per scenario, and each pair adds up its four parts from a small
    per-plan map in one join.  A capacity whose cost is unknown makes the total
    unknown: the pair gets null.  So does a plan without capacity rows.
    """
    by_label = costs.select("year", "technology", "fixed_cost", *scenario_labels()).select(
        "year", "technology", cost_axis().alias("_axis"), override_label().alias("_label"), "fixed_cost")
    by_label = by_label.groupBy("year", "technology", "_axis", "_label").agg(F.max("fixed_cost").alias("fixed_cost"))
    known = capacity.where(F.col("cap").isNotNull()).join(F.broadcast(by_label), ["year", "technology"], "left")
    parts = known.withColumn("_axis", F.coalesce("_axis", F.lit("none"))).groupBy("plan_id", "_axis", "_label").agg(
        F.when(~F.bool_or(F.col("fixed_cost").isNull()), F.sum(F.col("cap") * F.col("fixed_cost"))).alias("_s"))
    per_plan = parts.groupBy("plan_id").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "_axis", "_label"), "_s"))).alias("_parts"))
    keys = [F.lit("none"), *[F.concat(F.lit(f"{a}:"), F.col(a)) for a in ("renewables", "retrofit", "new_nuclear")]]
    # A part that the plan does not have costs nothing; one that is there but null is unknown.
    vals = [F.when(F.map_contains_key("_parts", k), F.try_element_at("_parts", k)).otherwise(F.lit(0.0)) for k in keys]
    total = F.when(F.col("_parts").isNotNull(), sum(vals[1:], vals[0]))
    return pairs.join(per_plan, "plan_id", "left").select("plan_id", "scenario_id", total.alias("fixed_meur"))


def pending_pairs(pairs: DataFrame, committed: DataFrame) -> DataFrame:
    """(scenario_id, plan_id) pairs with no committed result, for an incremental rerun."""
    return pairs.join(committed.select("scenario_id", "plan_id").distinct(), ["scenario_id", "plan_id"], "left_anti")
