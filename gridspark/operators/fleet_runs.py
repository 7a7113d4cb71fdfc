"""Comparing candidate fleets across scenarios, from the log of model runs and the fleets' yearly results.

A fleet meets each scenario at most once after its latest valid run is chosen,
so a fleet never has more than 432 rows.  What a scenario's cheapest fleet
costs is a table of at most 432 rows and is broadcast; fleets themselves may
grow without bound and are only grouped, sorted by range or joined by key.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import strip_ws
from gridspark.operators.quantiles import medians
from gridspark.operators.ranking import Stage, numbered
from gridspark.operators.scenarios import AXIS_NAMES, scenario_grid
from gridspark.operators.tasks import dealt

N_SCENARIOS = 432
BAD_REGRET = 0.1  # share of the least cost above which a fleet counts as too expensive


def fleet_costs(runs: DataFrame) -> DataFrame:
    """(fleet_id, scenario_id, cost_meur, least_meur, regret_meur): each fleet's latest valid run in each scenario.

    A run is valid when it is done, has an end and a cost, and names a scenario
    of the grid in any case and with any outer white space.  Of runs that ended
    at the same time the one with the largest run_id counts.  The least cost is
    that of any fleet in the scenario.
    """
    grid = scenario_grid(runs.sparkSession).select("scenario_id", F.lower("scenario_id").alias("_key"))
    valid = runs.where((F.col("status") == "done") & F.col("finished_at").isNotNull() & F.col("cost_meur").isNotNull())
    named = valid.withColumn("_key", F.lower(strip_ws("scenario_id"))).drop("scenario_id").join(F.broadcast(grid), "_key")
    costs = named.groupBy("fleet_id", "scenario_id").agg(F.max_by("cost_meur", F.struct("finished_at", "run_id")).alias("cost_meur"))
    least = costs.groupBy("scenario_id").agg(F.min("cost_meur").alias("least_meur"))
    return costs.join(F.broadcast(least), "scenario_id").withColumn("regret_meur", F.col("cost_meur") - F.col("least_meur"))


def robust_fleets(runs: DataFrame, costs: DataFrame, stage: Stage) -> DataFrame:
    """Rank the fleets that have a cost in every scenario by their worst regret, ties by fleet_id.

    Fleets that lack some scenarios keep their figures and have no position;
    fleets without any valid run have counts of 0.
    """
    per_fleet = costs.groupBy("fleet_id").agg(
        F.count(F.lit(1)).alias("scenarios"), F.max("regret_meur").alias("max_regret_meur"),
        F.min(F.struct((-F.col("regret_meur")).alias("r"), "scenario_id"))["scenario_id"].alias("worst_scenario"),
        F.count_if(F.col("regret_meur") == 0).alias("cheapest_in"))
    per_fleet = stage(per_fleet)
    complete = per_fleet.where(F.col("scenarios") == N_SCENARIOS).select("fleet_id", "max_regret_meur")
    places = numbered(complete, ["max_regret_meur", "fleet_id"], "position", stage).select("fleet_id", "position")
    found = runs.select("fleet_id").distinct().join(per_fleet, "fleet_id", "left").join(places, "fleet_id", "left")
    return found.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("scenarios", "cheapest_in")})


def fleet_weak_spots(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """The combination of labels that best tells in which scenarios a fleet is too expensive.

    A condition fixes some labels and leaves others open.  The best one has the
    greatest 2 x hits / (covered + bad); ties go to fewer fixed labels, then to
    the least text.  A fleet has at most 1,679 conditions.  Equal fractions give
    equal doubles and the terms are small, so comparing doubles is exact.
    Fleets are dealt out before their rows are repeated for each condition, so
    all counting happens where the fleet is.
    """
    labels = F.split("scenario_id", "_")
    conditions = [
        F.struct(F.lit(sum(fixed)).alias("fixed"), F.concat_ws("_", *[labels[i] if f else F.lit("*") for i, f in enumerate(fixed)]).alias("spot"))
        for fixed in product([False, True], repeat=len(AXIS_NAMES)) if any(fixed)
    ]
    marked = costs.select("fleet_id", "scenario_id", (F.col("regret_meur") > BAD_REGRET * F.col("least_meur")).cast("int").alias("is_bad"))
    marked = dealt(marked, ["fleet_id"], costs.count() * len(conditions))
    totals = marked.groupBy("fleet_id").agg(F.count(F.lit(1)).alias("scenarios"), F.sum("is_bad").alias("bad"))
    spots = marked.select("fleet_id", "is_bad", F.inline(F.array(*conditions))).groupBy("fleet_id", "fixed", "spot").agg(
        F.count(F.lit(1)).alias("covered"), F.sum("is_bad").alias("hits"))
    scored = spots.join(totals.where("bad > 0"), "fleet_id").withColumn("score", -2.0 * F.col("hits") / (F.col("covered") + F.col("bad")))
    best = scored.groupBy("fleet_id").agg(F.min(F.struct("score", "fixed", "spot", "covered", "hits")).alias("b"))
    best = best.select("fleet_id", F.col("b.spot").alias("weak_spot"), "b.covered", "b.hits")
    found = runs.select("fleet_id").distinct().join(totals, "fleet_id", "left").join(best, "fleet_id", "left")
    return found.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("scenarios", "bad")})


def extension_value(costs: DataFrame, pathways: DataFrame) -> DataFrame:
    """Per scenario: the cheapest fleet that extends the life of nuclear plants, the cheapest that doesn't, and up to which refurbishment cost extending pays."""
    extends = pathways.groupBy("fleet_id").agg(
        F.coalesce(F.bool_or((F.col("technology") == "nuc_retrofit") & (F.col("capacity_gw") > 0)), F.lit(False)).alias("extends"))
    cheapest = lambda which: F.min(F.when(F.col("extends") == which, F.struct("cost_meur", "fleet_id")))
    best = costs.join(extends, "fleet_id").groupBy("scenario_id").agg(cheapest(True).alias("e"), cheapest(False).alias("c"))
    grid = scenario_grid(costs.sparkSession).join(F.broadcast(best), "scenario_id", "left")
    found = grid.withColumn("saving_meur", F.col("c.cost_meur") - F.col("e.cost_meur"))
    others = [a for a in AXIS_NAMES if a != "retrofit"]
    worth = found.groupBy(*others).agg(F.max(F.when(F.col("saving_meur") > 0, F.col("retrofit").cast("int"))).alias("worth_up_to"))
    return found.join(F.broadcast(worth), others).select(
        "scenario_id", F.col("e.fleet_id").alias("extend_fleet"), F.col("e.cost_meur").alias("extend_cost_meur"),
        F.col("c.fleet_id").alias("close_fleet"), F.col("c.cost_meur").alias("close_cost_meur"), "saving_meur", "worth_up_to")


def own_scenarios(pathways: DataFrame) -> DataFrame:
    """(fleet_id, scenario_id, five labels): the scenario each fleet was planned for; fleets outside the grid are left out."""
    own = pathways.groupBy("fleet_id").agg(F.min("scenario_id").alias("scenario_id"))
    return own.join(F.broadcast(scenario_grid(pathways.sparkSession)), "scenario_id")


def sweep_pathways(pathways: DataFrame, stage: Stage) -> DataFrame:
    """Range of capacity, and medians of capacity and generation, over the fleets planned for each scenario label.

    The table holds no zeros, so each (label, technology, year) gets one more
    value 0 that weighs as many fleets as have no row there.
    """
    fleets = stage(own_scenarios(pathways))
    axes = F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("label")) for a in AXIS_NAMES])).alias("a")
    sizes = fleets.select(axes).select("a.*").groupBy("axis", "label").agg(F.count(F.lit(1)).alias("fleets"))
    rows = pathways.where(F.col("technology").isin(*domain.TECHNOLOGIES) & F.col("year").isin(*domain.MODEL_YEARS)).groupBy("fleet_id", "technology", "year").agg(
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("capacity_gw", "generation_twh")])
    # Fleets of one scenario and equal values travel as one row.
    measures = rows.join(fleets, "fleet_id").unpivot([*AXIS_NAMES, "technology", "year"], ["capacity_gw", "generation_twh"], "measure", "value")
    counted = measures.groupBy(*measures.columns).agg(F.count(F.lit(1)).alias("weight")).select("technology", "year", "measure", "value", "weight", axes)
    keys = ["axis", "label", "technology", "year", "measure"]
    given = stage(counted.select("a.*", "technology", "year", "measure", "value", "weight").groupBy(*keys, "value").agg(F.sum("weight").alias("weight")))
    every = sizes
    for name, labels in (("technology", domain.TECHNOLOGIES), ("year", domain.MODEL_YEARS), ("measure", ("capacity_gw", "generation_twh"))):
        every = every.withColumn(name, F.explode(F.array(*map(F.lit, labels))))
    present = given.groupBy(*keys).agg(F.sum("weight").alias("present"))
    absent = every.join(present, keys, "left").select(*keys, F.lit(0.0).alias("value"), (F.col("fleets") - F.coalesce("present", F.lit(0))).alias("weight"))
    found = medians(given.unionByName(absent.where("weight > 0")), keys)
    of = lambda measure, c: F.max(F.when(F.col("measure") == measure, F.col(c)))
    return found.groupBy("axis", "label", "technology", "year").agg(
        F.max("n").alias("fleets"), of("capacity_gw", "least").alias("min_gw"), of("capacity_gw", "median").alias("median_gw"),
        of("capacity_gw", "most").alias("max_gw"), of("generation_twh", "median").alias("median_twh"))
