"""Fleet trajectories: surviving nuclear, exogenous capacities, retrofit
headroom, and the capacity and retirements that a plan's investments imply.

Model periods are the odd years 2015..2049, numbered 1..18.  Every window here
partitions by a key whose group is bounded by the calendar (36 years or 18
periods), never by a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators.tasks import dealt


def period_of(year) -> F.Column:
    y = F.col(year) if isinstance(year, str) else year
    return ((y - domain.FIRST_YEAR) / domain.PERIOD_STEP + 1).cast("int")


def model_periods(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Keep model years only and number them from 1."""
    y = F.col(year_col)
    keep = ((y - domain.FIRST_YEAR) % domain.PERIOD_STEP == 0) & (y >= domain.FIRST_YEAR) & (y <= domain.MODEL_YEARS[-1])
    return df.where(keep).withColumn("period", period_of(year_col))


def surviving_nuclear(units: DataFrame) -> DataFrame:
    """Net GW open per zone and year: a unit is open while its last inspection year >= year.

    Units are first summed by closing year (clamped into the calendar), then a
    reverse running sum over the 36-year spine gives capacity for every year.
    """
    first, last = domain.FIRST_YEAR, domain.LAST_YEAR
    by_end = (units.where(F.col("visit4") >= first)
              .groupBy("zone", F.least(F.col("visit4"), F.lit(last)).alias("year"))
              .agg(F.sum("net_mw").alias("closing_mw")))
    unknown = units.groupBy("zone").agg(F.count_if(F.col("visit4").isNull()).alias("unknown_units"))
    spine = unknown.select("zone", "unknown_units",
                           F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    j = spine.join(by_end, ["zone", "year"], "left")
    w = Window.partitionBy("zone").orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, 0)
    open_mw = F.coalesce(F.sum("closing_mw").over(w), F.lit(0))
    return j.select("zone", "year", (open_mw / 1000.0).cast("double").alias("gw"),
                    F.col("unknown_units").cast("bigint"))


def exogenous_capacities(surviving: DataFrame, params: DataFrame) -> DataFrame:
    """nuc_hist from the fleet, river, lake and step constant at their initial capacity (GW)."""
    spark = params.sparkSession
    years = spark.range(domain.FIRST_YEAR, domain.LAST_YEAR + 1).select(F.col("id").cast("int").alias("year"))
    nuc = years.join(surviving.groupBy("year").agg(F.sum("gw").alias("gw")), "year", "left").select(
        "year", F.lit("nuc_hist").alias("technology"), F.coalesce("gw", F.lit(0.0)).alias("gw"))
    const = params.where(F.col("technology").isin("river", "lake", "step")).select(
        F.explode(F.sequence(F.lit(domain.FIRST_YEAR), F.lit(domain.LAST_YEAR))).alias("year"),
        "technology", (F.col("initial_capacity_mw") / 1000.0).alias("gw"))
    return nuc.unionByName(const)


def retrofit_headroom(exogenous: DataFrame) -> DataFrame:
    """Existing nuclear closing between a period and the next; past the horizon counts 0."""
    nuc = model_periods(exogenous.where(F.col("technology") == "nuc_hist"))
    nxt = nuc.select((F.col("year") - domain.PERIOD_STEP).alias("year"), F.col("gw").alias("next_gw"))
    j = nuc.join(nxt, "year", "left")
    return j.select("period", "year", (F.col("gw") - F.coalesce("next_gw", F.lit(0.0))).alias("headroom_gw"))


def plan_grid(plans: DataFrame, technologies, with_period: bool = True) -> DataFrame:
    """(plan columns..., technology, year[, period]) for every model year, generated per plan row."""
    years = F.array(*[F.lit(y) for y in domain.MODEL_YEARS])
    g = plans.withColumn("technology", F.explode(F.array(*[F.lit(t) for t in technologies])))
    g = g.select("*", F.posexplode(years).alias("_p", "year"))
    if with_period:
        g = g.withColumn("period", (F.col("_p") + 1).cast("int"))
    return g.drop("_p")


def densify(grid: DataFrame, facts: DataFrame, keys: list[str], sums: list[str],
            carry: list[str] = (), cluster: list[str] | None = None, rows: int = 0) -> DataFrame:
    """Sum ``sums`` of ``facts`` onto every key of ``grid``; a missing fact counts 0.

    Grid and facts are unioned and aggregated once, instead of joined: one
    shuffle, and map-side partial aggregation collapses repeated fact rows
    before they move, however many copies one key holds.  Fact keys outside
    the grid are dropped.  ``carry`` columns come from the grid rows.

    ``cluster``, a prefix of ``keys``, hash-partitions the shuffle on those
    columns only, so that a window over them that follows reuses it instead
    of shuffling again (grid and fact rows rarely meet before the shuffle,
    so little map-side combining is given up).  ``rows`` is how many rows grid
    and facts have, which sets the number of tasks.
    """
    g = grid.select(*keys, *carry, F.lit(True).alias("_in_grid"),
                    *[F.lit(0.0).alias(s) for s in sums])
    f = facts.select(*keys, *[F.lit(None).alias(c) for c in carry], F.lit(False).alias("_in_grid"),
                     *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(s) for s in sums])
    u = g.unionByName(f)
    if cluster:
        u = dealt(u, cluster, rows)
    agg = u.groupBy(*keys).agg(F.max("_in_grid").alias("_in_grid"),
                               *[F.max(c).alias(c) for c in carry],
                               *[F.sum(s).alias(s) for s in sums])
    return agg.where(F.col("_in_grid")).drop("_in_grid")


def plan_ids(plan_capacity: DataFrame) -> DataFrame:
    """One row per plan with its scenario (the least if several) and scenario labels."""
    p = plan_capacity.groupBy("plan_id").agg(F.min("scenario_id").alias("scenario_id"))
    parts = F.split("scenario_id", "_")
    return p.select("plan_id", "scenario_id",
                    parts.getItem(0).alias("demand"), parts.getItem(1).alias("renewables"),
                    parts.getItem(2).alias("co2"), parts.getItem(3).alias("retrofit"),
                    parts.getItem(4).alias("new_nuclear"))


def plan_quantities(plan_capacity: DataFrame, plans: DataFrame, technologies=domain.TECHNOLOGIES) -> DataFrame:
    """(plan_id, technology, year, period, capacity_gw, investment_gw, retirement_gw, n_facts) on the
    full grid; ``n_facts`` counts the plan rows behind each grid point."""
    grid = plan_grid(plans.select("plan_id"), technologies)
    facts = plan_capacity.select("plan_id", "technology", "year", "capacity_gw", "investment_gw",
                                 "retirement_gw", F.lit(1.0).alias("n_facts"))
    return densify(grid, facts, ["plan_id", "technology", "year"],
                   ["capacity_gw", "investment_gw", "retirement_gw", "n_facts"], carry=["period"])


def expected_capacity(quantities: DataFrame, params: DataFrame) -> DataFrame:
    """Retirements and capacity implied by investments, per plan, technology and period.

    retirement(p) = inv(p - h) for p > h, h = floor(life / 2), plus initial / 20
    while p <= 20; capacity(1) = initial and capacity(p + 1) = capacity(p) +
    inv(p) - retirement(p).  The 18 investments of a (plan, technology) are
    gathered into one bounded array, so the shifted lookup needs no self-join.
    """
    q = quantities.where(F.col("technology").isin(*domain.ENDOGENOUS)).join(
        F.broadcast(params.select("technology", "initial_capacity_mw", "lifetime_years")), "technology", "left")
    part = Window.partitionBy("plan_id", "technology")
    full = part.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = part.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    initial = F.col("initial_capacity_mw") / 1000.0
    h = F.floor(F.col("lifetime_years") / 2).cast("int")
    invs = F.array_sort(F.collect_list(F.struct("period", "investment_gw")).over(full))
    shifted = F.when(F.col("period") > h, F.element_at(invs, F.col("period") - h).getField("investment_gw")).otherwise(0.0)
    retire = shifted + F.when(F.col("period") <= domain.INITIAL_FLEET_RETIREMENT_PERIODS, initial / 20.0).otherwise(0.0)
    r = q.withColumn("retirement_gw", retire)
    cap = initial + F.coalesce(F.sum(F.col("investment_gw") - F.col("retirement_gw")).over(before), F.lit(0.0))
    return r.select("plan_id", "technology", "period", "year", "retirement_gw", cap.alias("capacity_gw"))


def reserve_requirement(plan_capacity: DataFrame, params: DataFrame) -> DataFrame:
    """Reserve per (plan, year) present in the plan: sum over wind and solar of rate x capacity.

    One aggregation: every plan row contributes, non-renewable rows with 0, so
    each (plan, year) of the plan appears without a join back.
    """
    rates = F.broadcast(params.select("technology", "reserve_rate"))
    j = plan_capacity.select("plan_id", "technology", "year", "capacity_gw").join(rates, "technology", "left")
    term = F.when(F.col("technology").isin(*domain.VRE),
                  F.coalesce(F.col("reserve_rate") * F.coalesce(F.col("capacity_gw"), F.lit(0.0)), F.lit(0.0)))
    return j.groupBy("plan_id", "year").agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("requirement_gw"))


def nuclear_cliff(exogenous: DataFrame) -> DataFrame:
    """Existing nuclear capacity per year before any life extension: how fast
    the historical fleet closes once its units pass their last inspection."""
    return exogenous.where(F.col("technology") == "nuc_hist").select("year", F.col("gw").alias("capacity_gw"))
