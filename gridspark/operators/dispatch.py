"""Set-based dispatch, screening and costing of candidate plans.

These operators answer the questions a least-cost model answers without a
solver: what the fleet can give each hour, what load is left for dispatchable
plants, how a weekly lake budget is best spent, how thermal and nuclear plants
load in merit order, which technologies a screening curve would build, and
what a plan costs.  They do not reproduce a joint optimum; the audits measure
how far a plan is from satisfying every rule.

Plans are processed per (plan, year) row carrying that year's capacities;
slots are generated from it and meet only bounded, broadcast lookup tables
(factors and demand per slot of one zone), so the hourly grid is never joined
against another large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators.audits import explode_slots
from gridspark.operators.tasks import dealt

SLOTS_PER_YEAR = domain.N_WEEKS * domain.HOURS_PER_WEEK


def cap_col(t: str) -> str:
    return f"cap_{t}"


def year_capacities(quantities: DataFrame, plans: DataFrame, requirement: DataFrame) -> DataFrame:
    """One row per (plan, model year) with every technology's capacity as a column,
    the plan's scenario labels and its reserve requirement.  Everything later
    per slot rides on this row, so slot rows never join a plan-sized table."""
    wide = quantities.groupBy("plan_id", "year").agg(
        *[F.sum(F.when(F.col("technology") == t, F.col("capacity_gw"))).alias(cap_col(t))
          for t in domain.TECHNOLOGIES])
    return (wide.join(plans.select("plan_id", "scenario_id", "demand", "co2"), "plan_id", "left")
            .join(requirement, ["plan_id", "year"], "left"))


def unit_factors(availability: DataFrame, vre_factors: DataFrame, river_profile: DataFrame) -> DataFrame:
    """(technology, week, hour, factor, fixed) of one zone: at most 11 x 1,008 rows.

    Dispatchable output per GW is the week's availability, wind and solar the
    slot's capacity factor; river is a fixed output in GW, not scaled.
    """
    disp = availability.select("technology", "week", "availability").withColumn(
        "hour", F.explode(F.sequence(F.lit(1), F.lit(domain.HOURS_PER_WEEK)))).select(
        "technology", "week", "hour", F.col("availability").alias("factor"), F.lit(False).alias("fixed"))
    vre = vre_factors.unpivot(["week", "hour"], ["onshore", "PV"], "technology", "factor").select(
        "technology", "week", "hour", "factor", F.lit(False).alias("fixed"))
    riv = river_profile.select(F.lit("river").alias("technology"), "week", "hour",
                               F.col("value_gw").alias("factor"), F.lit(True).alias("fixed"))
    return disp.unionByName(vre).unionByName(riv)


def available_generation(quantities: DataFrame, factors: DataFrame) -> DataFrame:
    grid = explode_slots(quantities.select("plan_id", "technology", "year", "capacity_gw"))
    j = grid.join(F.broadcast(factors), ["technology", "week", "hour"], "left")
    avail = F.when(F.col("fixed"), F.col("factor")).otherwise(F.col("capacity_gw") * F.col("factor"))
    return j.select("plan_id", "technology", "year", "week", "hour", avail.alias("available_gw"))


def residual_frame(caps: DataFrame, vre_factors: DataFrame, river_profile: DataFrame,
                   slot_demand: DataFrame) -> DataFrame:
    """Per plan, year and slot: demand, river, available wind and solar and the residual load.

    Each row of ``caps`` grows to a year of slots, so the rows are dealt out
    first; what follows per plan and year or week needs no other shuffle.
    """
    slots = explode_slots(dealt(caps, ["plan_id", "year"], caps.count() * SLOTS_PER_YEAR))
    f = vre_factors.select("week", "hour", F.col("onshore").alias("_cf_on"), F.col("PV").alias("_cf_pv")).join(
        river_profile.select("week", "hour", F.col("value_gw").alias("river_gw")), ["week", "hour"], "full")
    d = slot_demand.select(F.col("scenario").alias("demand"), "year", "week", "hour", "demand_gw")
    j = (slots.join(F.broadcast(f), ["week", "hour"], "left")
         .join(F.broadcast(d), ["demand", "year", "week", "hour"], "left"))
    vre = F.col(cap_col("onshore")) * F.col("_cf_on") + F.col(cap_col("PV")) * F.col("_cf_pv")
    j = j.withColumn("vre_gw", vre).withColumn(
        "residual", F.col("demand_gw") - F.col("river_gw") - F.col("vre_gw"))
    return j.withColumns({
        "residual_gw": F.greatest(F.col("residual"), F.lit(0.0)),
        "curtailment_gw": F.least(F.greatest(-F.col("residual"), F.lit(0.0)), F.col("vre_gw")),
    }).withColumns({
        # greatest and least skip nulls; a null input must give a null result
        "residual_gw": F.when(F.col("residual").isNotNull(), F.col("residual_gw")),
        "curtailment_gw": F.when(F.col("residual").isNotNull() & F.col("vre_gw").isNotNull(),
                                 F.col("curtailment_gw")),
    }).drop("_cf_on", "_cf_pv")


def residual_load(res: DataFrame) -> DataFrame:
    return res.select("plan_id", "year", "week", "hour", "residual_gw", "curtailment_gw")


def allocate_hydro(res: DataFrame, availability: DataFrame, lake_inflows: DataFrame,
                   keys: tuple[str, ...] = ("plan_id",)) -> DataFrame:
    """Spend each week's lake budget on the highest residual hours, capped by lake power.

    lake(h) = clamp(r(h) - lambda, 0, power) with the least lambda >= 0 whose
    weekly sum fits the budget.  f(lambda) = sum clamp(r - lambda, 0, P) is
    piecewise linear with breakpoints r and r - P; a descending running sum over
    those 2 x 168 breakpoints gives f at each of them, and lambda is
    interpolated on the segment where f crosses the budget.  All windows share
    the (plan, year, week) partitioning, so this costs one shuffle and each
    partition group is bounded by the week's 168 hours.
    """
    lake_av = availability.where(F.col("technology") == "lake").select("week", F.col("availability").alias("_lake_av"))
    budget = lake_inflows.select("week", F.col("weekly_gwh").alias("_budget"))
    r = (res.join(F.broadcast(lake_av), "week", "left").join(F.broadcast(budget), "week", "left")
         .withColumn("_power", F.col(cap_col("lake")) * F.col("_lake_av")))
    ev = r.withColumn("_ev", F.explode(F.array(
        F.struct(F.col("residual_gw").alias("x"), F.lit(1.0).alias("s"), F.lit(True).alias("is_hour")),
        F.struct((F.col("residual_gw") - F.col("_power")).alias("x"), F.lit(-1.0).alias("s"),
                 F.lit(False).alias("is_hour")))))
    ev = ev.select("*", F.col("_ev.x").alias("_x"), F.col("_ev.s").alias("_s"),
                   F.col("_ev.is_hour").alias("_is_hour")).drop("_ev")
    wk = [*keys, "year", "week"]
    run = Window.partitionBy(*wk).orderBy(F.col("_x").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*wk)
    ev = ev.withColumn("_f", F.sum(F.col("_s") * F.col("_x")).over(run) - F.col("_x") * F.sum("_s").over(run))
    above = F.when(F.col("_f") > F.col("_budget"), F.struct(F.col("_x").alias("x"), F.col("_f").alias("f")))
    below = F.when(F.col("_f") <= F.col("_budget"), F.struct(F.col("_x").alias("x"), F.col("_f").alias("f")))
    ev = ev.withColumn("_lo", F.max(above).over(whole)).withColumn("_hi", F.min(below).over(whole))
    ev = ev.withColumn("_nulls", F.count_if(F.col("_x").isNull()).over(whole))
    lo_x, lo_f, hi_x, hi_f = (F.col("_lo.x"), F.col("_lo.f"), F.col("_hi.x"), F.col("_hi.f"))
    cross = F.when(F.col("_lo").isNull(), F.lit(float("-inf"))).when(
        F.col("_hi").isNull(), lo_x).otherwise(
        lo_x + F.try_divide((lo_f - F.col("_budget")) * (hi_x - lo_x), lo_f - hi_f))
    lam = F.when(F.col("_power") <= 0, F.lit(0.0)).otherwise(F.greatest(cross, F.lit(0.0)))
    ok = F.col("_power").isNotNull() & F.col("_budget").isNotNull() & F.col("residual_gw").isNotNull()
    hours = ev.where(F.col("_is_hour")).withColumn("lambda_gw", F.when(ok, lam))
    lake = F.least(F.greatest(F.col("residual_gw") - F.col("lambda_gw"), F.lit(0.0)), F.col("_power"))
    hours = hours.withColumn("lake_gw", F.when(ok, lake))
    hours = hours.withColumn("remaining_gw", F.col("residual_gw") - F.col("lake_gw"))
    return hours.drop("_x", "_s", "_is_hour", "_f", "_lo", "_hi", "_nulls", "_lake_av", "_budget")


def merit_order_dispatch(hydro: DataFrame, availability: DataFrame, variable: DataFrame,
                         keys: tuple[str, ...] = ("plan_id",)) -> DataFrame:
    """Load candidates cheapest first against the load left after hydro; book
    reserve in spare headroom dearest first; report marginal cost and shortfall.

    The merit order depends on the year and CO2 path only and comes from a
    broadcast table.  Each slot row then works out its six candidates by
    itself, so slots are neither shuffled nor sorted.
    """
    places = range(len(domain.MERIT_ORDER))
    of = lambda value: [F.max(F.when(F.col("technology") == t, F.col(value))) for t in domain.MERIT_ORDER]
    candidate = lambda i, cost: F.struct(cost.isNull().alias("unknown"), cost.alias("cost"), F.lit(domain.MERIT_ORDER[i]).alias("technology"), F.lit(i).alias("i"))
    order = variable.groupBy("year", F.col("co2_path").alias("co2")).agg(
        F.sort_array(F.array(*[candidate(i, c) for i, c in enumerate(of("variable_cost"))])).alias("_order"))
    no_costs = F.sort_array(F.array(*[candidate(i, F.lit(None).cast("double")) for i in places]))
    av = availability.groupBy("week").agg(F.array(*of("availability")).alias("_av"))
    j = hydro.join(F.broadcast(av), "week", "left").join(F.broadcast(order), ["year", "co2"], "left").select(
        *keys, "year", "week", "hour", F.col("remaining_gw").alias("_r"), F.col("requirement_gw").alias("_req"),
        F.coalesce("_order", no_costs).alias("_order"),
        F.array(*[F.col(cap_col(t)) * F.col("_av")[i] for i, t in enumerate(domain.MERIT_ORDER)]).alias("_available"))

    zero = F.lit(0.0)
    col = lambda name, i: F.col(f"_{name}{i}")
    known = lambda name, some: sum((F.coalesce(col(name, i), zero) for i in some), zero)
    both = lambda x, y, value: F.when(x.isNotNull() & y.isNotNull(), value)  # greatest and least skip nulls
    taken = lambda wanted, before, room: both(wanted, room, F.least(F.greatest(wanted - before, zero), room))
    j = j.withColumns({f"_a{i}": F.col("_available")[F.col("_order")[i]["i"]] for i in places})
    j = j.withColumns({f"_g{i}": taken(F.col("_r"), known("a", places[:i]), col("a", i)) for i in places})
    j = j.withColumns({f"_head{i}": col("a", i) - col("g", i) for i in places})
    total = F.when(F.coalesce(*[col("a", i) for i in places]).isNotNull(), known("a", places))
    j = j.withColumns({
        **{f"_reserve{i}": taken(F.col("_req"), known("head", places[:i:-1]), col("head", i)) for i in places},
        "marginal_cost": F.greatest(*[F.when(col("g", i) > 0, F.col("_order")[i]["cost"]) for i in places]),
        "shortfall_gw": both(F.col("_r"), total, F.greatest(F.col("_r") - total, zero))})
    rows = F.inline(F.array(*[F.struct(
        F.col("_order")[i]["technology"].alias("technology"), col("g", i).alias("generation_gw"),
        col("reserve", i).alias("reserve_gw"), F.col("_order")[i]["cost"].alias("cost")) for i in places]))
    return j.select(*keys, "year", "week", "hour", "marginal_cost", "shortfall_gw", rows).select(
        *keys, "technology", "year", "week", "hour", "generation_gw", "reserve_gw", "marginal_cost", "shortfall_gw", "cost")


def screening_costs(scen_costs: DataFrame, load_factors: DataFrame, technologies=domain.SCREENING) -> DataFrame:
    """(scenario_id, year, fixed_<t>, var_<t>) with fixed already per unit of load factor."""
    c = scen_costs.where(F.col("technology").isin(*technologies)).join(
        F.broadcast(load_factors.select("technology", "load_factor")), "technology", "left")
    per_lf = F.when(F.col("load_factor") != 0, F.try_divide(F.lit(1000.0) * F.col("fixed_cost"), F.col("load_factor")))
    c = c.withColumn("_fixed", per_lf)
    return c.groupBy("scenario_id", "year").agg(
        *[F.max(F.when(F.col("technology") == t, F.col("_fixed"))).alias(f"fixed_{t}") for t in technologies],
        *[F.max(F.when(F.col("technology") == t, F.col("variable_cost"))).alias(f"var_{t}") for t in technologies])


def screening_mix(res: DataFrame, costs_wide: DataFrame, technologies=domain.SCREENING) -> DataFrame:
    """Screening-curve mix: the slice of sorted residual load lasting k slots goes
    to the technology with the least fixed + variable x k x 365/42 cost.

    The sort is a window per (plan, year), a group of 1,008 slots.
    """
    w = Window.partitionBy("plan_id", "year").orderBy(F.col("residual_gw").desc_nulls_last())
    r = res.select("plan_id", "year", "scenario_id", "residual_gw")
    r = r.withColumn("_k", F.row_number().over(w)).withColumn("_next", F.lead("residual_gw").over(w))
    r = r.withColumn("_height", F.col("residual_gw") - F.coalesce("_next", F.lit(0.0)))
    r = r.join(F.broadcast(costs_wide), ["scenario_id", "year"], "left")
    scale = domain.DAYS_PER_YEAR / (domain.N_WEEKS * 7)
    options = []
    for t in technologies:
        c = F.col(f"fixed_{t}") + F.col(f"var_{t}") * F.col("_k") * F.lit(scale)
        options.append(F.when(c.isNotNull(), F.struct(c.alias("c"), F.lit(t).alias("t"))))
    r = r.withColumn("_best", F.least(*options).getField("t"))
    sums = r.groupBy("plan_id", "year").agg(
        *[F.coalesce(F.sum(F.when(F.col("_best") == t, F.col("_height"))), F.lit(0.0)).alias(t)
          for t in technologies])
    return sums.unpivot(["plan_id", "year"], list(technologies), "technology", "capacity_gw")


def system_cost(plan_capacity: DataFrame, dispatch: DataFrame, plans: DataFrame,
                scen_costs: DataFrame) -> DataFrame:
    """Fixed cost of capacity plus scaled variable cost of generation, in MEUR.

    Generation is summed to (plan, technology, year) before it meets costs, so
    the hourly table is reduced map-side and never joined.  A needed cost that
    is null makes the total null and sets ``missing_cost``.
    """
    keys = ["plan_id", "technology", "year"]
    cap = plan_capacity.groupBy(*keys).agg(F.sum("capacity_gw").alias("q"), F.count("capacity_gw").alias("n"))
    gen = dispatch.groupBy(*keys).agg(F.sum("generation_gw").alias("q"), F.count("generation_gw").alias("n"))
    scale = domain.DAYS_PER_YEAR / (domain.N_WEEKS * 7) / 1000.0
    c = scen_costs.select("scenario_id", "year", "technology", "fixed_cost", "variable_cost")
    p = plans.select("plan_id", "scenario_id")

    def contribution(q: DataFrame, cost: str, factor: float) -> DataFrame:
        j = q.join(p, "plan_id", "left").join(c, ["scenario_id", "year", "technology"], "left")
        return j.select("plan_id", (F.col("q") * F.col(cost) * F.lit(factor)).alias("v"),
                        ((F.col("n") > 0) & F.col(cost).isNull()).alias("missing"))

    parts = contribution(cap, "fixed_cost", 1.0).unionByName(contribution(gen, "variable_cost", scale))
    tot = parts.groupBy("plan_id").agg(F.sum(F.coalesce("v", F.lit(0.0))).alias("_cost"),
                                       F.bool_or("missing").alias("missing_cost"))
    j = p.join(tot, "plan_id", "left").withColumn("missing_cost", F.coalesce("missing_cost", F.lit(False)))
    cost = F.when(~F.col("missing_cost"), F.coalesce("_cost", F.lit(0.0)))
    return j.select("plan_id", "scenario_id", cost.alias("cost_meur"), (cost / 1e6).alias("objective"),
                    "missing_cost")


def plan_results(plan_capacity: DataFrame, dispatch: DataFrame, plans: DataFrame, scen_costs: DataFrame, costs: DataFrame, params: DataFrame) -> DataFrame:
    """Capacity, energy, emissions and cost of each plan by technology and year, under the plan's own scenario.

    Missing rows and nulls count 0, and so does anything times a quantity of 0;
    a quantity whose factor is unknown gives null.  Both large tables are summed
    to (plan, technology, year) before they meet anything else.
    """
    keys = ["plan_id", "technology", "year"]
    twh = domain.DAYS_PER_YEAR / (domain.N_WEEKS * 7) / 1000.0
    zero = F.lit(0.0)
    cap = plan_capacity.select(*keys, F.coalesce("capacity_gw", zero).alias("capacity_gw"), zero.alias("energy_twh"))
    gen = dispatch.select(*keys, zero.alias("capacity_gw"), F.coalesce(F.col("generation_gw"), zero).alias("energy_twh"))
    rows = cap.unionByName(gen).groupBy(*keys).agg(F.sum("capacity_gw").alias("capacity_gw"), (F.sum("energy_twh") * twh).alias("energy_twh"))
    rows = rows.withColumn("_year_twh", F.sum("energy_twh").over(Window.partitionBy("plan_id", "year")))
    content = costs.select("year", "technology", "efficiency").join(F.broadcast(params.select("technology", "co2_content")), "technology")
    per_twh = content.select("year", "technology", F.when(F.col("efficiency") != 0, F.try_divide("co2_content", "efficiency")).alias("_mt"))
    j = (rows.join(plans.select("plan_id", "scenario_id"), "plan_id", "left")
         .join(F.broadcast(per_twh), ["year", "technology"], "left")
         .join(scen_costs.select("scenario_id", "year", "technology", "fixed_cost", "variable_cost"), ["scenario_id", "year", "technology"], "left"))
    times = lambda quantity, factor: F.when(F.col(quantity) == 0, zero).otherwise(F.col(quantity) * F.col(factor))
    return j.select(
        "scenario_id", *keys, "capacity_gw", "energy_twh", F.when(F.col("_year_twh") != 0, F.try_divide("energy_twh", "_year_twh")).alias("share"),
        times("energy_twh", "_mt").alias("emissions_mt"), times("capacity_gw", "fixed_cost").alias("fixed_cost_meur"),
        times("energy_twh", "variable_cost").alias("variable_cost_meur"))


def dense_week_values(facts: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Hours 1..168 of every group present in ``facts``, missing hours as 0.

    Repeated rows are first summed per hour (partial aggregation collapses any
    number of copies before the shuffle); each group is then a bounded map of
    at most 168 hours, expanded back to dense rows.
    """
    hourly = facts.groupBy(*group, "hour").agg(
        *[F.sum(F.coalesce(F.col(v).cast("double"), F.lit(0.0))).alias(v) for v in values])
    weeks = hourly.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*values)))).alias("_m"))
    hours = F.sequence(F.lit(1), F.lit(domain.HOURS_PER_WEEK))
    dense = F.transform(hours, lambda h: F.struct(
        h.alias("hour"),
        *[F.coalesce(F.try_element_at(F.col("_m"), h).getField(v), F.lit(0.0)).alias(v) for v in values]))
    return weeks.select(*group, F.inline(dense))


def hourly_ramps(dispatch: DataFrame) -> DataFrame:
    """Hour-to-hour change of generation per (plan, technology, year, week); no wrap across weeks."""
    group = ["plan_id", "technology", "year", "week"]
    d = dense_week_values(dispatch, group, ["generation_gw"])
    w = Window.partitionBy(*group).orderBy("hour")
    r = d.withColumn("ramp_gw", F.col("generation_gw") - F.lag("generation_gw").over(w))
    return r.where(F.col("hour") >= 2).select(*group, "hour", "ramp_gw")


def storage_level(dispatch: DataFrame, pumping: DataFrame, plan_capacity: DataFrame,
                  hours: int = domain.RESERVOIR_HOURS, fill: float = domain.RESERVOIR_START_FILL,
                  efficiency: float = domain.PUMP_EFFICIENCY) -> DataFrame:
    """Start and end-of-hour reservoir level per plan, year, week and hour; resets each week."""
    group = ["plan_id", "year", "week"]
    facts = dispatch.where(F.col("technology") == "step").select(
        *group, "hour", "generation_gw", F.lit(None).cast("double").alias("pumping_gw")).unionByName(
        pumping.select(*group, "hour", F.lit(None).cast("double").alias("generation_gw"), "pumping_gw"))
    d = dense_week_values(facts, group, ["generation_gw", "pumping_gw"])
    cap = plan_capacity.where(F.col("technology") == "step").groupBy("plan_id", "year").agg(
        F.sum(F.coalesce("capacity_gw", F.lit(0.0))).alias("capacity_gw"))
    j = d.join(cap, ["plan_id", "year"], "left").withColumn("capacity_gw", F.coalesce("capacity_gw", F.lit(0.0)))
    w = Window.partitionBy(*group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    net = F.lit(efficiency) * F.col("pumping_gw") - F.col("generation_gw")
    start = F.lit(fill * hours) * F.col("capacity_gw") + F.coalesce(F.sum(net).over(w), F.lit(0.0))
    return j.select(*group, "hour", start.alias("level_start_gwh"), (start + net).alias("level_end_gwh"))


def cheapest_passing_plan(grid: DataFrame, plan_capacity: DataFrame, summary: DataFrame,
                          costs: DataFrame) -> DataFrame:
    """Per scenario: the cheapest plan passing every audit, ties to the smallest id.

    Plans are reduced per scenario with a partial ``min`` of (cost, plan_id),
    so a scenario holding most plans never gathers them in one task.
    """
    pairs = plan_capacity.select("scenario_id", "plan_id").distinct()
    passes = summary.groupBy("plan_id").agg(F.bool_and("passes").alias("passes"))
    j = pairs.join(passes, "plan_id", "left").join(costs.select("plan_id", "cost_meur"), "plan_id", "left")
    ok = F.coalesce(F.col("passes"), F.lit(False)) & F.col("cost_meur").isNotNull()
    best = j.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(ok, F.struct(F.col("cost_meur").alias("c"), F.col("plan_id").alias("p")))).alias("_best"))
    g = grid.select("scenario_id").join(best, "scenario_id", "left")
    status = (F.when(F.col("_n").isNull(), F.lit("no_plans"))
              .when(F.col("_best").isNull(), F.lit("none_passes")).otherwise(F.lit("chosen")))
    return g.select("scenario_id", F.col("_best.p").cast("bigint").alias("plan_id"),
                    F.col("_best.c").alias("cost_meur"), status.alias("status"))
