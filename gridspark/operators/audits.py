"""Plan audits: the rules of the least-cost model, evaluated over plan tables.

Every audit returns ``(plan_id, rule, technology, year, week, hour, lhs, rhs,
slack, violated)`` with null for keys that do not apply.  Slack is ``rhs - lhs``
for <=, ``lhs - rhs`` for >= and ``-|lhs - rhs|`` for equalities; a slack below
minus the tolerance is a violation and a null side gives a null verdict.

Audits start from the full grid (every plan, model year and, where hourly,
slot), so a missing plan row counts as zero.  The grid is generated per plan
and unioned with the facts before one aggregation (``densify``): a single
shuffle with map-side combining, rather than a join of grid and facts.  The
lookup tables they meet (availability, capacity factors, demand per slot,
exogenous capacities) are bounded by the calendar and technologies, so they
are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import slack_eq, slack_ge, slack_le, violated
from gridspark.operators.fleet import densify

AUDIT_COLUMNS = ("plan_id", "rule", "technology", "year", "week", "hour", "lhs", "rhs", "slack", "violated")
SLACK = {"le": slack_le, "ge": slack_ge, "eq": slack_eq}


def audit_rows(df: DataFrame, rule: str, kind: str, lhs, rhs, technology="technology",
               week="week", hour="hour") -> DataFrame:
    def key(c, typ):
        if c is None:
            return F.lit(None).cast(typ)
        return (F.col(c) if isinstance(c, str) else c).cast(typ)

    l = lhs if not isinstance(lhs, str) else F.col(lhs)
    r = rhs if not isinstance(rhs, str) else F.col(rhs)
    s = SLACK[kind](l.cast("double"), r.cast("double"))
    return df.select(
        F.col("plan_id").cast("bigint").alias("plan_id"), F.lit(rule).alias("rule"),
        key(technology, "string").alias("technology"), F.col("year").cast("int").alias("year"),
        key(week, "int").alias("week"), key(hour, "int").alias("hour"),
        l.cast("double").alias("lhs"), r.cast("double").alias("rhs"), s.alias("slack"),
        violated(s).alias("violated"))


def slot_array() -> F.Column:
    """The 1,008 slots (week, hour) of a year as an array of structs."""
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(domain.N_WEEKS)),
        lambda w: F.transform(F.sequence(F.lit(1), F.lit(domain.HOURS_PER_WEEK)),
                              lambda h: F.struct(w.alias("week"), h.alias("hour")))))


def explode_slots(df: DataFrame) -> DataFrame:
    return df.select("*", F.inline(slot_array()))


WEEK_KEYS = ["plan_id", "technology", "year", "week"]


def hourly_plan_frame(quantities: DataFrame, plans: DataFrame, dispatch: DataFrame,
                      pumping: DataFrame) -> DataFrame:
    """(plan_id, scenario_id, demand, co2, technology, year, week, hour, capacity_gw,
    generation_gw, reserve_gw, pumping_gw, n_facts, prev_generation_gw,
    level_start_gwh, level_end_gwh) on the full hourly grid.

    Pumping is booked on the ``step`` rows.  ``n_facts`` counts the plan rows
    behind a grid point, so rules that only test rows present can tell.
    ``prev_generation_gw`` is the same technology's generation the hour
    before within the week (null at hour 1); the reservoir levels are set on
    ``step`` rows only.  Both come from one window over (plan, technology,
    year, week), which reuses the shuffle that densifies the grid, so the
    ramp and reservoir audits read them without shuffling the frame again.
    """
    q = quantities.join(plans.select("plan_id", "scenario_id", "demand", "co2"), "plan_id", "left")
    grid = explode_slots(q.select("plan_id", "scenario_id", "demand", "co2", "technology", "year", "capacity_gw"))
    facts = dispatch.select("plan_id", "technology", "year", "week", "hour", "generation_gw", "reserve_gw",
                            F.lit(None).cast("double").alias("pumping_gw"), F.lit(1.0).alias("n_facts")
                            ).unionByName(
        pumping.select("plan_id", F.lit("step").alias("technology"), "year", "week", "hour",
                       F.lit(None).cast("double").alias("generation_gw"),
                       F.lit(None).cast("double").alias("reserve_gw"), "pumping_gw",
                       F.lit(1.0).alias("n_facts")))
    rows = quantities.count() * domain.N_WEEKS * domain.HOURS_PER_WEEK + dispatch.count() + pumping.count()
    frame = densify(grid, facts, [*WEEK_KEYS, "hour"], ["generation_gw", "reserve_gw", "pumping_gw", "n_facts"],
                    carry=["scenario_id", "demand", "co2", "capacity_gw"], cluster=WEEK_KEYS, rows=rows)
    frame = frame.withColumn("prev_generation_gw", F.lag("generation_gw").over(_week_window()))
    lv = reservoir_levels(frame)
    step = F.col("technology") == "step"
    return lv.withColumns({c: F.when(step, F.col(c)) for c in ("level_start_gwh", "level_end_gwh")})


@dataclass
class AuditInputs:
    """Everything the audits read, for one zone of reference."""
    plans: DataFrame            # plan_id, scenario_id, labels
    quantities: DataFrame       # plan_id, technology, year, period, capacity/investment/retirement, n_facts
    hourly: DataFrame           # hourly_plan_frame
    slot_demand: DataFrame      # scenario, year, week, hour, demand_gw (zone)
    availability: DataFrame     # week, technology, availability (zone)
    vre_factors: DataFrame      # week, hour, onshore, PV (zone)
    river_profile: DataFrame    # week, hour, value_gw (zone, years pooled)
    lake_inflows: DataFrame     # week, lake_gwh, weekly_gwh (zone)
    params: DataFrame           # technology_params
    expected: DataFrame         # expected_capacity
    headroom: DataFrame         # retrofit_headroom
    exogenous: DataFrame        # exogenous_capacities
    requirement: DataFrame      # reserve_requirement


def slot_totals(hourly: DataFrame) -> DataFrame:
    """Per plan, year and slot: generation of all technologies, pumping and dispatchable reserve."""
    disp = F.col("technology").isin(*domain.DISPATCHABLE)
    return hourly.groupBy("plan_id", "year", "week", "hour").agg(
        F.max("demand").alias("demand"),
        F.sum("generation_gw").alias("generation_gw"), F.sum("pumping_gw").alias("pumping_gw"),
        F.sum(F.when(disp, F.col("reserve_gw")).otherwise(0.0)).alias("reserve_gw"))


def audit_adequacy(a: AuditInputs, totals: DataFrame | None = None) -> DataFrame:
    t = slot_totals(a.hourly) if totals is None else totals
    d = a.slot_demand.select(F.col("scenario").alias("demand"), "year", "week", "hour", "demand_gw")
    j = t.join(F.broadcast(d), ["demand", "year", "week", "hour"], "left")
    return audit_rows(j, "adequacy", "ge", F.col("generation_gw"), F.col("demand_gw") + F.col("pumping_gw"),
                      technology=None)


def audit_dispatchable(a: AuditInputs) -> DataFrame:
    h = a.hourly.where(F.col("technology").isin(*domain.DISPATCHABLE))
    j = h.join(F.broadcast(a.availability), ["week", "technology"], "left")
    return audit_rows(j, "dispatchable", "le", F.col("generation_gw") + F.col("reserve_gw"),
                      F.col("capacity_gw") * F.col("availability"))


def vre_long(factors: DataFrame) -> DataFrame:
    return factors.unpivot(["week", "hour"], ["onshore", "PV"], "technology", "factor")


def audit_renewables(a: AuditInputs) -> DataFrame:
    h = a.hourly.where(F.col("technology").isin(*domain.VRE))
    j = h.join(F.broadcast(vre_long(a.vre_factors)), ["technology", "week", "hour"], "left")
    return audit_rows(j, "renewables", "le", "generation_gw", F.col("capacity_gw") * F.col("factor"))


def _week_window() -> Window:
    return Window.partitionBy(*WEEK_KEYS).orderBy("hour")


def audit_ramps(a: AuditInputs, missing_rate: float | None = 0.0) -> DataFrame:
    """Rise and fall between consecutive hours within a week, at most capacity x rate.

    A technology without a rate gets ``missing_rate`` (0 freezes its output
    within the week); ``None`` leaves it unlimited, i.e. a null right side.
    """
    h = a.hourly.where(F.col("technology").isin(*domain.DISPATCHABLE))
    rate = F.col("ramp_rate") if missing_rate is None else F.coalesce(F.col("ramp_rate"), F.lit(missing_rate))
    j = h.join(F.broadcast(a.params.select("technology", "ramp_rate")), "technology", "left")
    j = j.withColumnRenamed("prev_generation_gw", "_prev").where(F.col("hour") >= 2)
    rhs = F.col("capacity_gw") * rate
    up = audit_rows(j, "ramp_up", "le", F.col("generation_gw") - F.col("_prev"), rhs)
    down = audit_rows(j, "ramp_down", "le", F.col("_prev") - F.col("generation_gw"), rhs)
    return up.unionByName(down)


def audit_capacity(a: AuditInputs) -> DataFrame:
    q = a.quantities.where(F.col("technology").isin(*domain.ENDOGENOUS))
    e = a.expected.select("plan_id", "technology", "period", F.col("capacity_gw").alias("exp_cap"),
                          F.col("retirement_gw").alias("exp_ret"))
    j = q.join(e, ["plan_id", "technology", "period"], "left")
    cap = audit_rows(j, "capacity", "eq", "capacity_gw", "exp_cap", week=None, hour=None)
    ret = audit_rows(j, "retirement", "eq", "retirement_gw", "exp_ret", week=None, hour=None)
    return cap.unionByName(ret)


def audit_retrofit(a: AuditInputs) -> DataFrame:
    q = a.quantities.where(F.col("technology") == "nuc_retrofit")
    j = q.join(F.broadcast(a.headroom.select("year", "headroom_gw")), "year", "left")
    return audit_rows(j, "retrofit", "le", "investment_gw", "headroom_gw", week=None, hour=None)


def audit_deployment(a: AuditInputs, per_technology: bool = False) -> DataFrame:
    """Onshore investment per period against the slowest listed deployment speed.

    With ``per_technology`` every chosen technology is capped at its own speed
    times the period length instead.
    """
    if per_technology:
        q = a.quantities.where(F.col("technology").isin(*domain.ENDOGENOUS))
        sp = a.params.select("technology", (F.col("deploy_speed_gw") * domain.PERIOD_STEP).alias("speed"))
        j = q.join(F.broadcast(sp), "technology", "inner").where(F.col("speed").isNotNull())
    else:
        q = a.quantities.where(F.col("technology") == "onshore")
        sp = a.params.select(F.lit("onshore").alias("technology"), "deploy_speed_gw").groupBy("technology").agg(
            F.min("deploy_speed_gw").alias("speed"))
        j = q.join(F.broadcast(sp), "technology", "left")
    return audit_rows(j, "deployment", "le", "investment_gw", "speed", week=None, hour=None)


def week_sums(hourly: DataFrame, technology: str) -> DataFrame:
    h = hourly.where(F.col("technology") == technology)
    return h.groupBy("plan_id", "technology", "year", "week").agg(
        F.sum("generation_gw").alias("generation_gwh"), F.sum("pumping_gw").alias("pumping_gwh"))


def audit_lake_budget(a: AuditInputs) -> DataFrame:
    w = week_sums(a.hourly, "lake").join(F.broadcast(a.lake_inflows.select("week", "lake_gwh")), "week", "left")
    return audit_rows(w, "lake_budget", "le", "generation_gwh", "lake_gwh", hour=None)


def audit_pumping(a: AuditInputs) -> DataFrame:
    h = a.hourly.where(F.col("technology") == "step")
    return audit_rows(h, "pumping", "le", "pumping_gw", "capacity_gw")


def audit_water_balance(a: AuditInputs, efficiency: float = domain.PUMP_EFFICIENCY) -> DataFrame:
    w = week_sums(a.hourly, "step")
    return audit_rows(w, "water_balance", "le", "generation_gwh", F.lit(efficiency) * F.col("pumping_gwh"), hour=None)


def reservoir_levels(frame: DataFrame, hours: int = domain.RESERVOIR_HOURS,
                     fill: float = domain.RESERVOIR_START_FILL,
                     efficiency: float = domain.PUMP_EFFICIENCY) -> DataFrame:
    """Start- and end-of-hour reservoir level; the sum of earlier hours resets each week."""
    w = _week_window().rowsBetween(Window.unboundedPreceding, -1)
    net = F.lit(efficiency) * F.col("pumping_gw") - F.col("generation_gw")
    start = F.lit(fill * hours) * F.col("capacity_gw") + F.coalesce(F.sum(net).over(w), F.lit(0.0))
    return frame.withColumn("level_start_gwh", start).withColumn("level_end_gwh", F.col("level_start_gwh") + net)


def audit_reservoir(a: AuditInputs, hours: int = domain.RESERVOIR_HOURS) -> DataFrame:
    """Start-of-hour reservoir level between empty and ``hours`` of pump capacity.

    The levels come with the hourly frame; another reservoir size recomputes
    them, since the starting fill scales with it.
    """
    lv = a.hourly.where(F.col("technology") == "step")
    if hours != domain.RESERVOIR_HOURS:
        lv = reservoir_levels(lv, hours=hours)
    floor = audit_rows(lv, "reservoir_floor", "ge", "level_start_gwh", F.lit(0.0))
    ceil = audit_rows(lv, "reservoir_ceiling", "le", "level_start_gwh", F.lit(float(hours)) * F.col("capacity_gw"))
    return floor.unionByName(ceil)


def audit_reserves(a: AuditInputs, totals: DataFrame | None = None) -> DataFrame:
    t = slot_totals(a.hourly) if totals is None else totals
    j = t.join(a.requirement, ["plan_id", "year"], "left")
    return audit_rows(j, "reserves", "eq", "reserve_gw", "requirement_gw", technology=None)


def audit_bounds(a: AuditInputs) -> DataFrame:
    q, h, p = a.quantities, a.hourly, a.params
    present_q = q.where(F.col("n_facts") > 0)
    nonneg_q = audit_rows(present_q, "nonnegative", "ge",
                          F.least("capacity_gw", "investment_gw", "retirement_gw"), F.lit(0.0), week=None, hour=None)
    present_h = h.where(F.col("n_facts") > 0)
    nonneg_h = audit_rows(present_h, "nonnegative", "ge",
                          F.least("generation_gw", "reserve_gw", "pumping_gw"), F.lit(0.0))
    ceiling = audit_rows(q.where(F.col("technology").isin(*domain.ENDOGENOUS)), "ceiling", "le",
                         "capacity_gw", F.lit(domain.ENDOGENOUS_CEILING_GW), week=None, hour=None)
    exo = q.where(F.col("technology").isin(*domain.EXOGENOUS)).join(
        F.broadcast(a.exogenous.select("year", "technology", F.col("gw").alias("exo_gw"))),
        ["year", "technology"], "left")
    exogenous = audit_rows(exo, "exogenous", "eq", "capacity_gw", "exo_gw", week=None, hour=None)
    riv = h.where(F.col("technology") == "river").join(
        F.broadcast(a.river_profile.select("week", "hour", F.col("value_gw").alias("river_gw"))),
        ["week", "hour"], "left")
    river = audit_rows(riv, "river_output", "eq", "generation_gw", "river_gw")
    ini = q.where(F.col("year") == domain.FIRST_YEAR).join(
        F.broadcast(p.select("technology", (F.col("initial_capacity_mw") / 1000.0).alias("initial_gw"))),
        "technology", "left")
    initial = audit_rows(ini, "initial", "eq", "capacity_gw", "initial_gw", week=None, hour=None)
    nn = q.where((F.col("technology") == "nuc_new") & (F.col("year") == 2021))
    nuc_new = audit_rows(nn, "nuc_new_2021", "ge", "investment_gw", F.lit(domain.NUC_NEW_2021_MIN_GW),
                         week=None, hour=None)
    return reduce(DataFrame.unionByName, [nonneg_q, nonneg_h, ceiling, exogenous, river, initial, nuc_new])


def all_audits(a: AuditInputs) -> DataFrame:
    totals = slot_totals(a.hourly)
    parts = [
        audit_adequacy(a, totals), audit_dispatchable(a), audit_renewables(a), audit_ramps(a),
        audit_capacity(a), audit_retrofit(a), audit_deployment(a), audit_lake_budget(a),
        audit_pumping(a), audit_water_balance(a), audit_reservoir(a), audit_reserves(a, totals),
        audit_bounds(a),
    ]
    return reduce(DataFrame.unionByName, parts)


def plan_audit_summary(audits: DataFrame) -> DataFrame:
    """Per plan and rule: rows checked, violated, unknown, the worst slack, and whether the plan passes.

    The pass flag is a window over one plan's rules (a few dozen rows), never
    over the audit rows themselves.
    """
    s = audits.groupBy("plan_id", "rule").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("violated")).alias("violated"),
        F.count_if(F.col("violated").isNull()).alias("unknown"),
        F.min("slack").alias("worst_slack"))
    passes = F.max(F.col("violated")).over(Window.partitionBy("plan_id")) == 0
    return s.select("plan_id", "rule", "checked", "violated", "unknown", "worst_slack", passes.alias("passes"))
