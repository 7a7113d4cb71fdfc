"""End-to-end jobs of a study: prepare its inputs, export parameter files,
sweep every plan under every scenario, store results per scenario and list
what is left to run after a stop.

Jobs that write take an output folder; when none is given they use a fresh
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``)
and, when the session names none, return the same result without writing.
The sweep's results are the exception: their folder there is the same for every
run on a study and zone, so that a later run finds what is done.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators import audits as au
from gridspark.operators import dispatch as di
from gridspark.operators import fleet_costs as fc
from gridspark.operators import fleet_runs as fr
from gridspark.operators import scenarios as sc
from gridspark.plans import model_files
from gridspark.plans.study import Study
from gridspark.session import shared_dir
from gridspark.sources import csv_io, parameter_files, result_store

Z = domain.DEFAULT_ZONE


def _out_dir(spark: SparkSession, out_dir: str | None, name: str) -> str | None:
    if out_dir:
        return out_dir.rstrip("/")
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}" if base else None


def sweep_store(spark: SparkSession, data_dir: str, zone: str = Z) -> str | None:
    """The folder of a study's sweep results under the shared folder, by the study's path and zone.

    It doesn't tell changed inputs at the same path apart: sweep again after a change.
    """
    base = shared_dir(spark)
    study = hashlib.sha256(f"{data_dir.rstrip('/')}\n{zone}".encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/scenario-results-{study}" if base else None


# ---- preparation ------------------------------------------------------------------
def prepared_tables(s: Study) -> dict[str, DataFrame]:
    """Every prepared input of a study, by table name."""
    return {
        "readings": s.current,
        "representative_load": s.load,
        "representative_profiles": s.profiles,
        "annual_totals": s.totals,
        "lake_inflows": s.lake_inflows,
        "vre_profiles": s.vre_factors.unpivot(["zone", "week", "hour"], ["onshore", "PV"], "technology", "value"),
        "availability": s.availability,
        "load_factors": s.load_factors,
        "costs": s.costs_long,
        "annuities": s.annuities,
        "variable_costs": s.variable,
        "calibrated_annuities": s.calibrated,
        "surviving_nuclear": s.surviving,
        "exogenous_capacities": s.exogenous,
        "retrofit_headroom": s.headroom,
        "demand_growth": s.growth,
        "slot_demand": s.slot_demand,
        "forecast_errors": s.errors,
        "register": s.register,
    }


def prepare_study_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         zone: str = Z) -> DataFrame:
    """Run the preparation stage and return a catalogue (table, rows) of its outputs.

    Shared intermediates, the current readings above all, are stored once and
    read back: an executor lost late in the job costs one stage, not the whole
    preparation.  A second run replaces the tables of the first.
    """
    out = _out_dir(spark, out_dir, "study-inputs")
    # Without a shared folder, intermediates lie beside the outputs, in a folder that readers pass over.
    s = Study.shared(spark, data_dir, zone) if shared_dir(spark) or not out else Study(spark, data_dir, zone, f"{out}/_stages")
    if out:
        tables = prepared_tables(s)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}")
        parts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table"), "rows") for n in tables]
    else:
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
                 for n, df in prepared_tables(s).items()]
    return reduce(DataFrame.unionByName, parts)


# ---- parameter files -----------------------------------------------------------------
def parameter_tables(s: Study) -> dict[str, DataFrame]:
    """Parameter tables of the external model, each (keys..., value), bounded in size."""
    by_sheet = {"Capex": "capex", "Fixed_OM": "fixed_OM", "Fuel_costs": "fuel_costs", "Efficiency": "efficiency"}
    out = {name: s.costs_long.where(F.col("sheet") == sheet).select("year", "technology", "value")
           for sheet, name in by_sheet.items()}
    out["annuities"] = s.annuities.select("year", "technology", F.col("annuity").alias("value"))
    out["CO2_price"] = s.co2.select("year", F.col("co2_path").alias("scenario"), F.col("co2_price").alias("value"))
    p = s.params
    out["initial_capacities"] = p.select("technology", (F.col("initial_capacity_mw") / 1000.0).alias("value"))
    out["lifetimes"] = p.select("technology", F.col("lifetime_years").cast("double").alias("value"))
    out["CO2_content"] = p.select("technology", F.col("co2_content").alias("value"))
    out["deploy_speed"] = p.where(F.col("deploy_speed_gw").isNotNull()).select(
        "technology", F.col("deploy_speed_gw").alias("value"))
    out["reserve_requirements"] = p.where(F.col("reserve_rate").isNotNull()).select(
        "technology", F.col("reserve_rate").alias("value"))
    return out


def write_parameter_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the parameter tables in both dialects; returns (parameter, dialect, line).

    The returned lines are exactly the text written, headerless, one file per
    parameter and dialect.
    """
    out = _out_dir(spark, out_dir, "parameter-files")
    s = Study.shared(spark, data_dir)
    parts = []
    for name, df in parameter_tables(s).items():
        for dialect in csv_io.DIALECTS:
            if out:
                csv_io.write_parameter(df, f"{out}/{dialect}/{name}", dialect)
            lines = csv_io.parameter_lines(df, dialect)
            parts.append(lines.select(F.lit(name).alias("parameter"), F.lit(dialect).alias("dialect"), "line"))
    return reduce(DataFrame.unionByName, parts)


def export_model_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model's 23 parameter files for every zone, in both dialects; returns their content as keys and values."""
    s = Study.shared(spark, data_dir)
    found = s.stage(model_files.model_parameters(s))
    out = _out_dir(spark, out_dir, "model-inputs")
    if out:
        model_files.write_model_files(found, out)
    return found


def check_parameter_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check hand-edited parameter files line by line; returns each line with its status, keys and value.

    The good parameters are stored as one typed table, ``parameters``, and all
    other lines with their status as ``quarantine``.
    """
    s = Study.shared(spark, data_dir)
    checked = s.stage(parameter_files.checked_lines(s.raw("parameter_lines"), s.raw("model_inputs")))
    out = _out_dir(spark, out_dir, "checked-parameters")
    if out:
        parameter_files.typed_parameters(checked).write.mode("overwrite").parquet(f"{out}/parameters")
        bad = checked.where("status != 'ok'").select("line_id", "study_id", "file", "line_no", "status")
        bad.join(s.raw("parameter_lines").select("line_id", "text"), "line_id").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("line_id", "study_id", "file", "line_no", "status", *parameter_files.KEYS, "value")


# ---- the sweep ----------------------------------------------------------------------------
def scenario_array() -> F.Column:
    """The 432 scenarios as an array of label structs, generated from the axes."""
    combos = [[]]
    for _, labels in sc.AXES:
        combos = [c + [v] for c in combos for v in labels]
    return F.array(*[F.struct(*[F.lit(v).alias(a) for v, a in zip(c, sc.AXIS_NAMES)]) for c in combos])


def sweep_scenarios(spark: SparkSession, data_dir: str, zone: str = Z, store_dir: str | None = None) -> DataFrame:
    """Dispatch, cost and audit every plan under every scenario; keep the cheapest passing plan.

    A plan's dispatch depends on the demand and CO2 labels only, so the merit
    order runs for the 12 (demand, CO2) combinations per plan and the 36
    annuity combinations enter only through fixed cost; the audits depend on
    the scenario only through demand (adequacy).  Parts are computed at their
    own grain and joined out to the 432 scenarios at the end, on a few rows per
    plan.  Slot totals, which two audits read, and the joined pairs, from which
    plans are chosen and flagged, are staged.  Per scenario, the cheapest passing plan (by the cost of its own
    dispatch) is flagged ``chosen``; results are stored per scenario when a
    store folder is given or a shared folder is configured.
    """
    s = Study.shared(spark, data_dir, zone)
    plans = s.plans.select("plan_id")
    pairs = plans.select("plan_id", F.inline(scenario_array())).withColumn(
        "scenario_id", F.concat_ws("_", *sc.AXIS_NAMES))

    # fixed cost per plan and scenario, summed per cost label rather than per scenario
    cap = s.plan_capacity.groupBy("plan_id", "technology", "year").agg(F.sum("capacity_gw").alias("cap"))
    fixed = sc.plan_fixed_costs(pairs, cap, s.scenario_costs())

    # variable cost of the plan's own dispatch per CO2 path
    scale = domain.DAYS_PER_YEAR / (domain.N_WEEKS * 7) / 1000.0
    gen = s.plan_dispatch.groupBy("plan_id", "technology", "year").agg(F.sum("generation_gw").alias("gen"))
    var = s.variable.select("year", "technology", F.col("co2_path").alias("co2"), "variable_cost")
    gen = gen.where(F.col("gen").isNotNull()).select(
        "*", F.explode(F.array(*[F.lit(c) for c in domain.CO2_PATHS])).alias("co2"))
    own_var = gen.join(F.broadcast(var), ["year", "technology", "co2"], "left").groupBy("plan_id", "co2").agg(
        F.when(~F.bool_or(F.col("variable_cost").isNull()),
               F.sum(F.col("gen") * F.col("variable_cost")) * scale).alias("variable_meur"))

    # merit-order dispatch under each (demand, CO2) combination
    caps = s.year_caps.drop("demand", "co2").select(
        "*", F.explode(F.array(*[F.lit(d) for d in domain.DEMAND_SCENARIOS])).alias("demand"))
    res = di.residual_frame(caps, s.zone_vre_factors, s.zone_river, s.slot_demand)
    hydro = di.allocate_hydro(res, s.zone_availability, s.zone_lake_inflows, keys=("plan_id", "demand"))
    hydro = hydro.select("*", F.explode(F.array(*[F.lit(c) for c in domain.CO2_PATHS])).alias("co2"))
    merit = di.merit_order_dispatch(hydro, s.zone_availability, s.variable, keys=("plan_id", "demand", "co2"))
    merit_cost = merit.groupBy("plan_id", "demand", "co2").agg(
        (F.sum(F.col("generation_gw") * F.col("cost")) * scale).alias("merit_variable_meur"),
        (F.sum(F.when(F.col("technology") == domain.MERIT_ORDER[0], F.col("shortfall_gw")))).alias("merit_shortfall_gwh"))

    # audits: adequacy per demand label, every other rule once per plan
    a = s.audit_inputs
    totals = s.stage(au.slot_totals(a.hourly))
    by_demand = totals.drop("demand").select(
        "*", F.explode(F.array(*[F.lit(d) for d in domain.DEMAND_SCENARIOS])).alias("demand"))
    d = a.slot_demand.select(F.col("scenario").alias("demand"), "year", "week", "hour", "demand_gw")
    adequacy = by_demand.join(F.broadcast(d), ["demand", "year", "week", "hour"], "left").groupBy("plan_id", "demand").agg(
        F.count_if((F.col("generation_gw") - F.col("demand_gw") - F.col("pumping_gw"))
                   < -domain.VIOLATION_TOLERANCE).alias("adequacy_violations"))
    others = reduce(DataFrame.unionByName, [
        au.audit_dispatchable(a), au.audit_renewables(a), au.audit_ramps(a), au.audit_capacity(a),
        au.audit_retrofit(a), au.audit_deployment(a), au.audit_lake_budget(a), au.audit_pumping(a),
        au.audit_water_balance(a), au.audit_reservoir(a), au.audit_reserves(a, totals), au.audit_bounds(a)])
    other_v = others.groupBy("plan_id").agg(F.count_if(F.col("violated")).alias("other_violations"))

    j = (pairs.join(fixed, ["plan_id", "scenario_id"], "left")
         .join(own_var, ["plan_id", "co2"], "left")
         .join(merit_cost, ["plan_id", "demand", "co2"], "left")
         .join(adequacy, ["plan_id", "demand"], "left")
         .join(other_v, "plan_id", "left"))
    violations = F.coalesce("adequacy_violations", F.lit(0)) + F.coalesce("other_violations", F.lit(0))
    j = j.withColumn("violations", violations.cast("bigint")).withColumn("passes", F.col("violations") == 0)
    j = s.stage(j.withColumn("cost_meur", F.col("fixed_meur") + F.col("variable_meur")))
    best = j.where(F.col("passes") & F.col("cost_meur").isNotNull()).groupBy("scenario_id").agg(
        F.min(F.struct("cost_meur", "plan_id")).getField("plan_id").alias("_best"))
    j = j.join(best, "scenario_id", "left").withColumn("chosen", F.coalesce(F.col("_best") == F.col("plan_id"), F.lit(False)))
    out = j.select("scenario_id", F.col("plan_id").cast("bigint"), "fixed_meur", "variable_meur", "cost_meur",
                   "merit_variable_meur", "merit_shortfall_gwh", "violations", "passes", "chosen")
    target = store_dir or sweep_store(spark, data_dir, zone)
    if target:
        result_store.write_scenario_results(out, target)
        return result_store.read_results(spark, target).select(*out.columns)
    return out


def fleet_cost_sweep(spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Cost of every planned fleet under all cost assumptions of its demand scenario.

    Fleets are worked out in batches, and each batch is stored wholly or not at
    all.  A run after a stop skips the pairs that are stored.  By default the
    store's folder depends on the tables' content, so changed inputs start anew.
    """
    s = Study.shared(spark, data_dir)
    pathways, inputs = s.raw("fleet_pathways"), s.raw("model_inputs")
    pairs, units = fc.scenario_pairs(fr.own_scenarios(pathways)), s.stage(fc.unit_costs(inputs))
    base = shared_dir(spark)
    if not store_dir and not base:
        return fc.fleet_scenario_costs(pairs, pathways, units)
    store = store_dir or f"{base.rstrip('/')}/fleet-costs-{content_key(pathways, inputs)}"
    for batch in range(batches):
        mine = F.pmod(F.xxhash64("fleet_id"), F.lit(batches)) == batch
        pending, stored = pairs.where(mine), result_store.read_results(spark, store)
        if stored:
            pending = pending.join(stored.select("fleet_id", "scenario_id"), ["fleet_id", "scenario_id"], "left_anti")
        found = s.stage(fc.fleet_scenario_costs(pending, pathways.where(mine), units))
        if not found.isEmpty():
            result_store.commit_results(spark, store, {result_store.RESULTS: found}, adds=True)
    stored = result_store.read_results(spark, store)
    return stored or fc.fleet_scenario_costs(pairs, pathways, units)


def content_key(*tables: DataFrame) -> str:
    """A short name for the content of tables, whatever the order of their rows."""
    parts = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in tables]
    return hashlib.sha256(repr([tuple(p) for p in parts]).encode()).hexdigest()[:16]


# ---- result store and incremental reruns ---------------------------------------------------
def store_plan_results(spark: SparkSession, data_dir: str, store_dir: str | None = None, zone: str = Z) -> str | None:
    """Store every plan's results and its audit summary, by scenario, in one commit; returns the store's folder."""
    s = Study.shared(spark, data_dir, zone)
    store = _out_dir(spark, store_dir, "plan-results")
    if store:
        audits = s.audit_summary.join(s.plans.select("plan_id", "scenario_id"), "plan_id")
        result_store.commit_results(spark, store, {result_store.RESULTS: s.plan_results, "audits": audits})
    return store


def plan_results(spark: SparkSession, data_dir: str, store_dir: str | None = None, zone: str = Z) -> DataFrame:
    """Store every plan's results with its audits; returns capacity, energy, emissions and cost by technology and year."""
    store = store_plan_results(spark, data_dir, store_dir, zone)
    found = result_store.read_results(spark, store) if store else None
    s = Study.shared(spark, data_dir, zone)
    return (found or s.plan_results).select(
        "scenario_id", F.col("plan_id").cast("bigint"), "technology", F.col("year").cast("int"), "capacity_gw", "energy_twh", "share",
        "emissions_mt", "fixed_cost_meur", "variable_cost_meur")


def scenario_result_store(spark: SparkSession, data_dir: str, store_dir: str | None = None, zone: str = Z) -> DataFrame:
    """Store every plan's results with its audits; returns what the store then holds for each plan.

    Cost is null where a part of it is unknown; ``passes`` tells whether the
    plan keeps every rule.
    """
    store = store_plan_results(spark, data_dir, store_dir, zone)
    s = Study.shared(spark, data_dir, zone)
    results = result_store.read_results(spark, store) if store else s.plan_results
    audits = result_store.read_results(spark, store, "audits") if store else s.audit_summary
    cost = F.col("fixed_cost_meur") + F.col("variable_cost_meur")
    plans = results.groupBy("scenario_id", "plan_id").agg(
        F.count(F.lit(1)).alias("rows"), F.when(F.count_if(cost.isNull()) == 0, F.sum(cost)).alias("cost_meur"), F.sum("emissions_mt").alias("emissions_mt"))
    checks = audits.groupBy("plan_id").agg(F.sum("violated").alias("violated"), F.bool_and("passes").alias("passes"))
    return plans.join(checks, "plan_id", "left").select("scenario_id", "plan_id", "rows", "cost_meur", "emissions_mt", "violated", "passes")


def pending_scenarios(spark: SparkSession, data_dir: str, store_dir: str | None = None, zone: str = Z) -> DataFrame:
    """(scenario_id, plan_id) pairs of the sweep without a committed result.

    Results are looked for in ``store_dir``, by default where the sweep of this
    study and zone keeps them; without a shared folder nothing is stored and
    every pair is pending.
    """
    s = Study.shared(spark, data_dir)
    pairs = s.plans.select("plan_id", F.inline(scenario_array())).select(
        F.concat_ws("_", *sc.AXIS_NAMES).alias("scenario_id"), F.col("plan_id").cast("bigint"))
    store = store_dir or sweep_store(spark, data_dir, zone)
    return sc.pending_pairs(pairs, result_store.committed_pairs(spark, store)) if store else pairs
