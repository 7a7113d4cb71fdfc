"""Planted violations for the audits, and the stateful jobs: revision store,
streaming daily load, result store and parameter files."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators import audits as au
from gridspark.operators import dispatch as di
from gridspark.operators import fleet as fl
from gridspark.plans import jobs
from gridspark.plans.study import Study
from gridspark.sources import csv_io, meter
from gridspark.streaming import daily_zone_load as dz
from gridspark.streaming import meter_store
from tests.compare import assert_same_rows

PLAN = 7
SCENARIO = "EFF_low_high_40_high"


@pytest.fixture(scope="module")
def audit_inputs(spark):
    caps = {"coal": 10.0, "step": 2.0, "onshore": 5.0}
    cap_rows = []
    for t in domain.TECHNOLOGIES:
        for y in domain.MODEL_YEARS:
            inv = 5.0 if (t == "onshore" and y == 2017) else 0.0
            cap_rows.append((PLAN, SCENARIO, t, y, caps.get(t, 0.0), inv, 0.0))
    plan_capacity = spark.createDataFrame(
        cap_rows, "plan_id bigint, scenario_id string, technology string, year int, capacity_gw double, "
                  "investment_gw double, retirement_gw double")
    # planted: a coal jump at hour 10 of week 1, 2015; step output above 80 % of pumping in week 2
    dispatch = spark.createDataFrame(
        [(PLAN, "coal", 2015, 1, 10, 5.0, 0.0), (PLAN, "step", 2015, 2, 3, 4.0, 0.0)],
        "plan_id bigint, technology string, year int, week int, hour int, generation_gw double, reserve_gw double")
    # planted: pumping above the 2 GW pump capacity
    pumping = spark.createDataFrame([(PLAN, 2015, 1, 5, 3.0), (PLAN, 2015, 2, 1, 1.0)],
                                    "plan_id bigint, year int, week int, hour int, pumping_gw double")
    params = spark.createDataFrame(
        [(t, 0.0, 0.0, 40, {"onshore": 4.0, "PV": 2.0}.get(t), {"onshore": 0.03}.get(t), {"coal": 0.08}.get(t))
         for t in domain.TECHNOLOGIES],
        "technology string, co2_content double, initial_capacity_mw double, lifetime_years int, "
        "deploy_speed_gw double, reserve_rate double, ramp_rate double")
    plans = fl.plan_ids(plan_capacity)
    quantities = fl.plan_quantities(plan_capacity, plans)
    hourly = au.hourly_plan_frame(quantities, plans, dispatch, pumping)
    empty = spark.createDataFrame([], "x int")
    return au.AuditInputs(
        plans=plans, quantities=quantities, hourly=hourly, slot_demand=empty, availability=empty,
        vre_factors=empty, river_profile=empty, lake_inflows=empty, params=params,
        expected=fl.expected_capacity(quantities, params), headroom=empty, exogenous=empty,
        requirement=fl.reserve_requirement(plan_capacity, params))


def violations(df):
    return sorted((r.rule, r.technology, r.year, r.week, r.hour) for r in df.where("violated").collect())


def test_pumping_audit_names_the_planted_hour(audit_inputs):
    df = au.audit_pumping(audit_inputs)
    assert df.count() == domain.N_PERIODS * domain.N_WEEKS * domain.HOURS_PER_WEEK
    assert violations(df) == [("pumping", "step", 2015, 1, 5)]


def test_ramp_audit_names_the_rise_and_the_fall(audit_inputs):
    v = [x for x in violations(au.audit_ramps(audit_inputs)) if x[1] == "coal"]
    assert v == [("ramp_down", "coal", 2015, 1, 11), ("ramp_up", "coal", 2015, 1, 10)]


def test_water_balance_audit(audit_inputs):
    assert violations(au.audit_water_balance(audit_inputs)) == [("water_balance", "step", 2015, 2, None)]


def test_deployment_audit_uses_the_slowest_speed(audit_inputs):
    df = au.audit_deployment(audit_inputs)
    assert violations(df) == [("deployment", "onshore", 2017, None, None)]
    assert {r.rhs for r in df.collect()} == {2.0}


def test_reservoir_audit_tracks_the_level(audit_inputs):
    lv = au.reservoir_levels(audit_inputs.hourly.where("technology = 'step' and year = 2015 and week = 2"))
    got = {r.hour: r.level_start_gwh for r in lv.collect()}
    assert got[1] == pytest.approx(30.0) and got[2] == pytest.approx(30.8) and got[4] == pytest.approx(26.8)


def test_summary_fails_the_plan(audit_inputs):
    parts = au.audit_pumping(audit_inputs).unionByName(au.audit_water_balance(audit_inputs))
    s = {r.rule: r for r in au.plan_audit_summary(parts).collect()}
    assert s["pumping"].violated == 1 and s["pumping"].checked == 18144
    assert not s["water_balance"].passes


def _feed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/meter_readings.parquet")


def test_revision_store_is_order_and_batch_invariant(spark, small_dir, tmp_path):
    raw = _feed(spark, small_dir)
    expected = meter_store.merged_readings(meter_store.revision_rows(raw)).toPandas()
    store = meter_store.MeterRevisionStore(spark, str(tmp_path / "store"))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    for p in reversed(parts):
        store.merge(p)
    got = store.readings().toPandas()
    assert_same_rows(got[expected.columns], expected, ["feed_id", "reading_date", "reading_time"])
    store.merge(parts[0])
    again = store.readings().toPandas()
    assert_same_rows(again[expected.columns], expected, ["feed_id", "reading_date", "reading_time"])
    assert store.quarantine().count() == meter.meter_quarantine(raw).distinct().count()


def test_stream_equals_batch_with_late_revisions_and_restart(spark, small_dir, tmp_path):
    raw = _feed(spark, small_dir)
    src = tmp_path / "arrivals"
    out = str(tmp_path / "daily")
    # arrival batches by publication time, the order a live feed would deliver them
    ordered = raw.withColumn("_b", F.when(F.col("published_at") < "2015-05-01", 1)
                             .when(F.col("published_at") < "2015-09-01", 2).otherwise(3))
    src.mkdir()

    def arrive(df, name):
        df.toPandas().to_parquet(src / f"{name}.parquet", index=False, coerce_timestamps="us")

    for b in (1, 2):
        arrive(ordered.where(F.col("_b") == b).drop("_b"), f"part{b}")
    q = dz.start_daily_zone_load(spark, str(src), out, file_glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    arrive(ordered.where(F.col("_b") == 3).drop("_b"), "part3")
    # made-up late revision: republishes an early reading days later with new values
    first = raw.where("reading_time = '05:00' and zone is not null and consumption_mw is not null").limit(1)
    late = first.withColumn("consumption_mw", F.col("consumption_mw") + 1000.0).withColumn(
        "published_at", F.col("published_at") + F.expr("INTERVAL 30 DAYS"))
    arrive(late, "part4")
    q = dz.start_daily_zone_load(spark, str(src), out, file_glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    got = dz.read_daily(spark, out).toPandas()
    everything = raw.unionByName(late)
    want = dz.daily_zone_totals(meter.current_hourly_readings(everything)).toPandas()
    assert_same_rows(got[want.columns], want, ["zone", "day"], rel=1e-9)


def test_parameter_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2015, "PV", 1.5), (2016, "coal", None), (2017, "TAC", 1.0e-4)],
                               "year int, technology string, value double")
    for dialect in csv_io.DIALECTS:
        path = str(tmp_path / dialect)
        csv_io.write_parameter(df, path, dialect)
        back = csv_io.read_parameter(spark, path, "year int, technology string, value double", dialect)
        assert sorted(back.collect()) == sorted(df.collect())
    lines = {r.line for r in csv_io.parameter_lines(df, "comma").collect()}
    assert "2015;PV;1,5" in lines and "2016;coal;NA" in lines


def test_nothing_is_pending_after_a_sweep(spark, small_dir):
    before = jobs.pending_scenarios(spark, small_dir).count()
    assert before == 432 * spark.read.parquet(f"{small_dir}/plan_capacity.parquet").select("plan_id").distinct().count()
    assert jobs.sweep_scenarios(spark, small_dir).count() == before
    assert jobs.pending_scenarios(spark, small_dir).count() == 0
    assert jobs.pending_scenarios(spark, small_dir, zone="another zone").count() == before


def _fixed_by_brute_force(pairs, cap, costs):
    every = cap.where("cap IS NOT NULL").crossJoin(pairs.select("scenario_id").distinct())
    per_scenario = every.join(costs.select("scenario_id", "year", "technology", "fixed_cost"),
                              ["scenario_id", "year", "technology"], "left").groupBy("plan_id", "scenario_id").agg(
        F.when(F.count_if(F.col("fixed_cost").isNull()) == 0,
               F.sum(F.col("cap") * F.col("fixed_cost"))).alias("fixed_meur"))
    return pairs.select("plan_id", "scenario_id").join(per_scenario, ["plan_id", "scenario_id"], "left")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fixed_cost_by_label_equals_the_per_scenario_sum(spark, data_root, folder):
    from gridspark.operators import scenarios as sc
    from gridspark.plans.study import Study

    s = Study(spark, f"{data_root}/{folder}")
    pairs = s.plans.select("plan_id", F.inline(jobs.scenario_array())).withColumn(
        "scenario_id", F.concat_ws("_", *sc.AXIS_NAMES))
    cap = s.plan_capacity.groupBy("plan_id", "technology", "year").agg(F.sum("capacity_gw").alias("cap"))
    costs = s.scenario_costs()
    got = sc.plan_fixed_costs(pairs, cap, costs).toPandas()
    want = _fixed_by_brute_force(pairs, cap, costs).toPandas()
    assert_same_rows(got, want, ["plan_id", "scenario_id"], rel=1e-9)


def test_fixed_cost_is_unknown_where_a_needed_cost_is(spark):
    from gridspark.operators import scenarios as sc

    # made-up costs: one renewables label has no onshore cost, coal costs are fixed
    costs = spark.createDataFrame(
        [(f"D_{r}_c_40_n", 2015, t, c) for r, t, c in
         [("low", "onshore", 2.0), ("high", "onshore", None), ("low", "coal", 3.0), ("high", "coal", 3.0)]],
        "scenario_id string, year int, technology string, fixed_cost double")
    pairs = spark.createDataFrame(
        [(p, f"D_{r}_c_40_n", "D", r, "c", "40", "n") for p in (1, 2, 3) for r in ("low", "high")],
        "plan_id bigint, scenario_id string, demand string, renewables string, co2 string, retrofit string, "
        "new_nuclear string")
    # plan 1 has onshore only, plan 2 onshore and coal, plan 3 no capacity rows
    cap = spark.createDataFrame([(1, "onshore", 2015, 5.0), (2, "onshore", 2015, 1.0), (2, "coal", 2015, 4.0)],
                                "plan_id bigint, technology string, year int, cap double")
    got = {(r.plan_id, r.scenario_id): r.fixed_meur for r in sc.plan_fixed_costs(pairs, cap, costs).collect()}
    want = {(r.plan_id, r.scenario_id): r.fixed_meur for r in _fixed_by_brute_force(pairs, cap, costs).collect()}
    assert got == pytest.approx(want)
    assert got[(1, "D_high_c_40_n")] is None and got[(2, "D_high_c_40_n")] is None
    assert got[(2, "D_low_c_40_n")] == pytest.approx(14.0)
    assert got[(3, "D_low_c_40_n")] is None


def test_plan_results_of_a_small_plan(spark):
    """Energy without a capacity row, a quantity of 0 without a cost, unknown costs and repeated rows."""
    name = "EFF_low_high_40_high"
    capacity = spark.createDataFrame(
        [(1, name, "PV", 2031, 5.0), (1, name, "coal", 2031, None), (1, name, "lake", 2031, 2.0)],
        "plan_id bigint, scenario_id string, technology string, year int, capacity_gw double")
    dispatch = spark.createDataFrame(
        [(1, "PV", 2031, 42.0), (1, "PV", 2031, 42.0), (1, "coal", 2031, 84.0), (1, "TAC", 2031, 42.0), (2, "PV", 2031, None)],
        "plan_id bigint, technology string, year int, generation_gw double")
    scenario = spark.createDataFrame([(name, 2031, "PV", 10.0, 0.0), (name, 2031, "coal", None, 50.0)],
                                     "scenario_id string, year int, technology string, fixed_cost double, variable_cost double")
    sheets = spark.createDataFrame([(2031, "PV", 1.0), (2031, "coal", 0.4), (2031, "TAC", 0.0)], "year int, technology string, efficiency double")
    content = spark.createDataFrame([("PV", 0.0), ("coal", 0.3), ("TAC", 0.2)], "technology string, co2_content double")
    found = di.plan_results(capacity, dispatch, fl.plan_ids(capacity), scenario, sheets, content).collect()
    rows = {(r["plan_id"], r["technology"]): tuple(r)[4:] for r in found}
    twh = 0.365
    assert rows[1, "PV"] == pytest.approx((5.0, 2 * twh, 0.4, 0.0, 50.0, 0.0))
    assert rows[1, "coal"] == pytest.approx((0.0, 2 * twh, 0.4, 2 * twh * 0.75, 0.0, 100 * twh))
    assert rows[1, "TAC"] == (0.0, pytest.approx(twh), pytest.approx(0.2), None, 0.0, None)
    assert rows[1, "lake"] == (2.0, 0.0, 0.0, 0.0, None, 0.0)
    assert rows[2, "PV"] == (0.0, 0.0, None, 0.0, 0.0, 0.0) and {r["scenario_id"] for r in found} == {name, None}


def test_ingest_stores_typed_rows_beside_rejected_ones(spark, odd_dir, tmp_path):
    s = Study(spark, odd_dir, stage_dir=str(tmp_path))
    for name in ("readings", "forecasts", "costs", "register", "monthly"):
        assert getattr(s, f"ingested_{name}").count() == spark.read.parquet(f"{s.stage_dir}/{name}").count() > 0
        bad = spark.read.parquet(f"{s.stage_dir}/{name}_quarantine")
        assert bad.where("reason IS NULL").count() == 0
    raw = spark.read.parquet(f"{odd_dir}/meter_readings.parquet")
    counts = spark.read.parquet(f"{s.stage_dir}/readings_counts").first()
    assert sum(counts) == raw.count() and counts["quarantined"] == meter.meter_quarantine(raw).count() > 0


def test_plan_audits_read_no_meter_data(spark, small_dir, tmp_path):
    s = Study(spark, small_dir, stage_dir=str(tmp_path))
    for audit in (au.audit_pumping, au.audit_water_balance, au.audit_reservoir, au.audit_ramps, au.audit_capacity):
        assert audit(s.audit_inputs).count() > 0
    assert "current" not in s.__dict__ and "forecasts" not in s.__dict__


def test_study_inputs_can_be_prepared_again(spark, small_dir, tmp_path):
    first, second = (jobs.prepare_study_inputs(spark, small_dir, str(tmp_path / "inputs")).collect() for _ in range(2))
    assert sorted(first) == sorted(second) and all(r["rows"] for r in first if r["table"] != "retrofit_headroom")
