"""Hand-made cases for the operators, on small rows built here."""

import math
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridspark.functions import columns as C
from gridspark.operators import costs as co
from gridspark.operators import dispatch as di
from gridspark.operators import fleet as fl
from gridspark.operators import forecast as fc
from gridspark.operators import profiles as pr
from gridspark.operators import timeseries as ts
from gridspark.sources import meter, plant_register

MEASURES = ", ".join(f"{m} double" for m in meter.MEASURES)
RAW_METER = f"feed_id bigint, zone string, reading_date string, reading_time string, {MEASURES}, published_at timestamp_ntz"


def one(df, col):
    return df.collect()[0][col]


def test_annuity_spot_value(spark):
    df = spark.createDataFrame([(1840.0, 20)], "capex double, life int")
    assert one(df.select(C.annuity("capex", "life").alias("a")), "a") == pytest.approx(187.408064234597, rel=1e-12)


def test_annuity_null_for_bad_life(spark):
    df = spark.createDataFrame([(1840.0, 0), (1840.0, None)], "capex double, life int")
    assert [r.a for r in df.select(C.annuity("capex", "life").alias("a")).collect()] == [None, None]


@pytest.mark.parametrize("target, fuel, lf, om, expected", [
    (110 + (70 - 110) / 35.0, 7.3, 0.9, 169.0, 631.676514285714),
    (42.0, 7.3, 0.7551069747929207, 170.0, 59.5313773417537),
    (40.0, 7.3, 0.7551069747929207, 170.0, 46.3019031433818),
])
def test_calibrated_annuity_spot_values(spark, target, fuel, lf, om, expected):
    df = spark.createDataFrame([(target, fuel, 1.0, lf, om)], "t double, f double, e double, lf double, om double")
    a = co.calibrate_annuity(F.col("t"), "f", "e", F.col("lf"), F.col("om"))
    assert one(df.select(a.alias("a")), "a") == pytest.approx(expected, rel=1e-9)


def test_exponential_targets_meet_the_spot_values(spark):
    t = co.lcoe_targets(spark).where(F.col("year") == 2016)
    rows = {(r.technology, r.scenario): r.target for r in t.collect()}
    df = spark.createDataFrame([(rows[("onshore", "low")], 0.24868927947973882, 45.33),
                                (rows[("PV", "high")], 0.14480894653491755, 13.0)], "t double, lf double, om double")
    a = co.calibrate_annuity(F.col("t"), F.lit(0.0), F.lit(1.0), F.col("lf"), F.col("om"))
    got = [r.a for r in df.select(a.alias("a")).collect()]
    assert got == pytest.approx([124.330199501932, 96.188370803599], rel=1e-9)
    ends = co.lcoe_targets(spark).where(F.col("year").isin(2015, 2050) & (F.col("technology") == "onshore"))
    assert sorted((r.year, r.scenario, round(r.target, 9)) for r in ends.collect()) == [
        (2015, "high", 82.0), (2015, "low", 82.0), (2050, "high", 60.0), (2050, "low", 40.0)]


def test_inspection_fill_cascades(spark):
    df = spark.createDataFrame([(2010, None, None, None), (None, 2001, None, None), (2000, None, 2025, None)],
                               "visit1 int, visit2 int, visit3 int, visit4 int")
    out = plant_register.impute_milestones(df).collect()
    assert [(r.visit1, r.visit2, r.visit3, r.visit4, r.imputed) for r in out] == [
        (2010, 2020, 2030, 2040, 3), (None, 2001, 2011, 2021, 2), (2000, 2010, 2025, 2035, 2)]


def test_surviving_nuclear_example(spark):
    units = spark.createDataFrame([("Z", 880, 2019), ("Z", 915, 2019), ("Z", 61215, 2060), ("Z", 500, None)],
                                  "zone string, net_mw int, visit4 int")
    out = {r.year: (r.gw, r.unknown_units) for r in fl.surviving_nuclear(units).collect()}
    assert out[2019][0] == pytest.approx(63.01)
    assert out[2020][0] == pytest.approx(61.215)
    assert out[2050][1] == 1
    gws = [out[y][0] for y in range(2015, 2051)]
    assert all(a >= b for a, b in zip(gws, gws[1:]))
    gone = spark.createDataFrame([("Y", 900, 2016)], "zone string, net_mw int, visit4 int")
    assert {r.year: r.gw for r in fl.surviving_nuclear(gone).collect()}[2017] == 0.0


def _meter_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_METER)


def test_only_valid_on_the_hour_rows_survive(spark):
    t = datetime(2015, 1, 5, 12)
    vals = (1.0, -2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
    rows = [(1, "Z", "2015-01-05", "10:00", *vals, t), (1, "Z", "2015-01-05", "10:30", *vals, t),
            (1, "Z", "2015-01-05", "10:15", *([None] * 7), t),
            # made-up footer text, as the feed carries at its end
            (1, None, "Made-up disclaimer line", None, *([None] * 7), None)]
    raw = _meter_rows(spark, rows)
    cur = meter.current_hourly_readings(raw).collect()
    assert [(r.ts, r.exchange_mw) for r in cur] == [(datetime(2015, 1, 5, 10), -2.0)]
    rejected, seen = meter.counted_quarantine(raw)
    n_rejected = rejected.count()
    counts = Row(**seen.get)
    assert counts.quarantined == n_rejected
    assert (counts.kept, counts.dropped_minute, counts.quarantined) == (1, 1, 2)


def test_latest_revision_wins_and_repeats_count_once(spark):
    early, late = datetime(2015, 1, 5, 11), datetime(2015, 1, 8, 9)
    rows = [(1, "Z", "2015-01-05", "10:00", 10.0, *([0.0] * 6), early),
            (1, "Z", "2015-01-05", "10:00", 20.0, *([0.0] * 6), late),
            (1, "Z", "2015-01-05", "10:00", 20.0, *([0.0] * 6), late),
            (1, "A", "2015-01-05", "10:00", 40.0, *([0.0] * 6), late)]
    cur = meter.current_hourly_readings(_meter_rows(spark, rows)).collect()
    assert len(cur) == 1
    assert cur[0].consumption_mw == pytest.approx(30.0)
    assert cur[0].zone == "A" and cur[0].published_at == late


def test_slots_come_from_the_timestamp(spark):
    df = spark.createDataFrame([(datetime(2015, 1, 4, 0),), (datetime(2015, 12, 26, 23),)], "ts timestamp_ntz")
    out = [(r.w, r.h) for r in df.select(C.week_of("ts").alias("w"), C.hour_of_week("ts").alias("h")).collect()]
    assert out == [(1, 1), (6, 168)]


def test_solar_clamps_after_averaging(spark):
    t = datetime(2015, 1, 1)
    cur = spark.createDataFrame(
        [(1, datetime(2015, 1, 4, 0), "Z", 0.0, 0.0, -4.0, 1.0, 0.0, 0.0, 0.0, t),
         (1, datetime(2015, 1, 11, 0), "Z", 0.0, 0.0, 2.0, -3.0, 0.0, 0.0, 0.0, t)],
        f"feed_id bigint, ts timestamp_ntz, zone string, {MEASURES}, published_at timestamp_ntz")
    monthly = spark.createDataFrame([("capacity_mw", "Z", 1, "PV", 10.0), ("capacity_mw", "Z", 1, "onshore", 10.0)],
                                    "kind string, zone string, month int, technology string, value double")
    f = pr.vre_capacity_factors(cur, monthly).collect()[0]
    assert f.PV == 0.0
    assert f.onshore == pytest.approx(-0.1)


def test_reserve_rate_quantile_and_forecast_error_example(spark):
    e = spark.createDataFrame([(1, "wind", float(v) if v is not None else None) for v in (1, 2, 4, 10, None)],
                              "feed_id bigint, technology string, error_n double")
    r = fc.reserve_rates(e).collect()[0]
    assert r.rate == pytest.approx(9.82) and r.n == 4
    aligned = spark.createDataFrame(
        [(1, "wind", datetime(2015, 1, 1, h), f, o) for h, (f, o) in enumerate([(3.0, 4.0), (4.0, 3.0), (0.0, 0.0)])],
        "feed_id bigint, technology string, ts timestamp_ntz, forecast_mw double, outturn_mw double")
    errs = fc.forecast_errors(aligned)
    assert max(r.error_n for r in errs.collect()) == pytest.approx(math.sqrt(0.5))
    assert fc.reserve_rates(errs).collect()[0].rate == pytest.approx(0.6929646455628165, rel=1e-12)


def test_approx_rate_is_within_the_rank_bound(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.gauss(0, 1) for _ in range(20000)]
    e = spark.createDataFrame([(1, "solar", v) for v in vals], "feed_id bigint, technology string, error_n double")
    r = fc.approx_reserve_rates(e).collect()[0]
    s = sorted(vals)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == r.rate]
    assert r.n == n and ranks
    assert min(abs(k - 0.99 * n) for k in ranks) <= 0.001 * n + 1


def test_error_density_matches_a_direct_sum(spark):
    import numpy as np

    vals = [0.3, -0.1, 0.25, 0.8, -0.4, 0.05]
    e = spark.createDataFrame([(1, "wind", datetime(2015, 1, 1, i), v) for i, v in enumerate(vals)],
                              "feed_id bigint, technology string, ts timestamp_ntz, error_n double")
    out = sorted(fc.error_density(e, n_points=16).collect(), key=lambda r: r.point)
    x = np.array(vals)
    q1, q3 = np.percentile(x, [25, 75])
    bw = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 16)
    dens = [np.mean(np.exp(-0.5 * ((g - x) / bw) ** 2) / math.sqrt(2 * math.pi) / bw) for g in grid]
    assert out[0].bandwidth == pytest.approx(bw)
    assert [r.x for r in out] == pytest.approx(list(grid))
    assert [r.density for r in out] == pytest.approx(dens)


def test_expected_capacity_example(spark):
    params = spark.createDataFrame([("onshore", 0.0, 20)], "technology string, initial_capacity_mw double, lifetime_years int")
    q = spark.createDataFrame([(1, "onshore", 2015 + 2 * (p - 1), p, 1.0 if p == 1 else 0.0) for p in range(1, 19)],
                              "plan_id bigint, technology string, year int, period int, investment_gw double")
    out = {r.period: r for r in fl.expected_capacity(q, params).collect()}
    assert [p for p, r in out.items() if r.retirement_gw > 0] == [11]
    assert all(out[p].capacity_gw == pytest.approx(1.0) for p in range(2, 12))
    assert out[1].capacity_gw == 0.0 and out[12].capacity_gw == pytest.approx(0.0)


def test_storage_level_example(spark):
    disp = spark.createDataFrame([(1, "step", 2015, 1, 1, 0.0)],
                                 "plan_id bigint, technology string, year int, week int, hour int, generation_gw double")
    pump = spark.createDataFrame([(1, 2015, 1, 1, 1.0)], "plan_id bigint, year int, week int, hour int, pumping_gw double")
    cap = spark.createDataFrame([(1, "step", 2015, 1.0)], "plan_id bigint, technology string, year int, capacity_gw double")
    out = {r.hour: r for r in di.storage_level(disp, pump, cap).collect()}
    assert len(out) == 168
    assert out[1].level_start_gwh == pytest.approx(15.0) and out[2].level_start_gwh == pytest.approx(15.8)
    assert out[168].level_end_gwh == pytest.approx(15.8)


def test_hourly_ramps_fill_missing_hours_and_add_repeats(spark):
    d = spark.createDataFrame([(1, "coal", 2015, 1, 2, 1.0), (1, "coal", 2015, 1, 2, 1.0), (1, "coal", 2015, 1, 5, None)],
                              "plan_id bigint, technology string, year int, week int, hour int, generation_gw double")
    out = {r.hour: r.ramp_gw for r in di.hourly_ramps(d).collect()}
    assert len(out) == 167 and out[2] == 2.0 and out[3] == -2.0 and out[4] == 0.0


def _hydro_case(spark, residuals, power, budget):
    rows = [(1, 2015, 1, h + 1, r, 1.0) for h, r in enumerate(residuals)]
    res = spark.createDataFrame(rows, "plan_id bigint, year int, week int, hour int, residual_gw double, cap_lake double")
    av = spark.createDataFrame([(1, "lake", power)], "week int, technology string, availability double")
    lake = spark.createDataFrame([(1, budget * 10, budget)], "week int, lake_gwh double, weekly_gwh double")
    return sorted(di.allocate_hydro(res, av, lake).collect(), key=lambda r: r.hour)


def test_allocate_hydro_example(spark):
    out = _hydro_case(spark, [10.0, 8.0, 4.0], 3.0, 4.0)
    assert out[0].lambda_gw == pytest.approx(7.0)
    assert [r.lake_gw for r in out] == pytest.approx([3.0, 1.0, 0.0])
    assert [r.remaining_gw for r in out] == pytest.approx([7.0, 7.0, 4.0])


def test_allocate_hydro_against_bisection(spark):
    import random

    rnd = random.Random(3)
    for _ in range(5):
        r = [round(rnd.uniform(0, 20), 3) for _ in range(12)]
        power, budget = round(rnd.uniform(0.5, 6), 3), round(rnd.uniform(0, 40), 3)

        def f(lam):
            return sum(min(max(x - lam, 0), power) for x in r)

        if f(0) <= budget:
            lam = 0.0
        else:
            lo, hi = 0.0, max(r)
            for _ in range(200):
                mid = (lo + hi) / 2
                lo, hi = (mid, hi) if f(mid) > budget else (lo, mid)
            lam = hi
        out = _hydro_case(spark, r, power, budget)
        assert out[0].lambda_gw == pytest.approx(lam, abs=1e-7)
        assert sum(x.lake_gw for x in out) <= budget + 1e-7


def test_merit_order_example(spark):
    hydro = spark.createDataFrame([(1, 2015, 1, 1, "high", 70.0, 5.0, 50.0, 30.0, 20.0, 0.0, 0.0, 0.0)],
                                  "plan_id bigint, year int, week int, hour int, co2 string, remaining_gw double, "
                                  "requirement_gw double, cap_coal double, cap_CCGT double, cap_TAC double, "
                                  "cap_nuc_hist double, cap_nuc_retrofit double, cap_nuc_new double")
    av = spark.createDataFrame([(1, t, 1.0) for t in ("coal", "CCGT", "TAC", "nuc_hist", "nuc_retrofit", "nuc_new")],
                               "week int, technology string, availability double")
    var = spark.createDataFrame([(2015, "coal", "high", 7.0), (2015, "CCGT", "high", 40.0), (2015, "TAC", "high", 90.0),
                                 (2015, "nuc_hist", "high", 5.0), (2015, "nuc_retrofit", "high", 6.0),
                                 (2015, "nuc_new", "high", 8.0)],
                                "year int, technology string, co2_path string, variable_cost double")
    out = {r.technology: r for r in di.merit_order_dispatch(hydro, av, var).collect()}
    assert (out["coal"].generation_gw, out["CCGT"].generation_gw, out["TAC"].generation_gw) == (50.0, 20.0, 0.0)
    assert out["coal"].marginal_cost == 40.0 and out["TAC"].shortfall_gw == 0.0
    # reserve goes to the dearest headroom first: TAC has 20 GW spare
    assert out["TAC"].reserve_gw == 5.0 and out["CCGT"].reserve_gw == 0.0


def test_screening_mix_against_brute_force(spark):
    import random

    rnd = random.Random(11)
    r = [round(rnd.uniform(0, 50), 2) for _ in range(30)]
    res = spark.createDataFrame([(1, 2015, "S", x) for x in r], "plan_id bigint, year int, scenario_id string, residual_gw double")
    techs = ("coal", "CCGT", "TAC", "nuc_retrofit", "nuc_new")
    fixed = {"coal": 90000.0, "CCGT": 60000.0, "TAC": 30000.0, "nuc_retrofit": 120000.0, "nuc_new": 150000.0}
    var = {"coal": 400.0, "CCGT": 600.0, "TAC": 1200.0, "nuc_retrofit": 80.0, "nuc_new": 50.0}
    costs = spark.createDataFrame([("S", 2015, *[fixed[t] for t in techs], *[var[t] for t in techs])],
                                  "scenario_id string, year int, " + ", ".join(f"fixed_{t} double" for t in techs)
                                  + ", " + ", ".join(f"var_{t} double" for t in techs))
    got = {x.technology: x.capacity_gw for x in di.screening_mix(res, costs).collect()}
    s = sorted(r, reverse=True) + [0.0]
    want = {t: 0.0 for t in techs}
    for k in range(1, len(r) + 1):
        best = min(techs, key=lambda t: (fixed[t] + var[t] * k * 365 / 42, t))
        want[best] += s[k - 1] - s[k]
    assert got == pytest.approx(want)


def test_exact_quantile_matches_direct_percentile(spark):
    import random

    from gridspark.operators.forecast import exact_quantile

    rnd = random.Random(5)
    rows = [(g, float(round(rnd.gauss(0, 1), 2))) for g in range(4) for _ in range((g + 1) * 3000)]
    rows += [(9, 1.0), (9, 1.0), (9, 2.0), (8, 3.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.quantile, r.n) for r in exact_quantile(df, ["g"], "x", 0.99, accuracy=1000).collect()}
    want = {r.g: (r.q, r.n) for r in df.groupBy("g").agg(F.percentile("x", F.lit(0.99)).alias("q"),
                                                         F.count("x").alias("n")).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g][1] == want[g][1]
        assert got[g][0] == pytest.approx(want[g][0], rel=1e-12, abs=1e-12)


def test_exact_quantiles_share_one_pass_and_match_direct_percentiles(spark):
    import random

    from gridspark.operators.forecast import exact_quantiles

    rnd = random.Random(11)
    ps = [0.25, 0.75, 0.99]
    rows = [(g, float(round(rnd.gauss(0, 1), 1))) for g in range(3) for _ in range((g + 1) * 2500)]
    rows += [(7, 4.0), (8, 1.0), (8, 1.0), (8, 2.0), (9, None), (9, -3.0), (9, 5.5)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.quantiles, r.n) for r in exact_quantiles(df, ["g"], "x", ps, accuracy=50).collect()}
    want = {r.g: (r.q, r.n) for r in df.groupBy("g").agg(
        F.percentile("x", F.array(*[F.lit(p) for p in ps])).alias("q"), F.count("x").alias("n")).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g][1] == want[g][1]
        assert got[g][0] == pytest.approx(want[g][0], rel=1e-12, abs=1e-12)


def test_allocate_hydro_takes_the_least_lambda(spark):
    out = _hydro_case(spark, [10.0, 2.0], 3.0, 3.0)
    assert out[0].lambda_gw == pytest.approx(2.0)
    assert [r.lake_gw for r in out] == pytest.approx([3.0, 0.0])


def test_error_density_in_a_wide_gap_is_small_but_right(spark):
    vals = [0.01 * i for i in range(40)] + [3.0]
    e = spark.createDataFrame([(1, "wind", datetime(2015, 1, 1 + i // 24, i % 24), v) for i, v in enumerate(vals)],
                              "feed_id bigint, technology string, ts timestamp_ntz, error_n double")
    out = fc.error_density(e, n_points=64).collect()
    for r in out:
        z = [(r.x - v) / r.bandwidth for v in vals]
        want = sum(math.exp(-0.5 * x * x) for x in z) / math.sqrt(2 * math.pi) / r.bandwidth / len(vals)
        assert r.density == pytest.approx(want, rel=1e-6)
        assert r.density > 0
