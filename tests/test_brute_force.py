"""Queries without reference SQL against plain loops over their own inputs.

Each loop reads the inputs a query states (hydro remainder, available
generation, costs, residual load, forecast errors) from their own queries and
applies the rule directly, one slot, week, plan-year or group at a time: the
merit order loads and books reserve slot by slot, the hydro allocation
bisects lambda per week, the screening mix walks the sorted residual load and
the error density sums the kernel over every value.
"""

import math
from collections import defaultdict

import pytest

from gridspark.functions import domain
from gridspark.plans import queries as Q


def _loop(spark, data_dir):
    plans = {r.plan_id: r.scenario_id.split("_")[2] for r in spark.read.parquet(
        f"{data_dir}/plan_capacity.parquet").groupBy("plan_id").agg({"scenario_id": "min"}).withColumnRenamed(
        "min(scenario_id)", "scenario_id").collect()}
    cost = {(r.year, r.technology, r.co2_path): r.variable_cost for r in Q.variable_costs(spark, data_dir).collect()}
    req = {(r.plan_id, r.year): r.requirement_gw for r in Q.reserve_requirement(spark, data_dir).collect()}
    avail = defaultdict(dict)
    for r in Q.available_generation(spark, data_dir).where(
            f"technology IN ({', '.join(repr(t) for t in domain.MERIT_ORDER)})").collect():
        avail[(r.plan_id, r.year, r.week, r.hour)][r.technology] = r.available_gw
    out = {}
    for h in Q.allocate_hydro(spark, data_dir).collect():
        slot = (h.plan_id, h.year, h.week, h.hour)
        R, need = h.remaining_gw, req.get((h.plan_id, h.year))
        cands = [(t, avail[slot].get(t), cost.get((h.year, t, plans[h.plan_id]))) for t in domain.MERIT_ORDER]
        gen, cum = {}, 0.0
        for t, a, c in sorted(cands, key=lambda x: (x[2] is None, x[2] or 0.0, x[0])):
            gen[t] = None if R is None or a is None else min(max(R - cum, 0.0), a)
            cum += a if a is not None else 0.0
        head = {t: (None if a is None or gen[t] is None else a - gen[t]) for t, a, _ in cands}
        res, cum = {}, 0.0
        for t, a, c in sorted(cands, key=lambda x: (x[2] is None, x[2] or 0.0, x[0]), reverse=True):
            res[t] = None if need is None or head[t] is None else min(max(need - cum, 0.0), head[t])
            cum += head[t] if head[t] is not None else 0.0
        loaded = [c for t, a, c in cands if gen[t] is not None and gen[t] > 0 and c is not None]
        marginal = max(loaded) if loaded else None
        given = [a for _, a, _ in cands if a is not None]
        short = None if R is None or not given else max(R - sum(given), 0.0)
        for t, _, _ in cands:
            out[(*slot[:1], t, *slot[1:])] = (gen[t], res[t], marginal, short)
    return out


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merit_order_matches_a_slot_by_slot_loop(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = _loop(spark, d)
    got = {(r.plan_id, r.technology, r.year, r.week, r.hour): (r.generation_gw, r.reserve_gw, r.marginal_cost,
                                                               r.shortfall_gw)
           for r in Q.merit_order_dispatch(spark, d).collect()}
    assert set(got) == set(want)
    assert any(v[0] for v in want.values()) and any(v[1] for v in want.values())
    bad = [(k, got[k], want[k]) for k in want if not all(_close(x, y) for x, y in zip(got[k], want[k]))]
    assert not bad, bad[:5]


def _bisect_hydro(spark, data_dir, zone="ZN-CENTRE"):
    r = Q.residual_load(spark, data_dir).collect()
    power = {(x.plan_id, x.year, x.week): x.available_gw for x in Q.available_generation(spark, data_dir).where(
        "technology = 'lake' AND hour = 1").collect()}
    budget = {x.week: x.weekly_gwh for x in Q.seasonal_lake_inflows(spark, data_dir).where(f"zone = '{zone}'").collect()}
    weeks = defaultdict(list)
    for x in r:
        weeks[(x.plan_id, x.year, x.week)].append((x.hour, x.residual_gw))
    out = {}
    for (p, y, w), hours in weeks.items():
        P, B = power.get((p, y, w)), budget.get(w)
        rs = [v for _, v in hours if v is not None]

        def f(lam):
            return sum(min(max(v - lam, 0.0), P) for v in rs)

        if P is None or B is None:
            lam = None
        elif P <= 0 or f(0.0) <= B:
            lam = 0.0
        else:
            lo, hi = 0.0, max(rs)
            for _ in range(200):
                mid = (lo + hi) / 2
                lo, hi = (mid, hi) if f(mid) > B else (lo, mid)
            lam = hi
        for h, v in hours:
            lake = None if lam is None or v is None else min(max(v - lam, 0.0), P)
            # a null input gives a null row: the hour's lambda is null too
            out[(p, y, w, h)] = (None if lam is None or v is None else lam, lake)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_allocate_hydro_matches_bisection_on_every_week(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = _bisect_hydro(spark, d)
    got = {(r.plan_id, r.year, r.week, r.hour): (r.lambda_gw, r.lake_gw) for r in Q.allocate_hydro(spark, d).collect()}
    assert set(got) == set(want)
    assert any(v[0] for v in want.values())
    bad = [(k, got[k], want[k]) for k in want
           if not all(_close(x, y) if x is None or y is None else x == pytest.approx(y, rel=1e-7, abs=1e-7)
                      for x, y in zip(got[k], want[k]))]
    assert not bad, bad[:5]


def _screen(spark, data_dir, zone="ZN-CENTRE"):
    scen = {r.plan_id: r.s for r in spark.read.parquet(f"{data_dir}/plan_capacity.parquet").groupBy(
        "plan_id").agg({"scenario_id": "min"}).withColumnRenamed("min(scenario_id)", "s").collect()}
    costs = {(r.scenario_id, r.year, r.technology): (r.fixed_cost, r.variable_cost)
             for r in Q.scenario_costs(spark, data_dir).collect()}
    lf = {r.technology: r.load_factor for r in Q.average_load_factors(spark, data_dir).where(f"zone = '{zone}'").collect()}
    years = defaultdict(list)
    for r in Q.residual_load(spark, data_dir).collect():
        if r.residual_gw is not None:
            years[(r.plan_id, r.year)].append(r.residual_gw)
    out = {}
    for (p, y), rs in years.items():
        rs = sorted(rs, reverse=True) + [0.0]
        cap = dict.fromkeys(domain.SCREENING, 0.0)
        for k in range(1, len(rs)):
            options = []
            for t in domain.SCREENING:
                fixed, var = costs.get((scen[p], y, t), (None, None))
                f = None if fixed is None or not lf.get(t) else 1000.0 * fixed / lf[t]
                if f is not None and var is not None:
                    options.append((f + var * k * 365 / 42, t))
            if options:
                cap[min(options)[1]] += rs[k - 1] - rs[k]
        for t, v in cap.items():
            out[(p, y, t)] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screening_mix_matches_a_sorted_loop(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = _screen(spark, d)
    got = {(r.plan_id, r.year, r.technology): r.capacity_gw for r in Q.screening_mix(spark, d).collect()}
    assert set(want) <= set(got)
    assert any(want.values())
    bad = [(k, got[k], want[k]) for k in want if got[k] != pytest.approx(want[k], rel=1e-9, abs=1e-9)]
    assert not bad, bad[:5]
    assert all(v == 0.0 for k, v in got.items() if k not in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_density_matches_a_full_kernel_sum(spark, data_root, folder):
    import numpy as np

    d = f"{data_root}/{folder}"
    errs = Q.forecast_errors(spark, d).where("error_n IS NOT NULL").toPandas()
    got = Q.error_density(spark, d).toPandas().sort_values(["feed_id", "technology", "point"])
    n_groups = 0
    for (feed, tech), g in errs.groupby(["feed_id", "technology"]):
        e = g.sort_values("ts")["error_n"].to_numpy()
        if len(e) < 2:
            assert got[(got.feed_id == feed) & (got.technology == tech)].empty
            continue
        n_groups += 1
        sd = e.std(ddof=1)
        q1, q3 = np.percentile(e, [25, 75])
        lo = min(sd, (q3 - q1) / 1.34)
        base = lo if lo != 0 else (sd if sd != 0 else (abs(e[0]) if e[0] != 0 else 1.0))
        bw = 0.9 * base * len(e) ** -0.2
        x = np.linspace(e.min() - 3 * bw, e.max() + 3 * bw, 512)
        z = (x[:, None] - e[None, :]) / bw
        dens = (np.exp(-0.5 * z * z) / np.sqrt(2 * np.pi)).mean(axis=1) / bw
        mine = got[(got.feed_id == feed) & (got.technology == tech)]
        assert list(mine.point) == list(range(1, 513))
        assert mine.bandwidth.iloc[0] == pytest.approx(bw, rel=1e-9)
        assert mine.x.to_numpy() == pytest.approx(x, rel=1e-9, abs=1e-12)
        assert mine.density.to_numpy() == pytest.approx(dens, rel=1e-6, abs=1e-12)
    assert n_groups > 0
