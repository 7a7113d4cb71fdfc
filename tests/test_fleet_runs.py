"""Fleets across scenarios against plain loops over the same rows, and a sweep that stops midway."""
from datetime import datetime
from itertools import product

import pytest

from gridspark.operators import fleet_runs as fr
from gridspark.operators.quantiles import medians
from gridspark.operators.scenarios import AXES

GRID = ["_".join(x) for x in product(*[labels for _, labels in AXES])]


def test_weak_spots_equal_a_loop(spark):
    """Made-up runs: one fleet is too dear where demand is high and retrofits cheap, one hardly anywhere, one has no cost."""
    scenarios = GRID[::7]
    cost = lambda f, s: 1000.0 + 200 * (f == 1 and s.startswith("SOB") and "_40_" in s) + 150 * (f == 2 and s == scenarios[3]) + f
    runs = [(100 * f + i, f, s, "done", datetime(2015, 1, 1), cost(f, s)) for f in (0, 1, 2) for i, s in enumerate(scenarios) if (f + i) % 9]
    runs += [(9000, 3, GRID[0], "failed", None, None), (9001, 1, f" {scenarios[1].lower()} ", "done", datetime(2015, 2, 1), 5000.0)]
    df = spark.createDataFrame(runs, "run_id bigint, fleet_id bigint, scenario_id string, status string, finished_at timestamp_ntz, cost_meur double")
    latest = {}
    for _, f, s, status, at, c in sorted(runs, key=lambda r: (r[4] or datetime(1, 1, 1), r[0])):
        if status == "done":
            latest[f, next(g for g in GRID if g.lower() == s.strip().lower())] = c
    least = {s: min(c for (_, x), c in latest.items() if x == s) for _, s in latest}
    want = {}
    for f in range(4):
        bad = {s: latest[f, s] - least[s] > 0.1 * least[s] for x, s in latest if x == f}
        best = (None, None, None)
        if any(bad.values()):
            options = []
            for spot in product(*[["*", *labels] for _, labels in AXES]):
                covered = [b for s, b in bad.items() if all(a in ("*", x) for a, x in zip(spot, s.split("_")))]
                if set(spot) != {"*"} and covered:
                    options.append((-2 * sum(covered) / (len(covered) + sum(bad.values())), 5 - spot.count("*"), "_".join(spot), len(covered), sum(covered)))
            best = min(options)[2:]
        want[f] = (len(bad), sum(bad.values()), *best)
    found = fr.fleet_weak_spots(df, fr.fleet_costs(df)).collect()
    assert {r["fleet_id"]: tuple(r[c] for c in ("scenarios", "bad", "weak_spot", "covered", "hits")) for r in found} == want
    assert want[1][2] and want[3] == (0, 0, None, None, None)


def test_medians_of_weighted_values(spark):
    rows = [("a", 1.0, 3), ("a", -5.0, 1), ("a", 7.0, 4), ("b", 2.0, 1), ("c", 1e9, 1), ("c", 0.0, 1), ("c", 1e-9, 2)]
    found = {r["k"]: tuple(r)[1:] for r in medians(spark.createDataFrame(rows, "k string, value double, weight bigint"), ["k"]).collect()}
    assert found == {"a": (8, -5.0, 7.0, 4.0), "b": (1, 2.0, 2.0, 2.0), "c": (4, 0.0, 1e9, 1e-9)}
