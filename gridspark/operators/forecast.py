"""Forecast errors and the reserve they call for.

Per-group statistics (norms, counts, quantiles, bandwidths) are computed by
``groupBy`` with map-side partial aggregation and joined back on the group
key, instead of unordered windows: a feed that holds a third of all rows then
never has to sit whole in one task.  They have one row for thousands of hours
and are broadcast, so the hourly rows aren't shuffled to meet them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["feed_id", "technology"]
OUTTURN_COLUMNS = {"wind": "wind_mw", "solar": "solar_mw"}


def align_forecasts(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Forecast and outturn fully joined on (feed_id, technology, ts)."""
    out = current.select("feed_id", "ts", *[F.col(c).alias(t) for t, c in OUTTURN_COLUMNS.items()]).unpivot(
        ["feed_id", "ts"], list(OUTTURN_COLUMNS), "technology", "outturn_mw")
    fc = forecasts.select("feed_id", "technology", "ts", F.col("day_ahead_mw").alias("forecast_mw"))
    return fc.join(out, ["feed_id", "technology", "ts"], "full").select(
        "feed_id", "technology", "ts", "forecast_mw", "outturn_mw")


def l2_normalize(df: DataFrame, cols: list[str], keys: list[str], suffix: str = "_n") -> DataFrame:
    """x / sqrt(sum of x^2 over the group's non-null x); null stays null, a zero norm gives null."""
    norms = df.groupBy(*keys).agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(f"_norm_{c}") for c in cols])
    j = df.join(F.broadcast(norms), keys, "left")
    for c in cols:
        n = F.col(f"_norm_{c}")
        j = j.withColumn(f"{c}{suffix}", F.when(n != 0, F.try_divide(F.col(c), n)))
    return j.drop(*[f"_norm_{c}" for c in cols])


def forecast_errors(aligned: DataFrame) -> DataFrame:
    n1 = l2_normalize(aligned, ["forecast_mw", "outturn_mw"], GROUP)
    e = n1.select(*GROUP, "ts", (F.col("forecast_mw_n") - F.col("outturn_mw_n")).alias("error"))
    n2 = l2_normalize(e, ["error"], GROUP)
    return n2.select(*GROUP, "ts", "error", "error_n")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, ps: list[float],
                    accuracy: int = 100_000, margin_ranks: float = 10.0) -> DataFrame:
    """(keys..., n, quantiles): exact, linearly interpolated quantiles per group,
    ``quantiles[i]`` for probability ``ps[i]``; null values are ignored.

    With sorted values x1..xn, h = (n - 1) p + 1 and the quantile is
    x[floor(h)] + (h - floor(h)) (x[floor(h) + 1] - x[floor(h)]).  No group is
    gathered whole: one quantile sketch brackets the two ranks each p needs,
    one aggregation counts the values below each bracket, and only the values
    inside a bracket (about 2 x margin_ranks / accuracy of the group per p) are
    ranked exactly with a window.  All probabilities share these passes.  A
    (group, p) whose bracket misses a rank is computed directly instead, so
    the result is exact for every group.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    m = margin_ranks / accuracy
    edges = [e for p in ps for e in (max(p - m, 0.0), min(p + m, 1.0))]
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("_x", F.array(*map(F.lit, edges)), accuracy).alias("_br"))
    per_p = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"),
                               F.col("_br").getItem(2 * i).alias("_a"), F.col("_br").getItem(2 * i + 1).alias("_b"))
                      for i, p in enumerate(ps)])
    h = (F.col("n") - 1) * F.col("_p") + 1
    brackets = stats.select(*keys, "n", F.inline(per_p)).select(
        *keys, "n", "_i", h.alias("_h"), F.floor(h).cast("bigint").alias("_k1"),
        F.least(F.floor(h).cast("bigint") + 1, F.col("n")).alias("_k2"), "_a", "_b")
    j = v.join(F.broadcast(brackets), keys, "inner")
    inside = F.col("_x").between(F.col("_a"), F.col("_b"))
    below = j.groupBy(*keys, "_i").agg(F.count_if(F.col("_x") < F.col("_a")).alias("_below"))
    vals = j.where(inside).groupBy(*keys, "_i", "_x").agg(
        F.count(F.lit(1)).alias("_c"), F.max("_k1").alias("_k1"), F.max("_k2").alias("_k2"))
    w = Window.partitionBy(*keys, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.join(below, [*keys, "_i"], "inner").withColumn("_end", F.col("_below") + F.sum("_c").over(w))
    vals = vals.withColumn("_start", F.col("_end") - F.col("_c") + 1)
    hit = lambda k: F.max(F.when((F.col("_start") <= F.col(k)) & (F.col(k) <= F.col("_end")), F.col("_x")))
    picked = vals.groupBy(*keys, "_i").agg(hit("_k1").alias("_x1"), hit("_k2").alias("_x2"))
    res = brackets.join(picked, [*keys, "_i"], "left")
    q = F.col("_x1") + (F.col("_h") - F.col("_k1")) * (F.col("_x2") - F.col("_x1"))
    res = res.select(*keys, "n", "_i", q.alias("_q"), (F.col("_x1").isNotNull() & F.col("_x2").isNotNull()).alias("_ok"))
    missed = res.where(~F.col("_ok")).select(*keys, "_i")
    direct = v.join(F.broadcast(missed.select(*keys).distinct()), keys, "left_semi").groupBy(*keys).agg(
        F.percentile("_x", F.array(*[F.lit(float(p)) for p in ps])).alias("_all"))
    direct = missed.join(direct, keys, "inner").select(*keys, "_i", F.element_at("_all", F.col("_i") + 1).alias("_d"))
    res = res.join(direct, [*keys, "_i"], "left").select(
        *keys, "n", "_i", F.when(F.col("_ok"), F.col("_q")).otherwise(F.col("_d")).alias("_q"))
    return res.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_q"))), lambda e: e["_q"]).alias("quantiles"))


def exact_quantile(df: DataFrame, keys: list[str], value: str, p: float,
                   accuracy: int = 100_000, margin_ranks: float = 10.0) -> DataFrame:
    """(keys..., quantile, n): the exact, linearly interpolated ``p`` quantile per group."""
    q = exact_quantiles(df, keys, value, [p], accuracy, margin_ranks)
    return q.select(*keys, "n", F.col("quantiles").getItem(0).alias("quantile"))


def reserve_rates(errors: DataFrame, p: float = 0.99) -> DataFrame:
    """Exact, linearly interpolated quantile of the signed normalised error per group.

    Groups with no error get a null rate and n = 0.
    """
    groups = errors.select(*GROUP).distinct()
    q = exact_quantile(errors, GROUP, "error_n", p)
    return groups.join(q, GROUP, "left").select(
        *GROUP, F.col("quantile").alias("rate"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def approx_reserve_rates(errors: DataFrame, p: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Quantile sketch of the same; rank error at most n / accuracy, and n exact."""
    return errors.groupBy(*GROUP).agg(
        F.percentile_approx(F.col("error_n"), F.lit(p), F.lit(accuracy)).alias("rate"),
        F.count("error_n").alias("n"))


def kernel_sums(values: DataFrame, n_points: int) -> DataFrame:
    """(group, point, _s): the kernels of all values at every point of their group.

    ``values`` carries e, bandwidth, x0 and dx.  Each batch adds its values up
    per group, so at most ``n_points`` rows per group and batch are shuffled.
    """

    def add(batches):
        for batch in batches:
            for (feed, technology), g in batch.groupby(GROUP):
                width = g["bandwidth"].iloc[0]
                x = g["x0"].iloc[0] + np.arange(n_points) * g["dx"].iloc[0]
                total = np.zeros(n_points)
                for part in np.array_split(g["e"].to_numpy(), len(g) // 1000 + 1):
                    total += np.exp(-0.5 * ((x - part[:, None]) / width) ** 2).sum(axis=0)
                yield pd.DataFrame({GROUP[0]: feed, GROUP[1]: technology, "point": np.arange(1, n_points + 1),
                                    "_s": total / math.sqrt(2 * math.pi) / width})

    rows = values.select(*GROUP, "e", "bandwidth", "x0", "dx")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in GROUP)
    return rows.mapInPandas(add, f"{kinds}, point int, _s double").groupBy(*GROUP, "point").agg(F.sum("_s").alias("_s"))


def error_density(errors: DataFrame, n_points: int = 512) -> DataFrame:
    """Gaussian kernel density on ``n_points`` evenly spaced points per group.

    Bandwidth is the rule of thumb 0.9 x min(sd, IQR / 1.34) x n^(-1/5), with
    the fall-backs sd, |first value| and 1.  Every value counts at every point,
    however far, so the density in a wide gap is small but not 0.
    """
    v = errors.where(F.col("error_n").isNotNull()).select(*GROUP, "ts", F.col("error_n").alias("e"))
    quartiles = exact_quantiles(v, GROUP, "e", [0.25, 0.75]).select(
        *GROUP, F.col("quantiles").getItem(0).alias("_q0"), F.col("quantiles").getItem(1).alias("_q1"))
    stats = v.groupBy(*GROUP).agg(
        F.count("e").alias("n"), F.stddev_samp("e").alias("sd"),
        F.min("e").alias("lo"), F.max("e").alias("hi"), F.min_by("e", "ts").alias("first"))
    stats = stats.join(quartiles, GROUP, "left")
    iqr = F.col("_q1") - F.col("_q0")
    m = F.least(F.col("sd"), iqr / 1.34)
    base = (F.when(m != 0, m).when(F.col("sd") != 0, F.col("sd"))
            .when(F.abs("first") != 0, F.abs("first")).otherwise(F.lit(1.0)))
    stats = stats.where(F.col("n") >= 2).withColumn(
        "bandwidth", F.lit(0.9) * base * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.select(*GROUP, "n", "bandwidth",
                         (F.col("lo") - 3 * F.col("bandwidth")).alias("x0"),
                         ((F.col("hi") - F.col("lo") + 6 * F.col("bandwidth")) / (n_points - 1)).alias("dx"))
    j = v.join(stats, GROUP, "inner")
    dens = kernel_sums(j, n_points)
    every = stats.select(*GROUP, "n", "bandwidth", "x0", "dx",
                         F.explode(F.sequence(F.lit(1), F.lit(n_points))).alias("point"))
    out = every.join(dens, [*GROUP, "point"], "left")
    x_out = F.col("x0") + (F.col("point") - 1) * F.col("dx")
    return out.select(*GROUP, F.col("point").cast("int"), x_out.alias("x"),
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("n")).alias("density"), "bandwidth")
