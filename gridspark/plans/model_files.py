"""The complete set of parameter files that the optimisation model reads, for every zone.

All files of all zones are one long table of keys and values, so they are
written by a single job, partitioned by dialect, zone and file.  Each file is
bounded by the model's dimensions (2,016 lines at most).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.plans.study import Study
from gridspark.sources.csv_io import DIALECTS
from gridspark.sources.parameter_files import KEYS

#: File of each technology whose calibrated annuities the scenarios choose from.
ANNUITY_FILES = {
    "onshore": "onshore_annuity_scenarios",
    "PV": "PV_annuity_scenarios",
    "nuc_retrofit": "nuc_retrofit_annuities",
    "nuc_new": "nuc_new_annuities",
    "nuc_hist": "nuc_hist_annuities",
}
MATRIX = "load_factor"  # weeks down, technologies across, with a header
MATRIX_TECHNOLOGIES = [*domain.ASSUMED_AVAILABILITY, "nuc_hist", "nuc_retrofit"]


def _file(df: DataFrame, name: str | Column, value: str | Column, *keys: str) -> DataFrame:
    """One file's rows; a table without zones gets a null zone."""
    zone = F.col("zone") if "zone" in df.columns else F.lit(None).cast("string")
    padded = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys] + [F.lit("")] * (3 - len(keys))
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    return df.select(zone.alias("zone"), (F.lit(name) if isinstance(name, str) else name).alias("file"), *[k.alias(n) for k, n in zip(padded, KEYS)], number.alias("value"))


def model_parameters(s: Study) -> DataFrame:
    """(zone, file, key1, key2, key3, value) of all 23 files; what has no zone repeats for every zone."""
    sheet = lambda name: s.costs_long.where(F.col("sheet") == name)
    of = lambda column: s.params.where(F.col(column).isNotNull())
    annuity_file = F.create_map(*[F.lit(x) for pair in ANNUITY_FILES.items() for x in pair])[F.col("technology")]
    zoned = [
        _file(s.load, "consumption", "consumption_gw", "week", "hour"),
        _file(s.load, "exports", "exports_gw", "week", "hour"),
        _file(s.profiles.where(F.col("measure") == "river"), "river", "value_gw", "week", "hour"),
        _file(s.vre_factors.unpivot(["zone", "week", "hour"], list(domain.VRE), "technology", "value"), "vre_profiles", "value", "technology", "week", "hour"),
        _file(s.lake_inflows, "lake_inflows", "lake_gwh", "week"),
        _file(s.availability, MATRIX, "availability", "week", "technology"),
        _file(s.growth, "load_evolution", "growth", "year", "scenario"),
        _file(s.calibrated, annuity_file, "annuity", "year", "scenario"),
    ]
    national = [
        _file(s.co2, "CO2_price", "co2_price", "year", "co2_path"),
        _file(s.annuities, "annuities", "annuity", "year", "technology"),
        _file(sheet("Fixed_OM"), "fixed_OM", "value", "year", "technology"),
        _file(sheet("Fuel_costs"), "fuel_costs", "value", "year", "technology"),
        _file(sheet("Efficiency"), "efficiency", "value", "year", "technology"),
        _file(s.exogenous, "exogenous_capacities", "gw", "year", "technology"),
        _file(of("lifetime_years"), "lifetimes", "lifetime_years", "technology"),
        _file(of("co2_content"), "CO2_content", "co2_content", "technology"),
        _file(of("initial_capacity_mw"), "initial_capacities", F.col("initial_capacity_mw") / 1000.0, "technology"),
        _file(of("deploy_speed_gw"), "deploy_speed", "deploy_speed_gw", "technology"),
        _file(of("reserve_rate"), "reserve_requirements", "reserve_rate", "technology"),
    ]
    zones = s.load.select("zone").distinct()
    repeated = zones.crossJoin(F.broadcast(reduce(DataFrame.unionByName, national).drop("zone")))
    return reduce(DataFrame.unionByName, zoned).join(zones, "zone", "left_semi").unionByName(repeated)


def model_lines(parameters: DataFrame, dialect: str) -> DataFrame:
    """(dialect, zone, file, line, place): the text of every file in one dialect, with the order of its lines."""
    sep, point = DIALECTS[dialect]
    number = lambda value: F.coalesce(F.translate(F.col(value).cast("string"), ".", point), F.lit("NA"))
    ordered = lambda *keys: F.array(*[F.struct(k.try_cast("int").alias("n"), k.alias("k")) for k in keys])
    used = F.filter(F.array(*KEYS), lambda k: k != "")
    plain = parameters.where(F.col("file") != MATRIX).select(
        "zone", "file", F.concat_ws(sep, used, number("value")).alias("line"), ordered(*map(F.col, KEYS)).alias("place"))
    weeks = parameters.where(F.col("file") == MATRIX).groupBy("zone", "key1").pivot("key2", MATRIX_TECHNOLOGIES).agg(F.max("value"))
    body = weeks.select("zone", F.concat_ws(sep, "key1", *map(number, MATRIX_TECHNOLOGIES)).alias("line"), ordered(F.col("key1")).alias("place"))
    head = weeks.select("zone").distinct().select("zone", F.lit(sep.join(["week", *MATRIX_TECHNOLOGIES])).alias("line"), ordered(F.lit("0")).alias("place"))
    matrix = head.unionByName(body).select("zone", F.lit(MATRIX).alias("file"), "line", "place")
    return plain.unionByName(matrix).select(F.lit(dialect).alias("dialect"), "*")


def write_model_files(parameters: DataFrame, path: str) -> None:
    """Write each file as one text file under ``dialect=/zone=/file=``, in both dialects."""
    parts = ["dialect", "zone", "file"]
    lines = reduce(DataFrame.unionByName, [model_lines(parameters, d) for d in DIALECTS])
    lines.repartition(*parts).sortWithinPartitions(*parts, "place").select(*parts, "line").write.partitionBy(*parts).mode("overwrite").text(path)
