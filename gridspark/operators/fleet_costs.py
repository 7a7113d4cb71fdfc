"""What a planned fleet costs under every combination of cost assumptions.

A technology's fixed cost depends on one scenario label at most and its
variable cost on the CO2 label, so each fleet is summed once per label - 15
sums - and its 108 scenarios add up five of them.  Unit costs are tables of
fixed size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.operators.scenarios import AXES, AXIS_NAMES

#: Files whose annuities replace a technology's own, and the scenario label that picks among them.
REPLACED = {
    "nuc_hist": ("nuc_hist_annuities", "none"),
    "onshore": ("onshore_annuity_scenarios", "renewables"),
    "PV": ("PV_annuity_scenarios", "renewables"),
    "nuc_retrofit": ("nuc_retrofit_annuities", "retrofit"),
    "nuc_new": ("nuc_new_annuities", "new_nuclear"),
}
PARTS = ("none", "renewables", "retrofit", "new_nuclear", "co2")


def unit_costs(inputs: DataFrame) -> DataFrame:
    """(year, technology, part, label, unit_cost): fixed cost per GW for each label of its part, and variable cost per TWh for each CO2 label.

    ``inputs`` is a complete parameter set (file, key1, key2, key3, value).
    """
    file = lambda name, *keys: inputs.where(F.col("file") == name).select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys, 1)], F.col("value").alias(name))
    by_year = ("year", "technology")
    own = file("annuities", *by_year).where(~F.col("technology").isin(*REPLACED)).select(*by_year, F.lit("none").alias("part"), F.lit("").alias("label"), F.col("annuities").alias("annuity"))
    for technology, (name, part) in REPLACED.items():
        own = own.unionByName(file(name, "year", "label").select("year", F.lit(technology).alias("technology"), F.lit(part).alias("part"), "label", F.col(name).alias("annuity")))
    fixed = own.join(file("fixed_OM", *by_year), [*by_year]).select(*by_year, "part", "label", (F.col("annuity") + F.col("fixed_OM")).alias("unit_cost"))
    price = file("fuel_costs", *by_year).join(file("efficiency", *by_year), [*by_year]).join(file("CO2_content", "technology"), "technology").join(file("CO2_price", "year", "label"), "year")
    variable = F.when(F.col("efficiency") != 0, F.try_divide(F.col("fuel_costs") + F.col("CO2_content") * F.col("CO2_price"), F.col("efficiency")))
    return fixed.unionByName(price.select(*by_year, F.lit("co2").alias("part"), "label", variable.alias("unit_cost"))).withColumn("year", F.col("year").cast("int"))


def _labels(technology: Column) -> Column:
    """The parts of cost that a technology has, each with the labels it may depend on."""
    labels = dict(AXES) | {"none": ("",)}
    pairs = lambda part: F.array(*[F.struct(F.lit(part).alias("part"), F.lit(x).alias("label")) for x in labels[part]])
    fixed = F.when(technology.isNull(), pairs("none"))
    for name, (_, part) in REPLACED.items():
        fixed = fixed.when(technology == name, pairs(part))
    return F.concat(fixed.otherwise(pairs("none")), pairs("co2"))


def scenario_pairs(fleets: DataFrame) -> DataFrame:
    """(fleet_id, own scenario and the 108 scenarios that share its demand label), with labels."""
    found = fleets.select("fleet_id", F.col("scenario_id").alias("own_scenario"), "demand")
    for axis, labels in AXES[1:]:
        found = found.withColumn(axis, F.explode(F.array(*map(F.lit, labels))))
    return found.withColumn("scenario_id", F.concat_ws("_", *AXIS_NAMES))


def fleet_scenario_costs(pairs: DataFrame, pathways: DataFrame, units: DataFrame) -> DataFrame:
    """(fleet_id, scenario_id, cost_meur, is_own) for each of ``pairs``; a quantity other than 0 without a cost makes it null."""
    rows = pathways.select("fleet_id", "technology", "year", "capacity_gw", "generation_twh", F.inline(_labels(F.col("technology"))))
    quantity = F.coalesce(F.when(F.col("part") == "co2", F.col("generation_twh")).otherwise(F.col("capacity_gw")), F.lit(0.0))
    needed = rows.withColumn("quantity", quantity).where("quantity != 0").join(F.broadcast(units), ["technology", "year", "part", "label"], "left")
    sums = needed.groupBy("fleet_id", "part", "label").agg(F.when(F.count_if(F.col("unit_cost").isNull()) == 0, F.sum(F.col("quantity") * F.col("unit_cost"))).alias("meur"))
    per_fleet = sums.groupBy("fleet_id").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "part", "label"), "meur"))).alias("sums"))
    joined = pairs.join(per_fleet, "fleet_id", "left").withColumn("sums", F.coalesce("sums", F.create_map().cast("map<string,double>")))
    key = lambda part: F.concat(F.lit(f"{part}:"), F.lit("") if part == "none" else F.col(part))
    of = lambda part: F.when(F.map_contains_key("sums", key(part)), F.try_element_at("sums", key(part))).otherwise(0.0)
    total = sum((of(p) for p in PARTS[1:]), of(PARTS[0]))
    return joined.select("fleet_id", "scenario_id", total.alias("cost_meur"), (F.col("scenario_id") == F.col("own_scenario")).alias("is_own"))
