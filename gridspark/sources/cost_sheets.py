"""Ingest of hand-typed cost sheets.

Each sheet (Capex EUR/kW, Fixed_OM EUR/kW/yr, Fuel_costs EUR/MWh, Efficiency)
is a wide table of text: one row per year, one column per technology, decimal
commas, ``NA`` markers, stray spaces and ``#`` comment rows.  The result is one
long typed row per (sheet, year, technology).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import INTEGER_PATTERN, is_bad_locale_number, parse_locale_double, strip_ws

SHEET_COLUMNS = ("sheet", "year", *domain.TECHNOLOGIES)
SHEETS = ("Capex", "Fixed_OM", "Fuel_costs", "Efficiency")


def _tag(raw: DataFrame) -> DataFrame:
    y = strip_ws("year")
    bad_value = F.lit(False)
    for t in domain.TECHNOLOGIES:
        bad_value = bad_value | is_bad_locale_number(t)
    rows = (
        raw.select(*SHEET_COLUMNS)
        .where(~F.coalesce(y.startswith("#"), F.lit(False)))
        .distinct()
        .withColumn("_year", F.when(y.rlike(INTEGER_PATTERN), y.try_cast("int")))
    )
    w = Window.partitionBy("sheet", "_year")
    reason = (
        F.when(F.col("_year").isNull(), F.lit("bad_year"))
        .when(bad_value, F.lit("bad_value"))
        .when(F.count(F.lit(1)).over(w) > 1, F.lit("conflicting_rows"))
    )
    return rows.withColumn("reason", reason)


def long_costs(raw: DataFrame) -> DataFrame:
    """(sheet, year, technology, value) with nulls kept as rows."""
    t = _tag(raw).where(F.col("reason").isNull())
    typed = t.select(
        "sheet", F.col("_year").alias("year"),
        *[parse_locale_double(c).alias(c) for c in domain.TECHNOLOGIES],
    )
    return typed.unpivot(["sheet", "year"], list(domain.TECHNOLOGIES), "technology", "value")


def cost_quarantine(raw: DataFrame) -> DataFrame:
    return _tag(raw).where(F.col("reason").isNotNull()).select(*SHEET_COLUMNS, "reason")
