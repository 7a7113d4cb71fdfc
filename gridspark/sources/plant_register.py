"""Ingest of the nuclear unit register.

Units carry ten-yearly inspection years ``visit1..visit4``; a missing visit is
the completed previous visit plus ten, so fills cascade left to right.  A
unit id given by several distinct rows is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.columns import strip_ws

RAW_COLUMNS = (
    "unit_id", "unit_name", "zone", "site", "series", "thermal_mw", "gross_mw", "net_mw",
    "construction_year", "connection_year", "commissioning_year",
    "visit1", "visit2", "visit3", "visit4",
)
VISITS = ("visit1", "visit2", "visit3", "visit4")


def impute_milestones(df: DataFrame, cols=VISITS, step: int = 10, count_col: str | None = "imputed") -> DataFrame:
    """Fill each null milestone with the completed previous one plus ``step``."""
    filled = [F.col(cols[0])]
    for c in cols[1:]:
        filled.append(F.coalesce(F.col(c), filled[-1] + F.lit(step)))
    out = df
    if count_col:
        n = F.lit(0)
        for c, f in zip(cols[1:], filled[1:]):
            n = n + F.when(F.col(c).isNull() & f.isNotNull(), 1).otherwise(0)
        out = out.withColumn(count_col, n.cast("int"))
    return out.withColumns({c: f.cast("int") for c, f in zip(cols, filled)})


def _tag(raw: DataFrame) -> DataFrame:
    rows = raw.select(*RAW_COLUMNS).distinct()
    w = Window.partitionBy("unit_id")
    return rows.withColumn("reason", F.when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated_unit_id")))


def completed_register(raw: DataFrame) -> DataFrame:
    units = _tag(raw).where(F.col("reason").isNull()).drop("reason")
    units = units.withColumns({c: strip_ws(c) for c in ("unit_name", "site", "series")})
    units = impute_milestones(units)
    return units.select(
        F.col("unit_id").cast("bigint"), "unit_name", "zone", "site", "series", "net_mw",
        "commissioning_year", *VISITS, "imputed",
    )


def register_quarantine(raw: DataFrame) -> DataFrame:
    return _tag(raw).where(F.col("reason").isNotNull())
