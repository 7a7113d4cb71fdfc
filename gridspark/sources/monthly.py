"""Ingest of monthly inputs: zone capacities of wind and solar, and the
national assumed availability of each technology.  Month labels are matched
case-insensitively after trimming; unmatched labels are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.functions.columns import month_number


def monthly_inputs(zone_monthly: DataFrame, month_availability: DataFrame) -> DataFrame:
    """(kind, zone, month, technology, value); repeated keys give the mean of non-null values."""
    cap = (
        zone_monthly.select("zone", month_number("month").alias("month"),
                            F.col("pv_mw").alias("PV"), F.col("wind_mw").alias("onshore"))
        .where(F.col("month").isNotNull())
        .unpivot(["zone", "month"], ["PV", "onshore"], "technology", "value")
        .withColumn("kind", F.lit("capacity_mw"))
    )
    avail = (
        month_availability.select(F.lit(None).cast("string").alias("zone"),
                                  month_number("month").alias("month"),
                                  *[F.col(t).cast("double").alias(t) for t in domain.TECHNOLOGIES])
        .where(F.col("month").isNotNull())
        .unpivot(["zone", "month"], list(domain.TECHNOLOGIES), "technology", "value")
        .withColumn("kind", F.lit("availability"))
    )
    return (
        cap.unionByName(avail)
        .groupBy("kind", "zone", "month", "technology")
        .agg(F.avg("value").alias("value"))
        .select("kind", "zone", "month", "technology", "value")
    )


def monthly_quarantine(zone_monthly: DataFrame, month_availability: DataFrame) -> DataFrame:
    bad_cap = zone_monthly.where(month_number("month").isNull()).select(
        F.lit("zone_monthly").alias("source"), "zone", "month")
    bad_av = month_availability.where(month_number("month").isNull()).select(
        F.lit("month_availability").alias("source"), F.lit(None).cast("string").alias("zone"), "month")
    return bad_cap.unionByName(bad_av).withColumn("reason", F.lit("unknown_month"))
