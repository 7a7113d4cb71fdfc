"""Locating the raw tables of a study.

A study folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only name the columns they use downstream, so column pruning and
predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "meter_readings", "vre_forecasts", "plant_units", "zone_monthly", "demand_outlook",
    "cost_sheets", "co2_prices", "technology_params", "month_availability",
    "plan_capacity", "plan_dispatch", "plan_pumping",
    "sweep_runs", "fleet_pathways", "parameter_lines", "model_inputs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
