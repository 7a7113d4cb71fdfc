"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from gridspark.plans import queries as Q
from gridspark.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_views

KEYS = {
    "ingest_meter_feed": ["feed_id", "ts"],
    "hourly_slots": ["feed_id", "ts"],
    "representative_load": ["zone", "week", "hour"],
    "representative_profiles": ["zone", "measure", "year", "week", "hour"],
    "annual_totals": ["zone", "year"],
    "seasonal_lake_inflows": ["zone", "week"],
    "ingest_monthly_inputs": ["kind", "zone", "month", "technology"],
    "seasonal_capacity": ["zone", "week", "technology"],
    "solar_capacity_factor": ["zone", "week", "hour"],
    "wind_capacity_factor": ["zone", "week", "hour"],
    "combined_vre_profiles": ["zone", "technology", "week", "hour"],
    "nuclear_availability": ["zone", "week"],
    "availability_table": ["zone", "week", "technology"],
    "average_load_factors": ["zone", "technology"],
    "reconcile_capacity_factor": ["zone", "technology"],
    "ingest_cost_sheets": ["sheet", "year", "technology"],
    "technology_annuities": ["year", "technology"],
    "variable_costs": ["year", "technology", "co2_path"],
    "capex_milestones": ["sheet", "year"],
    "calibrated_annuities": ["zone", "technology", "scenario", "year"],
    "onshore_annuity_series": ["zone", "scenario", "year"],
    "ingest_plant_register": ["unit_id"],
    "surviving_nuclear": ["zone", "year"],
    "exogenous_capacities": ["year", "technology"],
    "retrofit_headroom": ["period"],
    "demand_growth": ["zone", "scenario", "year"],
    "demand_trajectory": ["zone", "scenario", "year"],
    "slot_demand": ["scenario", "year", "week", "hour"],
    "reserve_requirement": ["plan_id", "year"],
    "ingest_forecasts": ["feed_id", "technology", "ts"],
    "align_forecasts": ["feed_id", "technology", "ts"],
    "forecast_errors": ["feed_id", "technology", "ts"],
    "reserve_rates": ["feed_id", "technology"],
    "hourly_ramps": ["plan_id", "technology", "year", "week", "hour"],
    "storage_level": ["plan_id", "year", "week", "hour"],
    "scenario_costs": ["scenario_id", "year", "technology"],
    "expected_capacity": ["plan_id", "technology", "period"],
    "available_generation": ["plan_id", "technology", "year", "week", "hour"],
    "residual_load": ["plan_id", "year", "week", "hour"],
    "system_cost": ["plan_id"],
    "cost_cube": ["zone", "year", "technology", "co2_path", "capex", "fixed_om", "fuel", "efficiency", "co2_price",
                  "co2_content", "lifetime_years"],
    "lcoe_table": ["zone", "year", "technology", "co2_path", "fixed_cost", "variable_cost"],
    "plan_audit_summary": ["plan_id", "rule"],
    "cheapest_passing_plan": ["scenario_id"],
    "lcoe_chart_series": ["zone", "position"],
    "nuclear_cliff": ["year"],
    "scenario_grid": ["scenario_id"],
    "robust_fleets": ["fleet_id"],
    "extension_value": ["scenario_id"],
    "sweep_pathways": ["axis", "label", "technology", "year"],
}
AUDIT_KEY = ["plan_id", "rule", "technology", "year", "week", "hour", "lhs"]
for _name in ("adequacy", "dispatchable", "renewables", "ramps", "capacity", "retrofit", "deployment", "lake_budget",
              "pumping", "water_balance", "reservoir", "reserves", "bounds"):
    KEYS[f"audit_{_name}"] = AUDIT_KEY


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(name, spark, sf_dir, duck):
    actual = getattr(Q, name)(spark, sf_dir).toPandas()
    expected = duck.execute(reference_sql()[name]).df()
    assert_same_rows(actual, expected, KEYS[name], rel=1e-7, abs_=1e-9)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql_on_odd_rows(name, spark, odd_dir, odd_duck):
    """The small tables with nulls, repeated rows and repeated keys."""
    actual = getattr(Q, name)(spark, odd_dir).toPandas()
    expected = odd_duck.execute(reference_sql()[name]).df()
    assert_same_rows(actual, expected, KEYS[name], rel=1e-7, abs_=1e-9)
