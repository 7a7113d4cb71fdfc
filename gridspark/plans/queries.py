"""The study's queries, one function per prepared table or report.

Each function takes a SparkSession and a study folder (one Parquet dataset
per raw table) and returns a lazy DataFrame with a fixed schema.  Plan-level
queries take the zone of reference, whose profiles, availability, demand and
lake budget apply to every plan (default: the busy zone ``ZN-CENTRE``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators import audits as au
from gridspark.operators import costs as co
from gridspark.operators import demand as de
from gridspark.operators import dispatch as di
from gridspark.operators import fleet as fl
from gridspark.operators import fleet_runs as fr
from gridspark.operators import forecast as fc
from gridspark.operators import profiles as pr
from gridspark.operators import scenarios as sc
from gridspark.operators import timeseries as ts
from gridspark.plans.study import Study
from gridspark.sources import meter, parameter_files

Z = domain.DEFAULT_ZONE


def _typed(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast to ``name type, ...`` in that order."""
    cols = []
    for part in schema.split(","):
        name, typ = part.split()
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


AUDIT_SCHEMA = ("plan_id bigint, rule string, technology string, year int, week int, hour int, "
                "lhs double, rhs double, slack double, violated boolean")
MEASURE_SCHEMA = ", ".join(f"{m} double" for m in meter.MEASURES)


# ---- ingest ------------------------------------------------------------------
def ingest_meter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current on-the-hour readings per feed: valid rows, latest revision, repeats once."""
    return _typed(Study.shared(spark, data_dir).ingested_readings,
                  f"feed_id bigint, ts timestamp_ntz, zone string, {MEASURE_SCHEMA}, published_at timestamp_ntz")


def ingest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly day-ahead forecasts per feed and technology."""
    return _typed(Study.shared(spark, data_dir).ingested_forecasts,
                  "feed_id bigint, technology string, ts timestamp_ntz, day_ahead_mw double, issued_at timestamp_ntz")


def ingest_cost_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long typed cost table (sheet, year, technology, value)."""
    return _typed(Study.shared(spark, data_dir).ingested_costs, "sheet string, year int, technology string, value double")


def ingest_plant_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed nuclear register with imputed inspection years."""
    return _typed(Study.shared(spark, data_dir).ingested_register,
                  "unit_id bigint, unit_name string, zone string, site string, series string, net_mw int, "
                  "commissioning_year int, visit1 int, visit2 int, visit3 int, visit4 int, imputed int")


def ingest_monthly_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly capacities and availabilities with numbered months."""
    return _typed(Study.shared(spark, data_dir).ingested_monthly,
                  "kind string, zone string, month int, technology string, value double")


# ---- representative weeks ------------------------------------------------------
def hourly_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current reading tagged with its calendar fields and representative-week slot."""
    return _typed(ts.hourly_slots(Study.shared(spark, data_dir).current),
                  "feed_id bigint, ts timestamp_ntz, zone string, year int, month int, weekday int, week int, hour int")


def representative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's representative week of consumption, exports and load, GW."""
    return _typed(Study.shared(spark, data_dir).load,
                  "zone string, week int, hour int, consumption_gw double, exports_gw double, load_gw double")


def representative_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot means of every measure per zone; river pooled over years."""
    return _typed(Study.shared(spark, data_dir).profiles,
                  "zone string, measure string, year int, week int, hour int, value_gw double")


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly consumption and net exports per zone, TWh."""
    return _typed(Study.shared(spark, data_dir).totals,
                  "zone string, year int, consumption_twh double, net_exports_twh double, hours bigint")


def seasonal_lake_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake energy per zone and season, and the weekly budget."""
    return _typed(Study.shared(spark, data_dir).lake_inflows,
                  "zone string, week int, lake_gwh double, hours bigint, weekly_gwh double")


def seasonal_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean installed solar and wind capacity per zone and season."""
    return _typed(pr.seasonal_capacity(Study.shared(spark, data_dir).monthly),
                  "zone string, week int, technology string, capacity_mw double")


def solar_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and slot, solar output over seasonal capacity, clamped at 0 after averaging."""
    return _typed(pr.solar_capacity_factor(Study.shared(spark, data_dir).vre_factors),
                  "zone string, week int, hour int, capacity_factor double")


def wind_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and slot, wind output over seasonal capacity."""
    return _typed(pr.wind_capacity_factor(Study.shared(spark, data_dir).vre_factors),
                  "zone string, week int, hour int, capacity_factor double")


def combined_vre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind and solar capacity-factor profiles stacked long."""
    return _typed(pr.combined_vre_profiles(Study.shared(spark, data_dir).vre_factors),
                  "zone string, technology string, week int, hour int, value double")


def nuclear_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed nuclear availability per zone and season (a mean of slot means)."""
    return _typed(Study.shared(spark, data_dir).nuclear_availability, "zone string, week int, availability double")


def availability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal availability of the eight dispatchable technologies per zone."""
    return _typed(Study.shared(spark, data_dir).availability,
                  "zone string, week int, technology string, availability double")


def average_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly average load factor per zone and technology."""
    return _typed(Study.shared(spark, data_dir).load_factors, "zone string, technology string, load_factor double")


def reconcile_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """January capacity factors from raw hours against those of representative week 1."""
    s = Study.shared(spark, data_dir)
    return _typed(pr.reconcile_capacity_factor(s.current, s.monthly, s.vre_factors),
                  "zone string, technology string, raw_factor double, week_factor double, ratio double")


# ---- costs -----------------------------------------------------------------------
def technology_annuities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annuity at 8 % and total fixed cost per year and technology."""
    return _typed(Study.shared(spark, data_dir).annuities,
                  "year int, technology string, annuity double, fixed_cost double")


def variable_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable cost per year, technology and CO2 path, with and without carbon."""
    return _typed(Study.shared(spark, data_dir).variable,
                  "year int, technology string, co2_path string, variable_cost double, variable_no_co2 double")


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cost input fully joined per zone, year, technology and CO2 path."""
    return _typed(Study.shared(spark, data_dir).cube,
                  "zone string, year int, technology string, co2_path string, capex double, fixed_om double, "
                  "fuel double, efficiency double, co2_price double, co2_content double, lifetime_years int, "
                  "load_factor double")


def lcoe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levelised cost per zone, year, technology and CO2 path."""
    return _typed(co.lcoe_table(Study.shared(spark, data_dir).cube),
                  "zone string, year int, technology string, co2_path string, hours double, fixed_cost double, "
                  "variable_cost double, lcoe double, lcoe_no_co2 double")


def calibrated_annuities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annuities that put each technology's LCOE on its target path, per zone and scenario."""
    return _typed(Study.shared(spark, data_dir).calibrated,
                  "zone string, technology string, scenario string, year int, target double, annuity double")


def capex_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capex and fixed O&M for five milestone years, technologies as columns."""
    cols = ", ".join(f"{t} double" for t in domain.TECHNOLOGIES)
    return _typed(co.capex_milestones(Study.shared(spark, data_dir).costs_long), f"sheet string, year int, {cols}")


def onshore_annuity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated onshore annuities in chart order."""
    return _typed(co.onshore_annuity_series(Study.shared(spark, data_dir).calibrated),
                  "zone string, scenario string, year int, annuity double, position int")


def lcoe_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCOE without carbon cost on the low CO2 path, per zone in chart order."""
    return _typed(co.lcoe_chart_series(co.lcoe_table(Study.shared(spark, data_dir).cube)),
                  "zone string, technology string, year int, lcoe_no_co2 double, position int")


def scenario_costs(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Fixed and variable cost of every technology for every scenario and year."""
    return _typed(Study.shared(spark, data_dir, zone).scenario_costs(),
                  "scenario_id string, year int, technology string, annuity double, fixed_cost double, "
                  "variable_cost double, override_missing boolean")


# ---- fleet and demand ---------------------------------------------------------------
def surviving_nuclear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net nuclear GW still open per zone and year."""
    return _typed(Study.shared(spark, data_dir).surviving, "zone string, year int, gw double, unknown_units bigint")


def exogenous_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given capacities per year: existing nuclear, river, lake and pumped storage."""
    return _typed(Study.shared(spark, data_dir).exogenous, "year int, technology string, gw double")


def nuclear_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing nuclear capacity per year, before life extension."""
    return _typed(fl.nuclear_cliff(Study.shared(spark, data_dir).exogenous), "year int, capacity_gw double")


def retrofit_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing nuclear closing in each model period: the most that can be life-extended."""
    return _typed(Study.shared(spark, data_dir).headroom, "period int, year int, headroom_gw double")


def expected_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retirements and capacity each plan's investments imply."""
    return _typed(Study.shared(spark, data_dir).expected,
                  "plan_id bigint, technology string, period int, year int, retirement_gw double, capacity_gw double")


def demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth index per zone, demand scenario and year, rebased without exports."""
    return _typed(Study.shared(spark, data_dir).growth, "zone string, scenario string, year int, growth double")


def demand_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly demand per zone and scenario, TWh."""
    s = Study.shared(spark, data_dir)
    return _typed(de.demand_trajectory(s.growth, s.totals), "zone string, scenario string, year int, twh double")


def slot_demand(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Hourly demand per scenario, model year and slot for the zone of reference."""
    return _typed(Study.shared(spark, data_dir, zone).slot_demand,
                  "scenario string, year int, week int, hour int, demand_gw double")


def reserve_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve each plan must hold per model year: rates times wind and solar capacity."""
    return _typed(Study.shared(spark, data_dir).requirement, "plan_id bigint, year int, requirement_gw double")


# ---- forecasts ---------------------------------------------------------------------------
def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts paired with outturn, unmatched hours kept on both sides."""
    return _typed(Study.shared(spark, data_dir).aligned,
                  "feed_id bigint, technology string, ts timestamp_ntz, forecast_mw double, outturn_mw double")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised forecast errors per feed and technology."""
    return _typed(Study.shared(spark, data_dir).errors,
                  "feed_id bigint, technology string, ts timestamp_ntz, error double, error_n double")


def reserve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th percentile of normalised error per feed and technology."""
    return _typed(fc.reserve_rates(Study.shared(spark, data_dir).errors),
                  "feed_id bigint, technology string, rate double, n bigint")


def approx_reserve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99th percentile of normalised error, for very large error tables."""
    return _typed(fc.approx_reserve_rates(Study.shared(spark, data_dir).errors),
                  "feed_id bigint, technology string, rate double, n bigint")


def error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of normalised errors on 512 points per feed and technology."""
    return _typed(fc.error_density(Study.shared(spark, data_dir).errors),
                  "feed_id bigint, technology string, point int, x double, density double, bandwidth double")


# ---- plan audits ------------------------------------------------------------------------------
def _audit(fn, spark, data_dir, zone):
    return _typed(fn(Study.shared(spark, data_dir, zone).audit_inputs), AUDIT_SCHEMA)


def audit_adequacy(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Generation covers demand plus pumping in every hour."""
    return _audit(au.audit_adequacy, spark, data_dir, zone)


def audit_dispatchable(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Dispatchable generation plus reserve within available capacity."""
    return _audit(au.audit_dispatchable, spark, data_dir, zone)


def audit_renewables(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Wind and solar within capacity times profile."""
    return _audit(au.audit_renewables, spark, data_dir, zone)


def audit_ramps(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Hour-to-hour rise and fall within capacity times ramp rate."""
    return _audit(au.audit_ramps, spark, data_dir, zone)


def audit_capacity(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Stated capacity and retirements equal those investments imply."""
    return _audit(au.audit_capacity, spark, data_dir, zone)


def audit_retrofit(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Life-extension investment within the closing nuclear capacity."""
    return _audit(au.audit_retrofit, spark, data_dir, zone)


def audit_deployment(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Onshore investment per period within the slowest deployment speed."""
    return _audit(au.audit_deployment, spark, data_dir, zone)


def audit_lake_budget(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Weekly lake generation within the seasonal inflow."""
    return _audit(au.audit_lake_budget, spark, data_dir, zone)


def audit_pumping(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Hourly pumping within pumped-storage capacity."""
    return _audit(au.audit_pumping, spark, data_dir, zone)


def audit_water_balance(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Weekly pumped-storage output within 80 % of the water pumped."""
    return _audit(au.audit_water_balance, spark, data_dir, zone)


def audit_reservoir(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Reservoir level between empty and twenty hours of pump capacity."""
    return _audit(au.audit_reservoir, spark, data_dir, zone)


def audit_reserves(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Dispatchable reserve equals the plan's requirement in every hour."""
    return _audit(au.audit_reserves, spark, data_dir, zone)


def audit_bounds(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Sign, ceiling, fixed-value and minimum-build bounds."""
    return _audit(au.audit_bounds, spark, data_dir, zone)


def plan_audit_summary(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Per plan and rule: rows checked, violated, unknown, worst slack and pass flag."""
    return _typed(Study.shared(spark, data_dir, zone).audit_summary,
                  "plan_id bigint, rule string, checked bigint, violated bigint, unknown bigint, "
                  "worst_slack double, passes boolean")


# ---- dispatch and planning ----------------------------------------------------------------
def available_generation(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Hourly output each plan's fleet could give at full availability."""
    s = Study.shared(spark, data_dir, zone)
    f = di.unit_factors(s.zone_availability, s.zone_vre_factors, s.zone_river)
    return _typed(di.available_generation(s.quantities, f),
                  "plan_id bigint, technology string, year int, week int, hour int, available_gw double")


def residual_load(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Demand left after river and available wind and solar, and the curtailment a surplus implies."""
    return _typed(di.residual_load(Study.shared(spark, data_dir, zone).residual),
                  "plan_id bigint, year int, week int, hour int, residual_gw double, curtailment_gw double")


def allocate_hydro(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Weekly lake budget spent on the highest residual-load hours."""
    return _typed(Study.shared(spark, data_dir, zone).hydro,
                  "plan_id bigint, year int, week int, hour int, lambda_gw double, lake_gw double, remaining_gw double")


def merit_order_dispatch(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Thermal and nuclear loaded cheapest first; reserve in headroom dearest first."""
    s = Study.shared(spark, data_dir, zone)
    return _typed(di.merit_order_dispatch(s.hydro, s.zone_availability, s.variable),
                  "plan_id bigint, technology string, year int, week int, hour int, generation_gw double, "
                  "reserve_gw double, marginal_cost double, shortfall_gw double")


def screening_mix(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Screening-curve capacity mix per plan and year."""
    s = Study.shared(spark, data_dir, zone)
    costs = di.screening_costs(s.plan_costs, s.zone_load_factors)
    return _typed(di.screening_mix(s.residual, costs), "plan_id bigint, year int, technology string, capacity_gw double")


def system_cost(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Total cost of each plan under its own scenario, MEUR."""
    return _typed(Study.shared(spark, data_dir, zone).system_cost,
                  "plan_id bigint, scenario_id string, cost_meur double, objective double, missing_cost boolean")


def hourly_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-to-hour change of each plan's generation within each week."""
    return _typed(di.hourly_ramps(Study.shared(spark, data_dir).plan_dispatch),
                  "plan_id bigint, technology string, year int, week int, hour int, ramp_gw double")


def storage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pumped-storage reservoir level at the start and end of each hour."""
    s = Study.shared(spark, data_dir)
    return _typed(di.storage_level(s.plan_dispatch, s.plan_pumping, s.plan_capacity),
                  "plan_id bigint, year int, week int, hour int, level_start_gwh double, level_end_gwh double")


def cheapest_passing_plan(spark: SparkSession, data_dir: str, zone: str = Z) -> DataFrame:
    """Per scenario, the cheapest candidate plan passing every audit, or why none is chosen."""
    s = Study.shared(spark, data_dir, zone)
    return _typed(di.cheapest_passing_plan(s.grid, s.plan_capacity, s.audit_summary, s.system_cost),
                  "scenario_id string, plan_id bigint, cost_meur double, status string")


# ---- scenarios and the fleets run under them ---------------------------------------
def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 432 scenarios with their labels, which one is the default, and how many candidate plans each has."""
    return _typed(sc.scenarios_with_plans(Study.shared(spark, data_dir).plan_capacity),
                  "scenario_id string, demand string, renewables string, co2 string, retrofit string, "
                  "new_nuclear string, is_default boolean, plans bigint")


def robust_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate fleets by their worst regret over all scenarios."""
    s = Study.shared(spark, data_dir)
    return _typed(fr.robust_fleets(s.raw("sweep_runs"), s.fleet_costs, s.stage),
                  "fleet_id bigint, scenarios bigint, max_regret_meur double, worst_scenario string, cheapest_in bigint, "
                  "position int")


def fleet_weak_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, the combination of assumptions that best explains where it is too expensive."""
    s = Study.shared(spark, data_dir)
    return _typed(fr.fleet_weak_spots(s.raw("sweep_runs"), s.fleet_costs),
                  "fleet_id bigint, scenarios bigint, bad bigint, weak_spot string, covered bigint, hits bigint")


def extension_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario, what extending the life of nuclear plants saves, and up to which refurbishment cost it pays."""
    s = Study.shared(spark, data_dir)
    return _typed(fr.extension_value(s.fleet_costs, s.raw("fleet_pathways")),
                  "scenario_id string, extend_fleet bigint, extend_cost_meur double, close_fleet bigint, "
                  "close_cost_meur double, saving_meur double, worth_up_to int")


def sweep_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each scenario choice shifts the build-out: capacity range and medians per label, technology and year."""
    s = Study.shared(spark, data_dir)
    return _typed(fr.sweep_pathways(s.raw("fleet_pathways"), s.stage),
                  "axis string, label string, technology string, year int, fleets bigint, min_gw double, "
                  "median_gw double, max_gw double, median_twh double")


# ---- parameter files ------------------------------------------------------------------
def missing_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters that each hand-edited study leaves out."""
    s = Study.shared(spark, data_dir)
    return _typed(parameter_files.missing_parameters(s.raw("parameter_lines"), s.raw("model_inputs")),
                  "study_id bigint, file string, key1 string, key2 string, key3 string, reason string")
