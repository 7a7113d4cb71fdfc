"""A study: the raw tables of one folder and every prepared table derived from them.

``Study`` reads each raw table lazily and memoises each derived DataFrame, so
queries that compose the same intermediates (current readings, capacity
factors, plan frames) build one plan in which Spark reuses the shared scans
and exchanges.  Nothing here runs an action: every attribute is a lazy
DataFrame.
"""

from __future__ import annotations

import uuid
from functools import cached_property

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
from gridspark.sources import cost_sheets, forecasts, meter, monthly, plant_register
from gridspark.session import shared_dir
from gridspark.sources.tables import read_table


class Study:
    """Raw tables of ``data_dir`` and their derived tables.

    ``stage`` cuts lineage at intermediates that several branches of a plan
    share (current readings, zone lookups, the hourly plan frame, forecast
    errors, the small fleet tables every audit meets: exogenous capacities,
    retrofit headroom, expected capacity, reserve requirement, and the
    per-plan audit summary and system cost that plan choice reads): with a shared folder configured on the session
    (``spark.checkpoint.dir``) they are written there once as Parquet and read
    back, so a query that uses them many times reads them instead of
    recomputing their shuffles, and a lost executor costs only the work after
    the last stored table.  Without a shared folder the plan stays one lineage
    and gives the same result.
    """

    def __init__(self, spark: SparkSession, data_dir: str, zone: str = domain.DEFAULT_ZONE,
                 stage_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.zone = zone
        base = stage_dir or shared_dir(spark)
        self.stage_dir = f"{base.rstrip('/')}/study-{uuid.uuid4().hex}" if base else None
        self._staged = 0

    _shared: dict = {}

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, zone: str = domain.DEFAULT_ZONE) -> "Study":
        """The session's study of ``data_dir``: queries of one session share its staged tables.

        A study reads its raw tables as they are when first used; a folder
        whose tables change while the session runs needs a new ``Study``.
        """
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), zone)
        study = cls._shared.get(key)
        if study is None:
            study = cls._shared[key] = cls(spark, data_dir, zone)
        return study

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stage(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` once as Parquet under the stage folder, as ``name`` or a number, and read it back."""
        if not self.stage_dir:
            return df
        self._staged += 1
        path = f"{self.stage_dir}/{name or f'{self._staged:03d}'}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ---- ingest -------------------------------------------------------------
    @cached_property
    def meter_raw(self) -> DataFrame:
        return self.raw("meter_readings")

    @cached_property
    def current(self) -> DataFrame:
        return self.stage(meter.current_hourly_readings(self.meter_raw), "readings")

    # Typed tables of each feed, stored with what was rejected and why beside them.
    @cached_property
    def ingested_readings(self) -> DataFrame:
        """The current readings; stores the rejected rows, and how many were kept, dropped for their minute and rejected."""
        if self.stage_dir:
            rejected, counts = meter.counted_quarantine(self.meter_raw)
            self.stage(rejected, "readings_quarantine")
            self.stage(self.spark.createDataFrame([counts.get]), "readings_counts")
        return self.current

    def _ingested(self, name: str, typed: DataFrame, quarantine: DataFrame) -> DataFrame:
        self.stage(quarantine, f"{name}_quarantine")
        return self.stage(typed, name)

    @cached_property
    def ingested_forecasts(self) -> DataFrame:
        return self._ingested("forecasts", self.forecasts, forecasts.forecast_quarantine(self.raw("vre_forecasts")))

    @cached_property
    def ingested_costs(self) -> DataFrame:
        return self._ingested("costs", self.costs_long, cost_sheets.cost_quarantine(self.raw("cost_sheets")))

    @cached_property
    def ingested_register(self) -> DataFrame:
        return self._ingested("register", self.register, plant_register.register_quarantine(self.raw("plant_units")))

    @cached_property
    def ingested_monthly(self) -> DataFrame:
        return self._ingested("monthly", self.monthly, monthly.monthly_quarantine(self.raw("zone_monthly"), self.raw("month_availability")))

    @cached_property
    def forecasts(self) -> DataFrame:
        return forecasts.typed_forecasts(self.raw("vre_forecasts"))

    @cached_property
    def costs_long(self) -> DataFrame:
        return cost_sheets.long_costs(self.raw("cost_sheets"))

    @cached_property
    def register(self) -> DataFrame:
        return plant_register.completed_register(self.raw("plant_units"))

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly.monthly_inputs(self.raw("zone_monthly"), self.raw("month_availability"))

    @cached_property
    def params(self) -> DataFrame:
        return co.tech_params(self.raw("technology_params"))

    @cached_property
    def co2(self) -> DataFrame:
        return co.co2_long(self.raw("co2_prices"))

    # ---- representative weeks and profiles ---------------------------------
    @cached_property
    def load(self) -> DataFrame:
        return ts.representative_load(self.current)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.stage(ts.representative_profiles(self.current))

    @cached_property
    def totals(self) -> DataFrame:
        return ts.annual_totals(self.current)

    @cached_property
    def lake_inflows(self) -> DataFrame:
        return self.stage(ts.seasonal_lake_inflows(self.current))

    @cached_property
    def vre_factors(self) -> DataFrame:
        return self.stage(pr.vre_capacity_factors(self.current, self.monthly))

    @cached_property
    def nuclear_availability(self) -> DataFrame:
        return pr.nuclear_availability(self.current, self.raw("plant_units"))

    @cached_property
    def availability(self) -> DataFrame:
        return self.stage(pr.availability_table(self.monthly, self.nuclear_availability))

    @cached_property
    def load_factors(self) -> DataFrame:
        return self.stage(pr.average_load_factors(self.availability, self.vre_factors))

    # ---- costs --------------------------------------------------------------
    @cached_property
    def cost_table(self) -> DataFrame:
        return self.stage(co.cost_table(self.costs_long))

    @cached_property
    def annuities(self) -> DataFrame:
        return co.technology_annuities(self.cost_table, self.params)

    @cached_property
    def variable(self) -> DataFrame:
        return co.variable_costs(self.cost_table, self.co2, self.params)

    @cached_property
    def cube(self) -> DataFrame:
        return co.cost_cube(self.cost_table, self.co2, self.params, self.load_factors)

    @cached_property
    def calibrated(self) -> DataFrame:
        return co.calibrated_annuities(co.lcoe_targets(self.spark), self.cost_table, self.load_factors)

    @cached_property
    def grid(self) -> DataFrame:
        return sc.scenario_grid(self.spark)

    def scenario_costs(self, scenarios: DataFrame | None = None) -> DataFrame:
        s = self.grid if scenarios is None else scenarios
        cal = self.calibrated.where(F.col("zone") == self.zone)
        return sc.scenario_costs(s, self.annuities, self.cost_table, self.variable, cal)

    # ---- fleet and demand ---------------------------------------------------
    @cached_property
    def surviving(self) -> DataFrame:
        return fl.surviving_nuclear(self.register)

    @cached_property
    def exogenous(self) -> DataFrame:
        return self.stage(fl.exogenous_capacities(self.surviving, self.params))

    @cached_property
    def headroom(self) -> DataFrame:
        return self.stage(fl.retrofit_headroom(self.exogenous))

    @cached_property
    def outlook(self) -> DataFrame:
        return de.outlook_long(self.raw("demand_outlook"))

    @cached_property
    def growth(self) -> DataFrame:
        return de.demand_growth(self.outlook, self.totals)

    @cached_property
    def slot_demand(self) -> DataFrame:
        return self.stage(de.slot_demand(self.load, self.growth, self.zone))

    # ---- forecasts ----------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        return fc.align_forecasts(self.forecasts, self.current)

    @cached_property
    def errors(self) -> DataFrame:
        return self.stage(fc.forecast_errors(self.stage(self.aligned)))

    # ---- plans --------------------------------------------------------------
    @cached_property
    def plan_capacity(self) -> DataFrame:
        return self.raw("plan_capacity")

    @cached_property
    def plan_dispatch(self) -> DataFrame:
        return self.raw("plan_dispatch")

    @cached_property
    def plan_pumping(self) -> DataFrame:
        return self.raw("plan_pumping")

    @cached_property
    def plans(self) -> DataFrame:
        return fl.plan_ids(self.plan_capacity)

    @cached_property
    def quantities(self) -> DataFrame:
        return self.stage(fl.plan_quantities(self.plan_capacity, self.plans))

    @cached_property
    def expected(self) -> DataFrame:
        return self.stage(fl.expected_capacity(self.quantities, self.params))

    @cached_property
    def requirement(self) -> DataFrame:
        return self.stage(fl.reserve_requirement(self.plan_capacity, self.params))

    # zone-of-reference lookups, each bounded by the calendar
    @cached_property
    def zone_availability(self) -> DataFrame:
        return self.availability.where(F.col("zone") == self.zone).select("week", "technology", "availability")

    @cached_property
    def zone_vre_factors(self) -> DataFrame:
        return self.vre_factors.where(F.col("zone") == self.zone).select("week", "hour", "onshore", "PV")

    @cached_property
    def zone_river(self) -> DataFrame:
        return self.profiles.where((F.col("zone") == self.zone) & (F.col("measure") == "river")).select(
            "week", "hour", "value_gw")

    @cached_property
    def zone_lake_inflows(self) -> DataFrame:
        return self.lake_inflows.where(F.col("zone") == self.zone).select("week", "lake_gwh", "weekly_gwh")

    @cached_property
    def zone_load_factors(self) -> DataFrame:
        return self.load_factors.where(F.col("zone") == self.zone).select("technology", "load_factor")

    @cached_property
    def hourly(self) -> DataFrame:
        return self.stage(au.hourly_plan_frame(self.quantities, self.plans, self.plan_dispatch, self.plan_pumping))

    @cached_property
    def audit_inputs(self) -> "StudyAuditInputs":
        return StudyAuditInputs(self)

    @cached_property
    def audits(self) -> DataFrame:
        return au.all_audits(self.audit_inputs)

    @cached_property
    def audit_summary(self) -> DataFrame:
        return self.stage(au.plan_audit_summary(self.audits))

    @cached_property
    def year_caps(self) -> DataFrame:
        return self.stage(di.year_capacities(self.quantities, self.plans, self.requirement))

    @cached_property
    def residual(self) -> DataFrame:
        return di.residual_frame(self.year_caps, self.zone_vre_factors, self.zone_river, self.slot_demand)

    @cached_property
    def hydro(self) -> DataFrame:
        return di.allocate_hydro(self.residual, self.zone_availability, self.zone_lake_inflows)

    @cached_property
    def plan_scenarios(self) -> DataFrame:
        """The scenarios plans belong to, with their labels: at most the 432 of the grid."""
        s = self.plan_capacity.select("scenario_id").distinct()
        return s.select("scenario_id", *sc.scenario_labels())

    @cached_property
    def plan_costs(self) -> DataFrame:
        return self.scenario_costs(self.plan_scenarios)

    @cached_property
    def system_cost(self) -> DataFrame:
        return self.stage(di.system_cost(self.plan_capacity, self.plan_dispatch, self.plans, self.plan_costs))

    @cached_property
    def fleet_costs(self) -> DataFrame:
        return self.stage(fr.fleet_costs(self.raw("sweep_runs")))

    @cached_property
    def plan_results(self) -> DataFrame:
        return self.stage(di.plan_results(self.plan_capacity, self.plan_dispatch, self.plans, self.plan_costs, self.cost_table, self.params))


class StudyAuditInputs:
    """The audits' inputs, each prepared when an audit first reads it: most rules need no meter data."""

    ZONED = {"availability": "zone_availability", "vre_factors": "zone_vre_factors", "river_profile": "zone_river", "lake_inflows": "zone_lake_inflows"}

    def __init__(self, study: Study):
        self._study = study

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in au.AuditInputs.__dataclass_fields__:
            raise AttributeError(name)
        return getattr(self._study, self.ZONED.get(name, name))
