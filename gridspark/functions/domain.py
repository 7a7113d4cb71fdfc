"""The fixed domain of a study: technologies, subsets, calendar and scenarios."""

from __future__ import annotations

# The eleven technologies of the study, in their conventional order.
TECHNOLOGIES = (
    "onshore", "PV", "coal", "CCGT", "TAC", "river", "lake", "step",
    "nuc_hist", "nuc_retrofit", "nuc_new",
)
# Technologies whose capacity a plan chooses.
ENDOGENOUS = ("onshore", "PV", "coal", "CCGT", "TAC", "nuc_retrofit", "nuc_new")
# Technologies whose capacity is given.
EXOGENOUS = ("nuc_hist", "river", "lake", "step")
# Variable renewables.
VRE = ("onshore", "PV")
# Technologies that can be dispatched: neither variable renewables nor river.
DISPATCHABLE = ("coal", "CCGT", "TAC", "lake", "step", "nuc_hist", "nuc_retrofit", "nuc_new")
# Dispatchable technologies whose availability is an assumed monthly value.
ASSUMED_AVAILABILITY = ("coal", "CCGT", "TAC", "lake", "step", "nuc_new")
# Thermal and nuclear plants loaded in merit order.
MERIT_ORDER = ("coal", "CCGT", "TAC", "nuc_hist", "nuc_retrofit", "nuc_new")
# Technologies a screening curve may build.
SCREENING = ("coal", "CCGT", "TAC", "nuc_retrofit", "nuc_new")

# Month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Calendar of the model: 36 years, 18 two-year model periods, 6 weeks of 168 hours.
FIRST_YEAR = 2015
LAST_YEAR = 2050
PERIOD_STEP = 2
N_PERIODS = 18
N_WEEKS = 6
HOURS_PER_WEEK = 168
MODEL_YEARS = tuple(FIRST_YEAR + PERIOD_STEP * i for i in range(N_PERIODS))

# Scenario axes, in the order they appear in a scenario id.
DEMAND_SCENARIOS = ("DEC", "DIV", "EFF", "SOB")
RENEWABLE_COSTS = ("low", "high")
CO2_PATHS = ("low", "medium", "high")
RETROFIT_TARGETS = ("40", "50", "60", "70", "80", "90")
NEW_NUCLEAR_COSTS = ("low", "medium", "high")

# The scenario used when none is named.
DEFAULT_SCENARIO = "EFF_low_high_40_high"

# Default zone of the plan-level queries: the study's busy zone.
DEFAULT_ZONE = "ZN-CENTRE"

# Discount rate of the annuities.
DISCOUNT_RATE = 0.08
# Hours in a year and days in a year, for load factors and cost scaling.
HOURS_PER_YEAR = 8760
DAYS_PER_YEAR = 365

# Pumped storage: round-trip efficiency, reservoir size in hours of pump
# capacity, and the share of it that is full at the start of each week.
PUMP_EFFICIENCY = 0.8
RESERVOIR_HOURS = 20
RESERVOIR_START_FILL = 0.75
# The initial fleet retires in equal parts over this many periods.
INITIAL_FLEET_RETIREMENT_PERIODS = 20
# Ceiling on the capacity a plan may build of one technology, GW.
ENDOGENOUS_CEILING_GW = 200.0
# Least new-nuclear investment in 2021, GW.
NUC_NEW_2021_MIN_GW = 1.6
# Tolerance below which a negative slack is not a violation.
VIOLATION_TOLERANCE = 1e-6

# LCOE calibration targets, EUR/MWh, 2015 to 2050:
# (technology, scenario, path shape, first value, last value).
LCOE_TARGETS = (
    ("onshore", "high", "exponential", 82.0, 60.0),
    ("onshore", "low", "exponential", 82.0, 40.0),
    ("PV", "high", "exponential", 90.0, 50.0),
    ("PV", "low", "exponential", 90.0, 25.0),
    ("nuc_new", "low", "linear", 110.0, 70.0),
    ("nuc_new", "medium", "linear", 110.0, 90.0),
    ("nuc_new", "high", "linear", 110.0, 110.0),
    ("nuc_retrofit", "40", "constant", 40.0, 40.0),
    ("nuc_retrofit", "50", "constant", 50.0, 50.0),
    ("nuc_retrofit", "60", "constant", 60.0, 60.0),
    ("nuc_retrofit", "70", "constant", 70.0, 70.0),
    ("nuc_retrofit", "80", "constant", 80.0, 80.0),
    ("nuc_retrofit", "90", "constant", 90.0, 90.0),
    ("nuc_hist", None, "constant", 42.0, 42.0),
)
# Time constant of the exponential cost paths, years.
EXPONENTIAL_TAU = 10.0
