"""Reference SQL for the study's queries, written for DuckDB over the raw tables.

Each constant states, in plain SQL over views named like the raw tables, what
the query of the same name returns.  The test suite runs both and compares
them; the SQL is deliberately written independently of the Spark operators
(joins, windows and grouping spelled out directly), so that it checks them.
"""

from __future__ import annotations

# Current hourly readings: valid rows at minute 00, latest revision per
# (feed_id, ts), exact repeats once, ties averaged and the least zone.
CURRENT_READINGS = """
valid AS (
  SELECT *, CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) AS d
  FROM meter_readings
  WHERE regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(reading_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND zone IS NOT NULL AND published_at IS NOT NULL
    AND consumption_mw IS NOT NULL AND exchange_mw IS NOT NULL AND solar_mw IS NOT NULL
    AND wind_mw IS NOT NULL AND nuclear_mw IS NOT NULL AND river_mw IS NOT NULL AND lake_mw IS NOT NULL
),
hourly AS (
  SELECT DISTINCT feed_id, CAST(d AS TIMESTAMP) + to_hours(CAST(substr(reading_time, 1, 2) AS INT)) AS ts,
         zone, consumption_mw, exchange_mw, solar_mw, wind_mw, nuclear_mw, river_mw, lake_mw, published_at
  FROM valid WHERE d IS NOT NULL AND substr(reading_time, 4, 2) = '00'
),
latest AS (
  SELECT * FROM hourly
  QUALIFY published_at = max(published_at) OVER (PARTITION BY feed_id, ts)
),
cur AS (
  SELECT feed_id, ts, min(zone) AS zone,
         avg(consumption_mw) AS consumption_mw, avg(exchange_mw) AS exchange_mw, avg(solar_mw) AS solar_mw,
         avg(wind_mw) AS wind_mw, avg(nuclear_mw) AS nuclear_mw, avg(river_mw) AS river_mw,
         avg(lake_mw) AS lake_mw, max(published_at) AS published_at
  FROM latest GROUP BY feed_id, ts
),
slots AS (
  SELECT *, CAST(ceil(month(ts) / 2.0) AS INT) AS week,
         CAST(24 * dayofweek(ts) + hour(ts) + 1 AS INT) AS hour
  FROM cur
)"""

INGEST_METER_FEED = f"""WITH {CURRENT_READINGS}
SELECT feed_id, ts, zone, consumption_mw, exchange_mw, solar_mw, wind_mw, nuclear_mw, river_mw, lake_mw,
       published_at FROM cur"""

HOURLY_SLOTS = f"""WITH {CURRENT_READINGS}
SELECT feed_id, ts, zone, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(dayofweek(ts) + 1 AS INT) AS weekday, week, hour FROM slots"""

REPRESENTATIVE_LOAD = f"""WITH {CURRENT_READINGS},
feed AS (
  SELECT zone, feed_id, week, hour, avg(consumption_mw) AS c, avg(exchange_mw) AS e
  FROM slots GROUP BY ALL
)
SELECT zone, week, hour, sum(c) / 1000 AS consumption_gw, -sum(e) / 1000 AS exports_gw,
       sum(c) / 1000 - sum(e) / 1000 AS load_gw
FROM feed GROUP BY zone, week, hour"""

REPRESENTATIVE_PROFILES = f"""WITH {CURRENT_READINGS},
long AS (
  UNPIVOT (SELECT zone, feed_id, CAST(year(ts) AS INT) AS year, week, hour,
                  consumption_mw AS consumption, exchange_mw AS exchange, solar_mw AS solar, wind_mw AS wind,
                  nuclear_mw AS nuclear, river_mw AS river, lake_mw AS lake FROM slots)
  ON consumption, exchange, solar, wind, nuclear, river, lake INTO NAME measure VALUE v
),
feed AS (
  SELECT zone, feed_id, measure, CASE WHEN measure = 'river' THEN NULL ELSE year END AS year, week, hour,
         avg(v) AS m
  FROM long GROUP BY ALL
)
SELECT zone, measure, year, week, hour, sum(m) / 1000 AS value_gw FROM feed GROUP BY zone, measure, year, week, hour"""

ANNUAL_TOTALS = f"""WITH {CURRENT_READINGS}
SELECT zone, CAST(year(ts) AS INT) AS year, sum(consumption_mw) / 1e6 AS consumption_twh,
       -sum(exchange_mw) / 1e6 AS net_exports_twh, count(*) AS hours
FROM cur GROUP BY ALL"""

SEASONAL_LAKE_INFLOWS = f"""WITH {CURRENT_READINGS}
SELECT zone, week, sum(lake_mw) / 1000 AS lake_gwh, count(*) AS hours,
       sum(lake_mw) / 1000 * 168 / count(*) AS weekly_gwh
FROM slots GROUP BY zone, week"""

# Monthly inputs with numbered months; repeated keys average their non-null values.
MONTHLY = """
month_names AS (
  SELECT * FROM (VALUES ('jan', 1), ('feb', 2), ('mar', 3), ('apr', 4), ('may', 5), ('jun', 6),
                        ('jul', 7), ('aug', 8), ('sep', 9), ('oct', 10), ('nov', 11), ('dec', 12)) t(label, m)
),
cap_raw AS (
  SELECT zone, n.m AS month, pv_mw, wind_mw FROM zone_monthly z
  JOIN month_names n ON lower(trim(z.month)) = n.label
),
av_raw AS (
  SELECT n.m AS month, a.* EXCLUDE (month) FROM month_availability a
  JOIN month_names n ON lower(trim(a.month)) = n.label
),
monthly AS (
  SELECT 'capacity_mw' AS kind, zone, month, 'PV' AS technology, avg(pv_mw) AS value FROM cap_raw GROUP BY zone, month
  UNION ALL
  SELECT 'capacity_mw', zone, month, 'onshore', avg(wind_mw) FROM cap_raw GROUP BY zone, month
  UNION ALL
  SELECT 'availability', NULL, month, technology, avg(value) FROM (
    SELECT * FROM av_raw UNPIVOT INCLUDE NULLS (value FOR technology IN
      (onshore, PV, coal, CCGT, TAC, river, lake, step, nuc_hist, nuc_retrofit, nuc_new))
  ) GROUP BY month, technology
),
season_cap AS (
  SELECT zone, CAST(ceil(month / 2.0) AS INT) AS week, technology, avg(value) AS capacity_mw
  FROM monthly WHERE kind = 'capacity_mw' GROUP BY ALL
)"""

INGEST_MONTHLY_INPUTS = f"""WITH {MONTHLY}
SELECT kind, zone, CAST(month AS INT) AS month, technology, value FROM monthly"""

SEASONAL_CAPACITY = f"""WITH {MONTHLY}
SELECT zone, week, technology, capacity_mw FROM season_cap"""

VRE_FACTORS = f"""{CURRENT_READINGS},
{MONTHLY},
feed_vre AS (SELECT zone, feed_id, week, hour, avg(wind_mw) AS w, avg(solar_mw) AS s FROM slots GROUP BY ALL),
zone_vre AS (SELECT zone, week, hour, sum(w) AS w, sum(s) AS s FROM feed_vre GROUP BY ALL),
vre AS (
  SELECT v.zone, v.week, v.hour,
         v.w / NULLIF(cw.capacity_mw, 0) AS onshore,
         greatest(v.s / NULLIF(cp.capacity_mw, 0), 0) AS pv
  FROM zone_vre v
  LEFT JOIN season_cap cw ON cw.zone = v.zone AND cw.week = v.week AND cw.technology = 'onshore'
  LEFT JOIN season_cap cp ON cp.zone = v.zone AND cp.week = v.week AND cp.technology = 'PV'
)"""

SOLAR_CAPACITY_FACTOR = f"""WITH {VRE_FACTORS}
SELECT zone, week, hour, pv AS capacity_factor FROM vre"""

WIND_CAPACITY_FACTOR = f"""WITH {VRE_FACTORS}
SELECT zone, week, hour, onshore AS capacity_factor FROM vre"""

COMBINED_VRE_PROFILES = f"""WITH {VRE_FACTORS}
SELECT zone, 'onshore' AS technology, week, hour, onshore AS value FROM vre
UNION ALL SELECT zone, 'PV', week, hour, pv FROM vre"""

NUCLEAR = f"""{VRE_FACTORS},
fleet AS (
  SELECT zone, sum(net_mw) AS cap FROM (SELECT zone, unit_id, max(net_mw) AS net_mw FROM plant_units GROUP BY ALL)
  GROUP BY zone
),
feed_nuc AS (SELECT zone, feed_id, week, hour, avg(nuclear_mw) AS n FROM slots GROUP BY ALL),
nuc AS (
  SELECT s.zone, s.week, avg(s.n / NULLIF(f.cap, 0)) AS availability
  FROM (SELECT zone, week, hour, sum(n) AS n FROM feed_nuc GROUP BY ALL) s
  LEFT JOIN fleet f USING (zone) GROUP BY s.zone, s.week
),
assumed AS (
  SELECT CAST(ceil(month / 2.0) AS INT) AS week, technology,
         CASE WHEN count(*) = count(value) THEN avg(value) END AS availability
  FROM monthly WHERE kind = 'availability' AND technology IN ('coal', 'CCGT', 'TAC', 'lake', 'step', 'nuc_new')
  GROUP BY ALL
),
zone_weeks AS (
  SELECT z.zone, w.week FROM (SELECT DISTINCT zone FROM nuc) z,
       (SELECT week FROM nuc UNION SELECT week FROM assumed) w
  WHERE EXISTS (SELECT 1 FROM assumed a WHERE a.week = w.week)
     OR EXISTS (SELECT 1 FROM nuc n WHERE n.zone = z.zone AND n.week = w.week)
),
avail AS (
  SELECT zw.zone, zw.week, t.technology, a.availability
  FROM zone_weeks zw,
       (VALUES ('coal'), ('CCGT'), ('TAC'), ('lake'), ('step'), ('nuc_new')) t(technology)
  LEFT JOIN assumed a ON a.week = zw.week AND a.technology = t.technology
  UNION ALL
  SELECT zw.zone, zw.week, t.technology, n.availability
  FROM zone_weeks zw, (VALUES ('nuc_hist'), ('nuc_retrofit')) t(technology)
  LEFT JOIN nuc n ON n.zone = zw.zone AND n.week = zw.week
),
load_factors AS (
  SELECT zone, technology,
         CASE WHEN count(*) = count(availability) THEN avg(availability) END AS load_factor
  FROM avail GROUP BY ALL
  UNION ALL
  SELECT zone, 'onshore', CASE WHEN count(*) = count(onshore) THEN sum(onshore) END * 365 / (6 * 7 * 8760)
  FROM vre GROUP BY zone
  UNION ALL
  SELECT zone, 'PV', CASE WHEN count(*) = count(pv) THEN sum(pv) END * 365 / (6 * 7 * 8760)
  FROM vre GROUP BY zone
)"""

NUCLEAR_AVAILABILITY = f"""WITH {NUCLEAR}
SELECT zone, week, availability FROM nuc"""

AVAILABILITY_TABLE = f"""WITH {NUCLEAR}
SELECT zone, week, technology, availability FROM avail"""

AVERAGE_LOAD_FACTORS = f"""WITH {NUCLEAR}
SELECT zone, technology, load_factor FROM load_factors"""

RECONCILE_CAPACITY_FACTOR = f"""WITH {VRE_FACTORS},
feeds AS (
  SELECT zone, feed_id, avg(solar_mw) AS s, avg(wind_mw) AS w FROM cur WHERE month(ts) = 1 GROUP BY zone, feed_id
),
jan AS (
  SELECT zone, 'solar' AS technology, sum(s) AS mw FROM feeds GROUP BY zone
  UNION ALL SELECT zone, 'wind', sum(w) FROM feeds GROUP BY zone
),
cap AS (
  SELECT zone, CASE WHEN technology = 'PV' THEN 'solar' ELSE 'wind' END AS technology, value AS c
  FROM monthly WHERE kind = 'capacity_mw' AND month = 1
),
wk AS (
  SELECT zone, 'solar' AS technology, avg(pv) AS f FROM vre WHERE week = 1 GROUP BY zone
  UNION ALL SELECT zone, 'wind', avg(onshore) FROM vre WHERE week = 1 GROUP BY zone
)
SELECT j.zone, j.technology, j.mw / NULLIF(c.c, 0) AS raw_factor, wk.f AS week_factor,
       wk.f / NULLIF(j.mw / NULLIF(c.c, 0), 0) AS ratio
FROM jan j LEFT JOIN cap c USING (zone, technology) LEFT JOIN wk USING (zone, technology)"""

# Cost sheets: comments dropped, rows typed, repeats once, conflicting rows out.
COSTS = """
sheets AS (
  SELECT DISTINCT * FROM cost_sheets WHERE NOT coalesce(starts_with(trim(year), '#'), false)
),
typed AS (
  SELECT sheet, CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN CAST(trim(year) AS INT) END AS y,
         COLUMNS(* EXCLUDE (sheet, year))
  FROM sheets
),
long AS (
  SELECT * FROM typed UNPIVOT INCLUDE NULLS (txt FOR technology IN
    (onshore, PV, coal, CCGT, TAC, river, lake, step, nuc_hist, nuc_retrofit, nuc_new))
),
parsed AS (
  SELECT sheet, y, technology, NULLIF(NULLIF(replace(trim(txt), ',', '.'), ''), 'NA') AS t FROM long
),
bad AS (
  SELECT DISTINCT sheet, y FROM parsed
  WHERE y IS NULL OR (t IS NOT NULL AND NOT regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
  UNION SELECT sheet, y FROM typed GROUP BY ALL HAVING count(*) > 1
),
costs_long AS (
  SELECT p.sheet, p.y AS year, p.technology, CAST(p.t AS DOUBLE) AS value
  FROM parsed p WHERE p.y IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.sheet = p.sheet AND b.y = p.y)
),
cost_wide AS (
  SELECT year, technology,
         max(value) FILTER (WHERE sheet = 'Capex') AS capex,
         max(value) FILTER (WHERE sheet = 'Fixed_OM') AS fixed_om,
         max(value) FILTER (WHERE sheet = 'Fuel_costs') AS fuel,
         max(value) FILTER (WHERE sheet = 'Efficiency') AS efficiency
  FROM costs_long GROUP BY ALL
),
annuities AS (
  SELECT c.year, c.technology,
         CASE WHEN p.lifetime_years > 0 THEN c.capex * 0.08 / (1 - pow(1.08, -p.lifetime_years)) END AS annuity,
         c.fixed_om
  FROM cost_wide c LEFT JOIN technology_params p USING (technology)
),
co2 AS (
  SELECT year, 'high' AS co2_path, high AS co2_price FROM co2_prices
  UNION ALL SELECT year, 'medium', medium FROM co2_prices
  UNION ALL SELECT year, 'low', low FROM co2_prices
),
variable AS (
  SELECT c.year, c.technology, k.co2_path,
         (c.fuel + p.co2_content * co2.co2_price) / NULLIF(c.efficiency, 0) AS variable_cost,
         c.fuel / NULLIF(c.efficiency, 0) AS variable_no_co2
  FROM cost_wide c CROSS JOIN (VALUES ('low'), ('medium'), ('high')) k(co2_path)
  LEFT JOIN co2 ON co2.year = c.year AND co2.co2_path = k.co2_path
  LEFT JOIN technology_params p ON p.technology = c.technology
)"""

INGEST_COST_SHEETS = f"""WITH {COSTS}
SELECT sheet, year, technology, value FROM costs_long"""

TECHNOLOGY_ANNUITIES = f"""WITH {COSTS}
SELECT year, technology, annuity, annuity + fixed_om AS fixed_cost FROM annuities"""

VARIABLE_COSTS = f"""WITH {COSTS}
SELECT year, technology, co2_path, variable_cost, variable_no_co2 FROM variable"""

CAPEX_MILESTONES = f"""WITH {COSTS}
SELECT sheet, year,
  max(value) FILTER (WHERE technology = 'onshore') AS onshore, max(value) FILTER (WHERE technology = 'PV') AS PV,
  max(value) FILTER (WHERE technology = 'coal') AS coal, max(value) FILTER (WHERE technology = 'CCGT') AS CCGT,
  max(value) FILTER (WHERE technology = 'TAC') AS TAC, max(value) FILTER (WHERE technology = 'river') AS river,
  max(value) FILTER (WHERE technology = 'lake') AS lake, max(value) FILTER (WHERE technology = 'step') AS step,
  max(value) FILTER (WHERE technology = 'nuc_hist') AS nuc_hist,
  max(value) FILTER (WHERE technology = 'nuc_retrofit') AS nuc_retrofit,
  max(value) FILTER (WHERE technology = 'nuc_new') AS nuc_new
FROM costs_long WHERE sheet IN ('Capex', 'Fixed_OM') AND year IN (2015, 2020, 2030, 2040, 2050)
GROUP BY sheet, year"""

# LCOE calibration targets 2015..2050 (EUR/MWh).
TARGETS = """
target_table AS (
  SELECT * FROM (VALUES
    ('onshore', 'high', 'exponential', 82.0, 60.0), ('onshore', 'low', 'exponential', 82.0, 40.0),
    ('PV', 'high', 'exponential', 90.0, 50.0), ('PV', 'low', 'exponential', 90.0, 25.0),
    ('nuc_new', 'low', 'linear', 110.0, 70.0), ('nuc_new', 'medium', 'linear', 110.0, 90.0),
    ('nuc_new', 'high', 'linear', 110.0, 110.0),
    ('nuc_retrofit', '40', 'constant', 40.0, 40.0), ('nuc_retrofit', '50', 'constant', 50.0, 50.0),
    ('nuc_retrofit', '60', 'constant', 60.0, 60.0), ('nuc_retrofit', '70', 'constant', 70.0, 70.0),
    ('nuc_retrofit', '80', 'constant', 80.0, 80.0), ('nuc_retrofit', '90', 'constant', 90.0, 90.0),
    ('nuc_hist', NULL, 'constant', 42.0, 42.0)) t(technology, scenario, shape, y1, y2)
),
targets AS (
  SELECT technology, scenario, CAST(x AS INT) AS year,
         CASE shape WHEN 'exponential' THEN y1 - (y1 - y2) * (1 - exp(-(x - 2015) / 10.0)) / (1 - exp(-3.5))
                    WHEN 'linear' THEN y1 + (y2 - y1) * (x - 2015) / 35.0
                    ELSE y1 END AS target
  FROM target_table, range(2015, 2051) r(x)
)"""

CALIBRATED = f"""{NUCLEAR},
{COSTS},
{TARGETS},
calibrated AS (
  SELECT lf.zone, t.technology, t.scenario, t.year, t.target,
         (t.target - c.fuel / NULLIF(c.efficiency, 0)) * 8760 * lf.load_factor / 1000 - c.fixed_om AS annuity
  FROM load_factors lf JOIN targets t USING (technology)
  LEFT JOIN cost_wide c ON c.year = t.year AND c.technology = t.technology
)"""

CALIBRATED_ANNUITIES = f"""WITH {CALIBRATED}
SELECT zone, technology, scenario, year, target, annuity FROM calibrated"""

ONSHORE_ANNUITY_SERIES = f"""WITH {CALIBRATED}
SELECT zone, scenario, year, annuity,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY scenario DESC, year) AS INT) AS position
FROM calibrated WHERE technology = 'onshore'"""

# Every cost input fully joined, then spread over the zones of the load factors.
CUBE = f"""{NUCLEAR},
{COSTS},
nat AS (
  SELECT technology, year, co2_path, capex, fixed_om, fuel, efficiency, co2_price,
         tp.co2_content, tp.lifetime_years
  FROM (cost_wide FULL JOIN co2 USING (year))
  FULL JOIN (SELECT technology, co2_content, lifetime_years FROM technology_params) tp USING (technology)
),
cube AS (
  SELECT z.zone, n.year, n.technology, n.co2_path, n.capex, n.fixed_om, n.fuel, n.efficiency, n.co2_price,
         n.co2_content, n.lifetime_years, lf.load_factor
  FROM (SELECT DISTINCT zone FROM load_factors) z CROSS JOIN nat n
  LEFT JOIN load_factors lf ON lf.zone = z.zone AND lf.technology = n.technology
)"""

COST_CUBE = f"""WITH {CUBE}
SELECT * FROM cube"""

LCOE_TABLE = f"""WITH {CUBE},
lc AS (
  SELECT zone, year, technology, co2_path, 8760 * load_factor AS hours,
         CASE WHEN lifetime_years > 0 THEN capex * 0.08 / (1 - pow(1.08, -lifetime_years)) END + fixed_om
           AS fixed_cost,
         CASE WHEN efficiency <> 0 THEN (fuel + co2_content * co2_price) / efficiency END AS variable_cost,
         CASE WHEN efficiency <> 0 THEN fuel / efficiency END AS variable_no_co2
  FROM cube
)
SELECT zone, year, technology, co2_path, hours, fixed_cost, variable_cost,
       variable_cost + CASE WHEN hours <> 0 THEN 1000 * fixed_cost / hours END AS lcoe,
       variable_no_co2 + CASE WHEN hours <> 0 THEN 1000 * fixed_cost / hours END AS lcoe_no_co2
FROM lc"""

LCOE_CHART_SERIES = f"""WITH {CUBE},
lc AS (
  SELECT zone, year, technology, co2_path,
         CASE WHEN lifetime_years > 0 THEN capex * 0.08 / (1 - pow(1.08, -lifetime_years)) END + fixed_om
           AS fixed_cost,
         CASE WHEN efficiency <> 0 THEN fuel / efficiency END AS variable_no_co2, 8760 * load_factor AS hours
  FROM cube WHERE co2_path = 'low'
),
series AS (
  SELECT zone, technology, year, variable_no_co2 + CASE WHEN hours <> 0 THEN 1000 * fixed_cost / hours END
           AS lcoe_no_co2
  FROM lc
)
SELECT zone, technology, year, lcoe_no_co2,
       CAST(row_number() OVER (PARTITION BY zone ORDER BY technology NULLS LAST, year NULLS LAST,
                               lcoe_no_co2 NULLS LAST) AS INT) AS position
FROM series"""

# Completed plant register.
REGISTER = """
units AS (SELECT DISTINCT * FROM plant_units QUALIFY count(*) OVER (PARTITION BY unit_id) = 1),
filled AS (
  SELECT *, coalesce(visit2, visit1 + 10) AS v2 FROM units
),
filled3 AS (SELECT *, coalesce(visit3, v2 + 10) AS v3 FROM filled),
register AS (
  SELECT unit_id, trim(unit_name, ' \t\n\r') AS unit_name, zone, trim(site, ' \t\n\r') AS site,
         trim(series, ' \t\n\r') AS series, net_mw, commissioning_year, visit1, CAST(v2 AS INT) AS visit2,
         CAST(v3 AS INT) AS visit3, CAST(coalesce(visit4, v3 + 10) AS INT) AS visit4,
         CAST((visit2 IS NULL AND v2 IS NOT NULL)::INT + (visit3 IS NULL AND v3 IS NOT NULL)::INT
              + (visit4 IS NULL AND v3 + 10 IS NOT NULL)::INT AS INT) AS imputed
  FROM filled3
),
surviving AS (
  SELECT z.zone, CAST(y.year AS INT) AS year,
         coalesce(sum(r.net_mw) FILTER (WHERE r.visit4 >= y.year), 0) / 1000.0 AS gw,
         count(*) FILTER (WHERE r.visit4 IS NULL) AS unknown_units
  FROM (SELECT DISTINCT zone FROM register) z CROSS JOIN range(2015, 2051) y(year)
  LEFT JOIN register r ON r.zone = z.zone
  GROUP BY z.zone, y.year
),
exogenous AS (
  SELECT CAST(y.year AS INT) AS year, 'nuc_hist' AS technology,
         coalesce((SELECT sum(gw) FROM surviving s WHERE s.year = y.year), 0) AS gw
  FROM range(2015, 2051) y(year)
  UNION ALL
  SELECT CAST(y.year AS INT), p.technology, p.initial_capacity_mw / 1000.0
  FROM technology_params p CROSS JOIN range(2015, 2051) y(year) WHERE p.technology IN ('river', 'lake', 'step')
),
headroom AS (
  SELECT CAST((e.year - 2015) / 2 + 1 AS INT) AS period, e.year,
         e.gw - coalesce((SELECT n.gw FROM exogenous n WHERE n.technology = 'nuc_hist' AND n.year = e.year + 2
                          AND n.year <= 2049), 0) AS headroom_gw
  FROM exogenous e WHERE e.technology = 'nuc_hist' AND e.year % 2 = 1 AND e.year <= 2049
)"""

INGEST_PLANT_REGISTER = f"""WITH {REGISTER}
SELECT * FROM register"""

SURVIVING_NUCLEAR = f"""WITH {REGISTER}
SELECT * FROM surviving"""

EXOGENOUS_CAPACITIES = f"""WITH {REGISTER}
SELECT * FROM exogenous"""

NUCLEAR_CLIFF = f"""WITH {REGISTER}
SELECT year, gw AS capacity_gw FROM exogenous WHERE technology = 'nuc_hist'"""

RETROFIT_HEADROOM = f"""WITH {REGISTER}
SELECT * FROM headroom"""

DEMAND_TAIL = """
totals AS (
  SELECT zone, CAST(year(ts) AS INT) AS year, sum(consumption_mw) / 1e6 AS c, -sum(exchange_mw) / 1e6 AS e
  FROM cur GROUP BY ALL
),
outlook AS (
  SELECT zone, scenario, year, avg(d) AS d FROM (
    SELECT * FROM (SELECT zone, year, dec_twh AS DEC, div_twh AS DIV, eff_twh AS EFF, sob_twh AS SOB
                  FROM demand_outlook) UNPIVOT INCLUDE NULLS (d FOR scenario IN (DEC, DIV, EFF, SOB))
  ) GROUP BY ALL
),
base AS (
  SELECT o.zone, o.scenario, o.d AS d0 FROM outlook o
  WHERE o.year = (SELECT min(year) FROM outlook x WHERE x.zone = o.zone)
),
growth AS (
  SELECT o.zone, o.scenario, o.year,
         CASE WHEN o.scenario = 'DEC' THEN ((o.d - t.e) / NULLIF(b.d0 - t.e, 0) + 1) / 2
              ELSE (o.d - t.e) / NULLIF(b.d0 - t.e, 0) END AS growth
  FROM outlook o JOIN base b USING (zone, scenario)
  LEFT JOIN totals t ON t.zone = o.zone AND t.year = 2015
)"""

DEMAND = f"""{CURRENT_READINGS},{DEMAND_TAIL}"""

DEMAND_GROWTH = f"""WITH {DEMAND}
SELECT zone, scenario, year, growth FROM growth"""

DEMAND_TRAJECTORY = f"""WITH {DEMAND}
SELECT g.zone, g.scenario, g.year, g.growth * t.c + t.e AS twh
FROM growth g LEFT JOIN totals t ON t.zone = g.zone AND t.year = 2015"""

SLOT_DEMAND = f"""WITH {DEMAND},
feed AS (SELECT zone, feed_id, week, hour, avg(consumption_mw) AS c, avg(exchange_mw) AS e FROM slots GROUP BY ALL),
rload AS (SELECT zone, week, hour, sum(c) / 1000 AS c, -sum(e) / 1000 AS e FROM feed GROUP BY ALL)
SELECT s.scenario, CAST(y.year AS INT) AS year, l.week, l.hour, l.c * g.growth + l.e AS demand_gw
FROM rload l CROSS JOIN (VALUES ('DEC'), ('DIV'), ('EFF'), ('SOB')) s(scenario)
CROSS JOIN range(2015, 2050, 2) y(year)
LEFT JOIN growth g ON g.zone = l.zone AND g.scenario = s.scenario AND g.year = y.year
WHERE l.zone = 'ZN-CENTRE'"""

RESERVE_REQUIREMENT = """
SELECT pairs.plan_id, CAST(pairs.year AS INT) AS year,
       coalesce((SELECT sum(p.reserve_rate * coalesce(c.capacity_gw, 0))
                 FROM plan_capacity c JOIN technology_params p USING (technology)
                 WHERE c.plan_id = pairs.plan_id AND c.year = pairs.year AND c.technology IN ('onshore', 'PV')),
                0) AS requirement_gw
FROM (SELECT DISTINCT plan_id, year FROM plan_capacity) pairs"""

FORECASTS = f"""{CURRENT_READINGS},
fc_valid AS (
  SELECT feed_id, lower(trim(technology)) AS technology,
         CAST(make_date(CAST(split_part(forecast_date, '/', 3) AS INT), CAST(split_part(forecast_date, '/', 2) AS INT),
                        CAST(split_part(forecast_date, '/', 1) AS INT)) AS TIMESTAMP)
           + to_hours(CAST(substr(forecast_time, 1, 2) AS INT)) AS ts,
         day_ahead_mw, issued_at, forecast_date, forecast_time, f.technology AS raw_tech
  FROM vre_forecasts f
  WHERE regexp_full_match(forecast_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    AND try_strptime(forecast_date, '%d/%m/%Y') IS NOT NULL
    AND regexp_full_match(forecast_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND lower(trim(technology)) IN ('wind', 'solar')
),
fc_latest AS (
  SELECT DISTINCT * FROM fc_valid QUALIFY issued_at = max(issued_at) OVER (PARTITION BY feed_id, technology, ts)
),
fc AS (
  SELECT feed_id, technology, ts, avg(day_ahead_mw) AS day_ahead_mw, max(issued_at) AS issued_at
  FROM fc_latest GROUP BY ALL
),
outturn AS (
  SELECT feed_id, 'wind' AS technology, ts, wind_mw AS o FROM cur
  UNION ALL SELECT feed_id, 'solar', ts, solar_mw FROM cur
),
aligned AS (
  SELECT coalesce(f.feed_id, o.feed_id) AS feed_id, coalesce(f.technology, o.technology) AS technology,
         coalesce(f.ts, o.ts) AS ts, f.day_ahead_mw AS forecast_mw, o.o AS outturn_mw
  FROM fc f FULL JOIN outturn o ON f.feed_id = o.feed_id AND f.technology = o.technology AND f.ts = o.ts
),
e1 AS (
  SELECT *, forecast_mw / NULLIF(sqrt(sum(forecast_mw * forecast_mw) OVER g), 0)
            - outturn_mw / NULLIF(sqrt(sum(outturn_mw * outturn_mw) OVER g), 0) AS error
  FROM aligned WINDOW g AS (PARTITION BY feed_id, technology)
),
errors AS (
  SELECT feed_id, technology, ts, error,
         error / NULLIF(sqrt(sum(error * error) OVER (PARTITION BY feed_id, technology)), 0) AS error_n
  FROM e1
)"""

INGEST_FORECASTS = f"""WITH {FORECASTS}
SELECT feed_id, technology, ts, day_ahead_mw, issued_at FROM fc"""

ALIGN_FORECASTS = f"""WITH {FORECASTS}
SELECT * FROM aligned"""

FORECAST_ERRORS = f"""WITH {FORECASTS}
SELECT * FROM errors"""

RESERVE_RATES = f"""WITH {FORECASTS}
SELECT feed_id, technology, quantile_cont(error_n, 0.99) AS rate, count(error_n) AS n FROM errors GROUP BY ALL"""

HOURLY_RAMPS = """
WITH g AS (
  SELECT plan_id, technology, year, week, hour, sum(coalesce(generation_gw, 0)) AS gen
  FROM plan_dispatch GROUP BY ALL
),
grp AS (SELECT DISTINCT plan_id, technology, year, week FROM g),
dense AS (
  SELECT grp.*, CAST(h.hour AS INT) AS hour, coalesce(g.gen, 0) AS gen
  FROM grp CROSS JOIN range(1, 169) h(hour)
  LEFT JOIN g ON g.plan_id = grp.plan_id AND g.technology = grp.technology AND g.year = grp.year
             AND g.week = grp.week AND g.hour = h.hour
)
SELECT plan_id, technology, year, week, hour,
       gen - lag(gen) OVER (PARTITION BY plan_id, technology, year, week ORDER BY hour) AS ramp_gw
FROM dense QUALIFY hour >= 2"""

STORAGE_LEVEL = """
WITH f AS (
  SELECT plan_id, year, week, hour, sum(coalesce(generation_gw, 0)) AS gen, 0.0 AS pump
  FROM plan_dispatch WHERE technology = 'step' GROUP BY ALL
  UNION ALL
  SELECT plan_id, year, week, hour, 0.0, sum(coalesce(pumping_gw, 0)) FROM plan_pumping GROUP BY ALL
),
hsum AS (SELECT plan_id, year, week, hour, sum(gen) AS gen, sum(pump) AS pump FROM f GROUP BY ALL),
grp AS (SELECT DISTINCT plan_id, year, week FROM hsum),
cap AS (
  SELECT plan_id, year, sum(coalesce(capacity_gw, 0)) AS cap FROM plan_capacity WHERE technology = 'step' GROUP BY ALL
),
dense AS (
  SELECT grp.*, CAST(h.hour AS INT) AS hour, coalesce(s.gen, 0) AS gen, coalesce(s.pump, 0) AS pump,
         coalesce(c.cap, 0) AS cap
  FROM grp CROSS JOIN range(1, 169) h(hour)
  LEFT JOIN hsum s ON s.plan_id = grp.plan_id AND s.year = grp.year AND s.week = grp.week AND s.hour = h.hour
  LEFT JOIN cap c ON c.plan_id = grp.plan_id AND c.year = grp.year
)
SELECT plan_id, year, week, hour,
       15 * cap + coalesce(sum(0.8 * pump - gen) OVER w, 0) AS level_start_gwh,
       15 * cap + coalesce(sum(0.8 * pump - gen) OVER w, 0) + 0.8 * pump - gen AS level_end_gwh
FROM dense
WINDOW w AS (PARTITION BY plan_id, year, week ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""



# Plans on the full grid of the zone of reference (ZN-CENTRE): every plan of
# plan_capacity, every model year and, where hourly, every slot; missing plan
# rows and null values count 0 and repeated rows add.
PLANS = f"""{CALIBRATED},
{DEMAND_TAIL},
{REGISTER},
z_avail AS (SELECT week, technology, availability FROM avail WHERE zone = 'ZN-CENTRE'),
z_vre AS (SELECT week, hour, onshore, pv FROM vre WHERE zone = 'ZN-CENTRE'),
z_river AS (
  SELECT week, hour, sum(m) / 1000 AS river_gw
  FROM (SELECT feed_id, week, hour, avg(river_mw) AS m FROM slots WHERE zone = 'ZN-CENTRE' GROUP BY ALL)
  GROUP BY week, hour
),
z_lake AS (
  SELECT week, sum(lake_mw) / 1000 AS lake_gwh FROM slots WHERE zone = 'ZN-CENTRE' GROUP BY week
),
z_rload AS (
  SELECT week, hour, sum(c) / 1000 AS c, -sum(e) / 1000 AS e
  FROM (SELECT feed_id, week, hour, avg(consumption_mw) AS c, avg(exchange_mw) AS e
        FROM slots WHERE zone = 'ZN-CENTRE' GROUP BY ALL)
  GROUP BY week, hour
),
z_demand AS (
  SELECT s.scenario, CAST(y.year AS INT) AS year, l.week, l.hour, l.c * g.growth + l.e AS demand_gw
  FROM z_rload l CROSS JOIN (VALUES ('DEC'), ('DIV'), ('EFF'), ('SOB')) s(scenario)
  CROSS JOIN range(2015, 2050, 2) y(year)
  LEFT JOIN growth g ON g.zone = 'ZN-CENTRE' AND g.scenario = s.scenario AND g.year = y.year
),
grid_slots AS (SELECT CAST(w.week AS INT) AS week, CAST(h.hour AS INT) AS hour FROM range(1, 7) w(week), range(1, 169) h(hour)),
model_years AS (SELECT CAST(y AS INT) AS year, CAST((y - 2015) / 2 + 1 AS INT) AS period FROM range(2015, 2050, 2) r(y)),
techs AS (
  SELECT * FROM (VALUES ('onshore'), ('PV'), ('coal'), ('CCGT'), ('TAC'), ('river'), ('lake'), ('step'),
                        ('nuc_hist'), ('nuc_retrofit'), ('nuc_new')) t(technology)
),
plans AS (SELECT plan_id, min(scenario_id) AS scenario_id FROM plan_capacity GROUP BY plan_id),
pq AS (
  SELECT plan_id, technology, year, sum(coalesce(capacity_gw, 0)) AS cap, sum(coalesce(investment_gw, 0)) AS inv,
         sum(coalesce(retirement_gw, 0)) AS ret, count(*) AS n
  FROM plan_capacity GROUP BY ALL
),
q AS (
  SELECT p.plan_id, p.scenario_id, t.technology, y.year, y.period, coalesce(pq.cap, 0) AS cap,
         coalesce(pq.inv, 0) AS inv, coalesce(pq.ret, 0) AS ret, coalesce(pq.n, 0) AS n
  FROM plans p CROSS JOIN techs t CROSS JOIN model_years y
  LEFT JOIN pq ON pq.plan_id = p.plan_id AND pq.technology = t.technology AND pq.year = y.year
),
hd AS (
  SELECT plan_id, technology, year, week, hour, sum(coalesce(generation_gw, 0)) AS gen,
         sum(coalesce(reserve_gw, 0)) AS res, count(*) AS n
  FROM plan_dispatch GROUP BY ALL
),
hp AS (
  SELECT plan_id, year, week, hour, sum(coalesce(pumping_gw, 0)) AS pump, count(*) AS n
  FROM plan_pumping GROUP BY ALL
),
h AS (
  SELECT q.plan_id, q.scenario_id, q.technology, q.year, s.week, s.hour, q.cap,
         coalesce(hd.gen, 0) AS gen, coalesce(hd.res, 0) AS res, coalesce(hp.pump, 0) AS pump,
         coalesce(hd.n, 0) + coalesce(hp.n, 0) AS n
  FROM q CROSS JOIN grid_slots s
  LEFT JOIN hd ON hd.plan_id = q.plan_id AND hd.technology = q.technology AND hd.year = q.year
              AND hd.week = s.week AND hd.hour = s.hour
  LEFT JOIN hp ON q.technology = 'step' AND hp.plan_id = q.plan_id AND hp.year = q.year
              AND hp.week = s.week AND hp.hour = s.hour
),
expected AS (
  SELECT q.plan_id, q.technology, q.period, q.year, q.inv, q.cap, q.ret,
         p.initial_capacity_mw / 1000 AS init,
         CASE WHEN q.period > floor(p.lifetime_years / 2)
              THEN (SELECT q2.inv FROM q q2 WHERE q2.plan_id = q.plan_id AND q2.technology = q.technology
                      AND q2.period = q.period - floor(p.lifetime_years / 2)) ELSE 0 END
         + CASE WHEN q.period <= 20 THEN p.initial_capacity_mw / 1000 / 20 ELSE 0 END AS exp_ret
  FROM q JOIN technology_params p USING (technology)
  WHERE q.technology IN ('onshore', 'PV', 'coal', 'CCGT', 'TAC', 'nuc_retrofit', 'nuc_new')
),
expected2 AS (
  SELECT *, init + coalesce(sum(inv - exp_ret) OVER (PARTITION BY plan_id, technology ORDER BY period
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS exp_cap
  FROM expected
),
requirement AS (
  SELECT pairs.plan_id, pairs.year,
         coalesce((SELECT sum(p.reserve_rate * coalesce(c.capacity_gw, 0))
                   FROM plan_capacity c JOIN technology_params p USING (technology)
                   WHERE c.plan_id = pairs.plan_id AND c.year = pairs.year AND c.technology IN ('onshore', 'PV')), 0)
           AS requirement_gw
  FROM (SELECT DISTINCT plan_id, year FROM plan_capacity) pairs
),
scen AS (
  SELECT d || '_' || r || '_' || c || '_' || t || '_' || n AS scenario_id, d, r, c, t, n
  FROM (VALUES ('DEC'), ('DIV'), ('EFF'), ('SOB')) a(d), (VALUES ('low'), ('high')) b(r),
       (VALUES ('low'), ('medium'), ('high')) cc(c),
       (VALUES ('40'), ('50'), ('60'), ('70'), ('80'), ('90')) tt(t), (VALUES ('low'), ('medium'), ('high')) nn(n)
),
scost AS (
  SELECT g.scenario_id, CAST(y.y AS INT) AS year, tk.technology,
         CASE WHEN tk.technology IN ('onshore', 'PV', 'nuc_retrofit', 'nuc_new', 'nuc_hist') THEN cal.annuity
              ELSE a.annuity END AS annuity,
         a.fixed_om, v.variable_cost,
         tk.technology IN ('onshore', 'PV', 'nuc_retrofit', 'nuc_new', 'nuc_hist') AND cal.annuity IS NULL
           AS override_missing
  FROM scen g CROSS JOIN range(2015, 2051) y(y) CROSS JOIN techs tk
  LEFT JOIN annuities a ON a.year = y.y AND a.technology = tk.technology
  LEFT JOIN variable v ON v.year = y.y AND v.technology = tk.technology AND v.co2_path = g.c
  LEFT JOIN calibrated cal ON cal.zone = 'ZN-CENTRE' AND cal.technology = tk.technology AND cal.year = y.y
       AND cal.scenario IS NOT DISTINCT FROM (CASE WHEN tk.technology IN ('onshore', 'PV') THEN g.r
                                                   WHEN tk.technology = 'nuc_retrofit' THEN g.t
                                                   WHEN tk.technology = 'nuc_new' THEN g.n END)
)"""

AUDIT_COLUMNS = "plan_id, rule, technology, year, week, hour, lhs, rhs, slack, slack < -1e-6 AS violated"

SCENARIO_COSTS = f"""WITH {PLANS}
SELECT scenario_id, year, technology, annuity, annuity + fixed_om AS fixed_cost, variable_cost, override_missing
FROM scost"""

EXPECTED_CAPACITY = f"""WITH {PLANS}
SELECT plan_id, technology, period, year, exp_ret AS retirement_gw, exp_cap AS capacity_gw FROM expected2"""

AVAILABLE_GENERATION = f"""WITH {PLANS}
SELECT h.plan_id, h.technology, h.year, h.week, h.hour,
       CASE h.technology WHEN 'river' THEN r.river_gw WHEN 'onshore' THEN h.cap * v.onshore
                         WHEN 'PV' THEN h.cap * v.pv ELSE h.cap * a.availability END AS available_gw
FROM h LEFT JOIN z_avail a ON a.week = h.week AND a.technology = h.technology
LEFT JOIN z_vre v ON v.week = h.week AND v.hour = h.hour
LEFT JOIN z_river r ON r.week = h.week AND r.hour = h.hour"""

RESIDUAL = f"""{PLANS},
yc AS (
  SELECT plan_id, any_value(scenario_id) AS scenario_id, year,
         sum(cap) FILTER (WHERE technology = 'onshore') AS on_cap, sum(cap) FILTER (WHERE technology = 'PV') AS pv_cap
  FROM q GROUP BY plan_id, year
),
resid AS (
  SELECT yc.plan_id, yc.year, s.week, s.hour,
         d.demand_gw - r.river_gw - (yc.on_cap * v.onshore + yc.pv_cap * v.pv) AS residual,
         yc.on_cap * v.onshore + yc.pv_cap * v.pv AS vre
  FROM yc CROSS JOIN grid_slots s
  LEFT JOIN z_vre v ON v.week = s.week AND v.hour = s.hour
  LEFT JOIN z_river r ON r.week = s.week AND r.hour = s.hour
  LEFT JOIN z_demand d ON d.scenario = split_part(yc.scenario_id, '_', 1) AND d.year = yc.year
                      AND d.week = s.week AND d.hour = s.hour
)"""

RESIDUAL_LOAD = f"""WITH {RESIDUAL}
SELECT plan_id, year, week, hour,
       CASE WHEN residual IS NULL THEN NULL WHEN residual > 0 THEN residual ELSE 0 END AS residual_gw,
       CASE WHEN residual IS NULL OR vre IS NULL THEN NULL
            ELSE least(CASE WHEN -residual > 0 THEN -residual ELSE 0 END, vre) END AS curtailment_gw
FROM resid"""

SYSTEM_COST = f"""WITH {PLANS},
cp AS (SELECT plan_id, technology, year, sum(capacity_gw) AS qty, count(capacity_gw) AS n FROM plan_capacity GROUP BY ALL),
gp AS (SELECT plan_id, technology, year, sum(generation_gw) AS qty, count(generation_gw) AS n FROM plan_dispatch GROUP BY ALL),
parts AS (
  SELECT cp.plan_id, cp.qty * (s.annuity + s.fixed_om) AS v, cp.n > 0 AND (s.annuity + s.fixed_om) IS NULL AS miss
  FROM cp JOIN plans p USING (plan_id)
  LEFT JOIN scost s ON s.scenario_id = p.scenario_id AND s.year = cp.year AND s.technology = cp.technology
  UNION ALL
  SELECT gp.plan_id, gp.qty * s.variable_cost * 365.0 / 42 / 1000, gp.n > 0 AND s.variable_cost IS NULL
  FROM gp JOIN plans p USING (plan_id)
  LEFT JOIN scost s ON s.scenario_id = p.scenario_id AND s.year = gp.year AND s.technology = gp.technology
)
SELECT p.plan_id, p.scenario_id,
       CASE WHEN coalesce(bool_or(miss), false) THEN NULL ELSE coalesce(sum(v), 0) END AS cost_meur,
       CASE WHEN coalesce(bool_or(miss), false) THEN NULL ELSE coalesce(sum(v), 0) / 1e6 END AS objective,
       coalesce(bool_or(miss), false) AS missing_cost
FROM plans p LEFT JOIN parts USING (plan_id) GROUP BY p.plan_id, p.scenario_id"""

AUDIT_ADEQUACY = f"""WITH {PLANS},
t AS (SELECT plan_id, any_value(scenario_id) AS scenario_id, year, week, hour, sum(gen) AS g, sum(pump) AS p
      FROM h GROUP BY plan_id, year, week, hour),
a AS (
  SELECT t.plan_id, 'adequacy' AS rule, CAST(NULL AS VARCHAR) AS technology, t.year, t.week, t.hour,
         t.g AS lhs, d.demand_gw + t.p AS rhs, t.g - (d.demand_gw + t.p) AS slack
  FROM t LEFT JOIN z_demand d ON d.scenario = split_part(t.scenario_id, '_', 1) AND d.year = t.year
                             AND d.week = t.week AND d.hour = t.hour
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_DISPATCHABLE = f"""WITH {PLANS},
a AS (
  SELECT h.plan_id, 'dispatchable' AS rule, h.technology, h.year, h.week, h.hour, h.gen + h.res AS lhs,
         h.cap * z.availability AS rhs, h.cap * z.availability - (h.gen + h.res) AS slack
  FROM h LEFT JOIN z_avail z ON z.week = h.week AND z.technology = h.technology
  WHERE h.technology IN ('coal', 'CCGT', 'TAC', 'lake', 'step', 'nuc_hist', 'nuc_retrofit', 'nuc_new')
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_RENEWABLES = f"""WITH {PLANS},
a AS (
  SELECT h.plan_id, 'renewables' AS rule, h.technology, h.year, h.week, h.hour, h.gen AS lhs,
         h.cap * CASE WHEN h.technology = 'onshore' THEN v.onshore ELSE v.pv END AS rhs
  FROM h LEFT JOIN z_vre v ON v.week = h.week AND v.hour = h.hour
  WHERE h.technology IN ('onshore', 'PV')
)
SELECT plan_id, rule, technology, year, week, hour, lhs, rhs, rhs - lhs AS slack, rhs - lhs < -1e-6 AS violated FROM a"""

AUDIT_RAMPS = f"""WITH {PLANS},
l AS (
  SELECT h.*, lag(h.gen) OVER (PARTITION BY h.plan_id, h.technology, h.year, h.week ORDER BY h.hour) AS prev,
         h.cap * coalesce(p.ramp_rate, 0) AS lim
  FROM h JOIN technology_params p USING (technology)
  WHERE h.technology IN ('coal', 'CCGT', 'TAC', 'lake', 'step', 'nuc_hist', 'nuc_retrofit', 'nuc_new')
),
a AS (
  SELECT plan_id, 'ramp_up' AS rule, technology, year, week, hour, gen - prev AS lhs, lim AS rhs,
         lim - (gen - prev) AS slack FROM l WHERE hour >= 2
  UNION ALL
  SELECT plan_id, 'ramp_down', technology, year, week, hour, prev - gen, lim, lim - (prev - gen) FROM l WHERE hour >= 2
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_CAPACITY = f"""WITH {PLANS},
a AS (
  SELECT plan_id, 'capacity' AS rule, technology, year, CAST(NULL AS INT) AS week, CAST(NULL AS INT) AS hour,
         cap AS lhs, exp_cap AS rhs, -abs(cap - exp_cap) AS slack FROM expected2
  UNION ALL
  SELECT plan_id, 'retirement', technology, year, NULL, NULL, ret, exp_ret, -abs(ret - exp_ret) FROM expected2
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_RETROFIT = f"""WITH {PLANS},
a AS (
  SELECT q.plan_id, 'retrofit' AS rule, q.technology, q.year, CAST(NULL AS INT) AS week, CAST(NULL AS INT) AS hour,
         q.inv AS lhs, r.headroom_gw AS rhs, r.headroom_gw - q.inv AS slack
  FROM q LEFT JOIN headroom r ON r.year = q.year WHERE q.technology = 'nuc_retrofit'
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_DEPLOYMENT = f"""WITH {PLANS},
a AS (
  SELECT q.plan_id, 'deployment' AS rule, q.technology, q.year, CAST(NULL AS INT) AS week, CAST(NULL AS INT) AS hour,
         q.inv AS lhs, (SELECT min(deploy_speed_gw) FROM technology_params) AS rhs,
         (SELECT min(deploy_speed_gw) FROM technology_params) - q.inv AS slack
  FROM q WHERE q.technology = 'onshore'
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_LAKE_BUDGET = f"""WITH {PLANS},
w AS (SELECT plan_id, technology, year, week, sum(gen) AS g FROM h WHERE technology = 'lake' GROUP BY ALL),
a AS (
  SELECT w.plan_id, 'lake_budget' AS rule, w.technology, w.year, w.week, CAST(NULL AS INT) AS hour,
         w.g AS lhs, z.lake_gwh AS rhs, z.lake_gwh - w.g AS slack
  FROM w LEFT JOIN z_lake z ON z.week = w.week
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_PUMPING = f"""WITH {PLANS},
a AS (
  SELECT plan_id, 'pumping' AS rule, technology, year, week, hour, pump AS lhs, cap AS rhs, cap - pump AS slack
  FROM h WHERE technology = 'step'
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_WATER_BALANCE = f"""WITH {PLANS},
a AS (
  SELECT plan_id, 'water_balance' AS rule, technology, year, week, CAST(NULL AS INT) AS hour,
         sum(gen) AS lhs, 0.8 * sum(pump) AS rhs, 0.8 * sum(pump) - sum(gen) AS slack
  FROM h WHERE technology = 'step' GROUP BY plan_id, technology, year, week
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_RESERVOIR = f"""WITH {PLANS},
l AS (
  SELECT *, 15 * cap + coalesce(sum(0.8 * pump - gen) OVER (PARTITION BY plan_id, year, week ORDER BY hour
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS level
  FROM h WHERE technology = 'step'
),
a AS (
  SELECT plan_id, 'reservoir_floor' AS rule, technology, year, week, hour, level AS lhs, 0.0 AS rhs, level AS slack FROM l
  UNION ALL
  SELECT plan_id, 'reservoir_ceiling', technology, year, week, hour, level, 20 * cap, 20 * cap - level FROM l
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_RESERVES = f"""WITH {PLANS},
t AS (
  SELECT plan_id, year, week, hour,
         sum(res) FILTER (WHERE technology IN ('coal', 'CCGT', 'TAC', 'lake', 'step', 'nuc_hist', 'nuc_retrofit',
                                               'nuc_new')) AS r
  FROM h GROUP BY plan_id, year, week, hour
),
a AS (
  SELECT t.plan_id, 'reserves' AS rule, CAST(NULL AS VARCHAR) AS technology, t.year, t.week, t.hour,
         t.r AS lhs, q.requirement_gw AS rhs, -abs(t.r - q.requirement_gw) AS slack
  FROM t LEFT JOIN requirement q ON q.plan_id = t.plan_id AND q.year = t.year
)
SELECT {AUDIT_COLUMNS} FROM a"""

AUDIT_BOUNDS = f"""WITH {PLANS},
a AS (
  SELECT plan_id, 'nonnegative' AS rule, technology, year, CAST(NULL AS INT) AS week, CAST(NULL AS INT) AS hour,
         least(cap, inv, ret) AS lhs, 0.0 AS rhs, least(cap, inv, ret) AS slack FROM q WHERE n > 0
  UNION ALL
  SELECT plan_id, 'nonnegative', technology, year, week, hour, least(gen, res, pump), 0.0, least(gen, res, pump)
  FROM h WHERE n > 0
  UNION ALL
  SELECT plan_id, 'ceiling', technology, year, NULL, NULL, cap, 200.0, 200.0 - cap
  FROM q WHERE technology IN ('onshore', 'PV', 'coal', 'CCGT', 'TAC', 'nuc_retrofit', 'nuc_new')
  UNION ALL
  SELECT q.plan_id, 'exogenous', q.technology, q.year, NULL, NULL, q.cap, e.gw, -abs(q.cap - e.gw)
  FROM q LEFT JOIN exogenous e ON e.year = q.year AND e.technology = q.technology
  WHERE q.technology IN ('nuc_hist', 'river', 'lake', 'step')
  UNION ALL
  SELECT h.plan_id, 'river_output', h.technology, h.year, h.week, h.hour, h.gen, r.river_gw, -abs(h.gen - r.river_gw)
  FROM h LEFT JOIN z_river r ON r.week = h.week AND r.hour = h.hour WHERE h.technology = 'river'
  UNION ALL
  SELECT q.plan_id, 'initial', q.technology, q.year, NULL, NULL, q.cap, p.initial_capacity_mw / 1000,
         -abs(q.cap - p.initial_capacity_mw / 1000)
  FROM q LEFT JOIN technology_params p USING (technology) WHERE q.year = 2015
  UNION ALL
  SELECT plan_id, 'nuc_new_2021', technology, year, NULL, NULL, inv, 1.6, inv - 1.6
  FROM q WHERE technology = 'nuc_new' AND year = 2021
)
SELECT {AUDIT_COLUMNS} FROM a"""


def _plan_audit_summary() -> str:
    """The thirteen audits unioned, then counted per plan and rule."""
    audits = [AUDIT_ADEQUACY, AUDIT_DISPATCHABLE, AUDIT_RENEWABLES, AUDIT_RAMPS, AUDIT_CAPACITY, AUDIT_RETROFIT,
              AUDIT_DEPLOYMENT, AUDIT_LAKE_BUDGET, AUDIT_PUMPING, AUDIT_WATER_BALANCE, AUDIT_RESERVOIR,
              AUDIT_RESERVES, AUDIT_BOUNDS]
    union = "\nUNION ALL\n".join(f"SELECT plan_id, rule, slack, violated FROM ({a})" for a in audits)
    return f"""WITH all_audits AS (
{union}
),
per_rule AS (
  SELECT plan_id, rule, count(*) AS checked, count(*) FILTER (WHERE violated) AS violated,
         count(*) FILTER (WHERE violated IS NULL) AS unknown, min(slack) AS worst_slack
  FROM all_audits GROUP BY plan_id, rule
)
SELECT *, max(violated) OVER (PARTITION BY plan_id) = 0 AS passes FROM per_rule"""


PLAN_AUDIT_SUMMARY = _plan_audit_summary()

# Per scenario of the grid: the cheapest plan that passes every audit and has a cost.
CHEAPEST_PASSING_PLAN = f"""WITH summ AS (SELECT * FROM ({PLAN_AUDIT_SUMMARY})),
cost AS (SELECT * FROM ({SYSTEM_COST})),
grid AS (
  SELECT d || '_' || r || '_' || c || '_' || t || '_' || n AS scenario_id
  FROM (VALUES ('DEC'), ('DIV'), ('EFF'), ('SOB')) a(d), (VALUES ('low'), ('high')) b(r),
       (VALUES ('low'), ('medium'), ('high')) cc(c),
       (VALUES ('40'), ('50'), ('60'), ('70'), ('80'), ('90')) tt(t), (VALUES ('low'), ('medium'), ('high')) nn(n)
),
pairs AS (SELECT DISTINCT scenario_id, plan_id FROM plan_capacity),
ok AS (SELECT plan_id FROM summ GROUP BY plan_id HAVING bool_and(passes)),
ranked AS (
  SELECT p.scenario_id, p.plan_id, c.cost_meur,
         row_number() OVER (PARTITION BY p.scenario_id ORDER BY c.cost_meur, p.plan_id) AS rk
  FROM pairs p JOIN ok USING (plan_id) JOIN cost c USING (plan_id) WHERE c.cost_meur IS NOT NULL
)
SELECT g.scenario_id, CAST(r.plan_id AS BIGINT) AS plan_id, r.cost_meur,
       CASE WHEN r.plan_id IS NOT NULL THEN 'chosen'
            WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.scenario_id = g.scenario_id) THEN 'none_passes'
            ELSE 'no_plans' END AS status
FROM grid g LEFT JOIN (SELECT * FROM ranked WHERE rk = 1) r USING (scenario_id)"""


# The 432 scenarios and their labels.
GRID = """
grid AS (
  SELECT concat_ws('_', demand, renewables, co2, retrofit, new_nuclear) AS scenario_id, *
  FROM (SELECT unnest(['DEC', 'DIV', 'EFF', 'SOB']) AS demand), (SELECT unnest(['low', 'high']) AS renewables),
       (SELECT unnest(['low', 'medium', 'high']) AS co2), (SELECT unnest(['40', '50', '60', '70', '80', '90']) AS retrofit),
       (SELECT unnest(['low', 'medium', 'high']) AS new_nuclear)
)"""

SCENARIO_GRID = f"""WITH {GRID}
SELECT g.*, g.scenario_id = 'EFF_low_high_40_high' AS is_default, count(DISTINCT p.plan_id) AS plans
FROM grid g LEFT JOIN plan_capacity p USING (scenario_id) GROUP BY ALL"""

# Each fleet's latest valid run in each scenario, and how much more it costs than the cheapest fleet there.
FLEET_COSTS = f"""{GRID},
valid AS (
  SELECT r.fleet_id, g.scenario_id, r.cost_meur FROM sweep_runs r
  JOIN grid g ON lower(g.scenario_id) = lower(regexp_replace(r.scenario_id, '^\\s+|\\s+$', '', 'g'))
  WHERE status = 'done' AND finished_at IS NOT NULL AND cost_meur IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.fleet_id, g.scenario_id ORDER BY finished_at DESC, run_id DESC) = 1
),
costs AS (SELECT *, min(cost_meur) OVER (PARTITION BY scenario_id) AS least FROM valid),
regrets AS (SELECT *, cost_meur - least AS regret FROM costs)"""

ROBUST_FLEETS = f"""WITH {FLEET_COSTS},
worst AS (
  SELECT fleet_id, scenario_id FROM regrets
  QUALIFY row_number() OVER (PARTITION BY fleet_id ORDER BY regret DESC, scenario_id) = 1
),
fleets AS (
  SELECT f.fleet_id, count(regret) AS scenarios, max(regret) AS max_regret_meur,
         count(*) FILTER (WHERE regret = 0) AS cheapest_in
  FROM (SELECT DISTINCT fleet_id FROM sweep_runs) f LEFT JOIN regrets USING (fleet_id) GROUP BY f.fleet_id
)
SELECT fleet_id, scenarios, max_regret_meur, w.scenario_id AS worst_scenario, cheapest_in,
       CASE WHEN scenarios = 432 THEN row_number() OVER (PARTITION BY scenarios = 432 ORDER BY max_regret_meur, fleet_id) END AS position
FROM fleets LEFT JOIN worst w USING (fleet_id)"""

EXTENSION_VALUE = f"""WITH {FLEET_COSTS},
kinds AS (
  SELECT fleet_id, bool_or(coalesce(technology = 'nuc_retrofit' AND capacity_gw > 0, false)) AS extends
  FROM fleet_pathways GROUP BY fleet_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario_id, extends ORDER BY cost_meur, fleet_id) AS n
  FROM costs JOIN kinds USING (fleet_id)
),
found AS (
  SELECT g.*, e.fleet_id AS extend_fleet, e.cost_meur AS extend_cost_meur, c.fleet_id AS close_fleet,
         c.cost_meur AS close_cost_meur, c.cost_meur - e.cost_meur AS saving_meur
  FROM grid g LEFT JOIN (SELECT * FROM ranked WHERE n = 1 AND extends) e USING (scenario_id)
  LEFT JOIN (SELECT * FROM ranked WHERE n = 1 AND NOT extends) c USING (scenario_id)
)
SELECT scenario_id, extend_fleet, extend_cost_meur, close_fleet, close_cost_meur, saving_meur,
       max(CASE WHEN saving_meur > 0 THEN CAST(retrofit AS INT) END)
         OVER (PARTITION BY demand, renewables, co2, new_nuclear) AS worth_up_to
FROM found"""

SWEEP_PATHWAYS = f"""WITH {GRID},
fleets AS (
  SELECT fleet_id, g.* FROM (SELECT fleet_id, min(scenario_id) AS scenario_id FROM fleet_pathways GROUP BY fleet_id)
  JOIN grid g USING (scenario_id)
),
labels AS (
  SELECT fleet_id, axis, label FROM fleets UNPIVOT (label FOR axis IN (demand, renewables, co2, retrofit, new_nuclear))
),
dense AS (
  SELECT fleet_id, t.technology, y.year, coalesce(p.capacity_gw, 0) AS gw, coalesce(p.generation_twh, 0) AS twh
  FROM fleets CROSS JOIN (SELECT technology FROM technology_params) t
  CROSS JOIN (SELECT CAST(unnest(range(2015, 2050, 2)) AS INT) AS year) y
  LEFT JOIN fleet_pathways p USING (fleet_id, technology, year)
)
SELECT axis, label, technology, year, count(*) AS fleets, min(gw) AS min_gw, median(gw) AS median_gw, max(gw) AS max_gw,
       median(twh) AS median_twh
FROM labels JOIN dense USING (fleet_id) GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "ingest_meter_feed": INGEST_METER_FEED,
        "hourly_slots": HOURLY_SLOTS,
        "representative_load": REPRESENTATIVE_LOAD,
        "representative_profiles": REPRESENTATIVE_PROFILES,
        "annual_totals": ANNUAL_TOTALS,
        "seasonal_lake_inflows": SEASONAL_LAKE_INFLOWS,
        "ingest_monthly_inputs": INGEST_MONTHLY_INPUTS,
        "seasonal_capacity": SEASONAL_CAPACITY,
        "solar_capacity_factor": SOLAR_CAPACITY_FACTOR,
        "wind_capacity_factor": WIND_CAPACITY_FACTOR,
        "combined_vre_profiles": COMBINED_VRE_PROFILES,
        "nuclear_availability": NUCLEAR_AVAILABILITY,
        "availability_table": AVAILABILITY_TABLE,
        "average_load_factors": AVERAGE_LOAD_FACTORS,
        "reconcile_capacity_factor": RECONCILE_CAPACITY_FACTOR,
        "ingest_cost_sheets": INGEST_COST_SHEETS,
        "technology_annuities": TECHNOLOGY_ANNUITIES,
        "variable_costs": VARIABLE_COSTS,
        "cost_cube": COST_CUBE,
        "lcoe_table": LCOE_TABLE,
        "capex_milestones": CAPEX_MILESTONES,
        "calibrated_annuities": CALIBRATED_ANNUITIES,
        "onshore_annuity_series": ONSHORE_ANNUITY_SERIES,
        "lcoe_chart_series": LCOE_CHART_SERIES,
        "ingest_plant_register": INGEST_PLANT_REGISTER,
        "surviving_nuclear": SURVIVING_NUCLEAR,
        "exogenous_capacities": EXOGENOUS_CAPACITIES,
        "nuclear_cliff": NUCLEAR_CLIFF,
        "retrofit_headroom": RETROFIT_HEADROOM,
        "demand_growth": DEMAND_GROWTH,
        "demand_trajectory": DEMAND_TRAJECTORY,
        "slot_demand": SLOT_DEMAND,
        "reserve_requirement": RESERVE_REQUIREMENT,
        "ingest_forecasts": INGEST_FORECASTS,
        "align_forecasts": ALIGN_FORECASTS,
        "forecast_errors": FORECAST_ERRORS,
        "reserve_rates": RESERVE_RATES,
        "hourly_ramps": HOURLY_RAMPS,
        "storage_level": STORAGE_LEVEL,
        "scenario_costs": SCENARIO_COSTS,
        "expected_capacity": EXPECTED_CAPACITY,
        "available_generation": AVAILABLE_GENERATION,
        "residual_load": RESIDUAL_LOAD,
        "system_cost": SYSTEM_COST,
        "audit_adequacy": AUDIT_ADEQUACY,
        "audit_dispatchable": AUDIT_DISPATCHABLE,
        "audit_renewables": AUDIT_RENEWABLES,
        "audit_ramps": AUDIT_RAMPS,
        "audit_capacity": AUDIT_CAPACITY,
        "audit_retrofit": AUDIT_RETROFIT,
        "audit_deployment": AUDIT_DEPLOYMENT,
        "audit_lake_budget": AUDIT_LAKE_BUDGET,
        "audit_pumping": AUDIT_PUMPING,
        "audit_water_balance": AUDIT_WATER_BALANCE,
        "audit_reservoir": AUDIT_RESERVOIR,
        "audit_reserves": AUDIT_RESERVES,
        "audit_bounds": AUDIT_BOUNDS,
        "plan_audit_summary": PLAN_AUDIT_SUMMARY,
        "cheapest_passing_plan": CHEAPEST_PASSING_PLAN,
        "scenario_grid": SCENARIO_GRID,
        "robust_fleets": ROBUST_FLEETS,
        "extension_value": EXTENSION_VALUE,
        "sweep_pathways": SWEEP_PATHWAYS,
    }
