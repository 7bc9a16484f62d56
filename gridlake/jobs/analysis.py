"""Jobs answering the business questions; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.config import (
    EXCLUDED_GENERATION, FOSSIL_KEYWORD, GRID_COLUMNS, GRID_TEXT_COLUMNS, RENEWABLE_KEYWORDS,
)
from gridlake.jobs.features import RENEWABLE_TOTAL_SQL
from gridlake.lake import ENERGY_KEY, Lake
from gridlake.operators.cleaning import clean_energy
from gridlake.operators.dedup import keep_one_per_key, merge_by_key
from gridlake.operators.silver_sql import SILVER_ENERGY_CTES, SILVER_WEATHER_CTES, ZONED_WEATHER_CTE, parsed_time_sql, silver_energy_ctes
from gridlake.plans import analysis as an
from gridlake.plans import cities, market, patterns
from gridlake.plans import features as fe
from gridlake.plans.star import energy_label
from gridlake.session import fresh_location
from gridlake.sources.tables import write_table
from gridlake.streaming.weather import readable_readings


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily renewable and fossil generation totals and shares per bidding zone."""
    lake = Lake(spark, data_dir)
    return an.generation_mix(lake.generation_totals("bidding_zone", "day"), lake.silver_energy)


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hours of highest load per zone and month, with their price and renewable share."""
    return an.zone_peak_hours(Lake(spark, data_dir).silver_energy)


def renewables_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share along year, season and month, ranked within each level."""
    return an.renewables_by_period(Lake(spark, data_dir).generation_totals("year", "season", "month"))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change in generation of each source."""
    return an.yearly_trend(Lake(spark, data_dir).generation_totals("year"))


def top_sources_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most used sources at each hour of the day."""
    return an.top_sources_by_hour(Lake(spark, data_dir).generation_totals("hour"), k=3)


def underused_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five least used sources over the whole period."""
    return an.underused_sources(Lake(spark, data_dir).generation_totals("year"), k=5)


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the day-ahead forecasts missed, per zone and measure."""
    return an.forecast_error(Lake(spark, data_dir).silver_energy)


def city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate profile of each city from the silver weather."""
    return an.city_climate(Lake(spark, data_dir).silver_weather)


def zone_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-zone demand, price, renewable share and weather."""
    lake = Lake(spark, data_dir)
    mix = an.generation_mix(lake.generation_totals("bidding_zone", "day"), lake.silver_energy)
    return an.zone_daily_dashboard(lake.silver_energy, mix, lake.zoned_weather)


def weather_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and slope of demand, price and renewables on weather, per zone."""
    lake = Lake(spark, data_dir)
    return an.weather_influence(fe.zone_weather_average(lake.zone_hours), lake.silver_energy)


def _int_value_sql(column: str) -> str:
    """A generation column truncated to int, text read as a plain decimal first."""
    if column in GRID_TEXT_COLUMNS:
        return (f"CASE WHEN regexp_matches(trim({column}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
                f"THEN CAST(trunc(CAST(trim({column}) AS DOUBLE)) AS BIGINT) END")
    return f"CAST(trunc({column}) AS BIGINT)"


def _sum_sql(columns: list[str]) -> str:
    return " + ".join(f"coalesce({_int_value_sql(c)}, 0)" for c in columns)


_GENERATION = [c for c in GRID_COLUMNS if c.startswith("generation_") and c != EXCLUDED_GENERATION]
_RENEWABLE = [c for c in _GENERATION if any(k in c for k in RENEWABLE_KEYWORDS)]
_FOSSIL = [c for c in _GENERATION if FOSSIL_KEYWORD in c]

# Reference SQL (DuckDB) for generation_mix over the raw tables.
GENERATION_MIX_SQL = f"""
WITH {SILVER_ENERGY_CTES},
daily AS (
  SELECT bidding_zone, CAST(time AS DATE) AS day, sum({_sum_sql(_GENERATION)}) AS total_generation,
         sum({_sum_sql(_RENEWABLE)}) AS renewable_generation, sum({_sum_sql(_FOSSIL)}) AS fossil_generation
  FROM silver_energy GROUP BY 1, 2)
SELECT bidding_zone, day, total_generation, renewable_generation, fossil_generation,
       CASE WHEN total_generation <> 0 THEN renewable_generation / total_generation END AS renewable_share,
       CASE WHEN total_generation <> 0 THEN fossil_generation / total_generation END AS fossil_share
FROM daily
"""

# Reference SQL (DuckDB) for forecast_error over the raw tables.
FORECAST_ERROR_SQL = f"""
WITH {SILVER_ENERGY_CTES},
e AS (
  SELECT bidding_zone, 'price' AS measure, price_day_ahead - price_actual AS e FROM silver_energy
  UNION ALL SELECT bidding_zone, 'load', total_load_forecast - total_load_actual FROM silver_energy
  UNION ALL SELECT bidding_zone, 'solar', forecast_solar_day_ahead - generation_solar FROM silver_energy
  UNION ALL SELECT bidding_zone, 'wind', forecast_wind_onshore_day_ahead - generation_wind_onshore FROM silver_energy)
SELECT bidding_zone, measure, count(e) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM e GROUP BY 1, 2
"""


def _label_values_sql() -> str:
    rows = ", ".join(f"('{c}', '{energy_label(c)}', {str(c in _RENEWABLE).lower()})" for c in _GENERATION)
    return f"types(column_name, name, is_renewable) AS (VALUES {rows})"


# CTEs ending in `generation`: one integer value per silver zone-hour and source, with name and flag.
GENERATION_CTES = f"""{SILVER_ENERGY_CTES},
{_label_values_sql()},
long AS ({" UNION ALL ".join(
    f"SELECT time, bidding_zone, '{c}' AS column_name, {_int_value_sql(c)} AS value FROM silver_energy"
    for c in _GENERATION)}),
generation AS (SELECT long.*, types.name, types.is_renewable FROM long JOIN types USING (column_name))"""

# Reference SQL (DuckDB) for top_sources_by_hour over the raw tables.
TOP_SOURCES_BY_HOUR_SQL = f"""
WITH {GENERATION_CTES},
t AS (SELECT CAST(hour(time) AS INTEGER) AS hour, name, sum(coalesce(value, 0)) AS total_generation
      FROM generation GROUP BY 1, 2)
SELECT hour, CAST(rank AS INTEGER) AS rank, name, total_generation FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY total_generation DESC, name) AS rank FROM t)
WHERE rank <= 3
"""

# Reference SQL (DuckDB) for underused_sources over the raw tables.
UNDERUSED_SOURCES_SQL = f"""
WITH {GENERATION_CTES},
t AS (SELECT name, sum(coalesce(value, 0)) AS total_generation FROM generation GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, name, total_generation,
       CASE WHEN grand <> 0 THEN total_generation / grand END AS share FROM (
  SELECT *, row_number() OVER (ORDER BY total_generation, name) AS rank, sum(total_generation) OVER () AS grand FROM t)
WHERE rank <= 5
"""

# Reference SQL (DuckDB) for yearly_trend over the raw tables.
YEARLY_TREND_SQL = f"""
WITH {GENERATION_CTES},
y AS (SELECT name, CAST(year(time) AS INTEGER) AS year, sum(coalesce(value, 0)) AS total_generation
      FROM generation GROUP BY 1, 2)
SELECT a.name, a.year, a.total_generation, b.total_generation AS previous_total,
       a.total_generation - b.total_generation AS change,
       CASE WHEN b.total_generation <> 0 THEN (a.total_generation - b.total_generation) / b.total_generation END
           AS pct_change
FROM y a LEFT JOIN y b ON a.name = b.name AND b.year = a.year - 1
"""

# Reference SQL (DuckDB) for city_climate over the raw tables.
CITY_CLIMATE_SQL = f"""
WITH {SILVER_WEATHER_CTES},
modes AS (SELECT city_name, arg_min(weather_main, (-n, weather_main)) AS main_condition
          FROM (SELECT city_name, weather_main, count(*) AS n FROM silver_weather
                WHERE weather_main IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT city_name, count(*) AS hours, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(humidity) AS avg_humidity, avg(clouds_all) AS avg_clouds, avg(wind_speed) AS avg_wind_kmh,
       sum(rain_1h) AS total_rain_1h, any_value(modes.main_condition) AS main_condition
FROM silver_weather LEFT JOIN modes USING (city_name) GROUP BY city_name
"""

# Reference SQL (DuckDB) for renewables_by_period over the raw tables.
RENEWABLES_BY_PERIOD_SQL = f"""
WITH {GENERATION_CTES},
cal AS (SELECT *, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
          CASE WHEN month(time) * 100 + day(time) >= 1221 OR month(time) * 100 + day(time) <= 320 THEN 'winter'
               WHEN month(time) * 100 + day(time) <= 620 THEN 'spring'
               WHEN month(time) * 100 + day(time) <= 920 THEN 'summer' ELSE 'autumn' END AS season
        FROM generation),
r AS (SELECT year, season, month, CAST(grouping(year, season, month) AS INTEGER) AS level,
             sum(CASE WHEN is_renewable THEN coalesce(value, 0) ELSE 0 END) AS renewable_generation,
             sum(coalesce(value, 0)) AS total_generation
      FROM cal GROUP BY ROLLUP (year, season, month))
SELECT year, season, month, level, renewable_generation, total_generation,
       CASE WHEN total_generation <> 0 THEN renewable_generation / total_generation END AS renewable_share,
       CAST(row_number() OVER (PARTITION BY level ORDER BY
            CASE WHEN total_generation <> 0 THEN renewable_generation / total_generation END DESC NULLS LAST,
            year ASC NULLS LAST, list_position(['winter', 'spring', 'summer', 'autumn'], season) ASC NULLS LAST,
            month ASC NULLS LAST) AS INTEGER) AS share_rank
FROM r
"""

# Reference SQL (DuckDB) for zone_daily_dashboard over the raw tables.
ZONE_DAILY_DASHBOARD_SQL = f"""
WITH {GENERATION_CTES}, {SILVER_WEATHER_CTES}, {ZONED_WEATHER_CTE},
mix AS (SELECT bidding_zone, CAST(time AS DATE) AS day,
               CASE WHEN sum(coalesce(value, 0)) <> 0 THEN
                    sum(CASE WHEN is_renewable THEN coalesce(value, 0) ELSE 0 END) / sum(coalesce(value, 0)) END
                 AS renewable_share
        FROM generation GROUP BY 1, 2),
e AS (SELECT bidding_zone, CAST(time AS DATE) AS day, avg(total_load_actual) AS avg_load,
             max(total_load_actual) AS peak_load, avg(price_actual) AS avg_price FROM silver_energy GROUP BY 1, 2),
w AS (SELECT bidding_zone, CAST(time AS DATE) AS day, avg(temp) AS avg_temp, avg(wind_speed) AS avg_wind_kmh
      FROM zoned_weather GROUP BY 1, 2)
SELECT e.bidding_zone, e.day, avg_load, peak_load, avg_price, renewable_share, avg_temp, avg_wind_kmh
FROM e LEFT JOIN mix USING (bidding_zone, day) LEFT JOIN w USING (bidding_zone, day)
"""

_DRIVERS = ["temp", "wind_speed", "humidity", "clouds_all"]
_OUTCOMES = ["total_load_actual", "price_actual", "generation_solar", "generation_wind_onshore"]

# Reference SQL (DuckDB) for weather_influence over the raw tables.
WEATHER_INFLUENCE_SQL = f"""
WITH {SILVER_ENERGY_CTES}, {SILVER_WEATHER_CTES}, {ZONED_WEATHER_CTE},
zw AS (SELECT bidding_zone, time, avg(temp) AS temp, avg(wind_speed) AS wind_speed, avg(humidity) AS humidity,
              avg(clouds_all) AS clouds_all FROM zoned_weather GROUP BY 1, 2),
j AS (SELECT * FROM zw JOIN (SELECT bidding_zone, time, {", ".join(_OUTCOMES)} FROM silver_energy)
      USING (bidding_zone, time)),
pairs AS ({" UNION ALL ".join(
    f"SELECT bidding_zone, '{d}' AS driver, '{o}' AS outcome, "
    f"CASE WHEN {o} IS NOT NULL THEN CAST({d} AS DOUBLE) END AS x, "
    f"CASE WHEN {d} IS NOT NULL THEN CAST({o} AS DOUBLE) END AS y FROM j"
    for d in _DRIVERS for o in _OUTCOMES)}),
a AS (SELECT bidding_zone, driver, outcome, count(x) FILTER (WHERE y IS NOT NULL) AS n,
             covar_samp(y, x) AS c, var_samp(x) FILTER (WHERE y IS NOT NULL) AS vx,
             var_samp(y) FILTER (WHERE x IS NOT NULL) AS vy FROM pairs GROUP BY 1, 2, 3)
SELECT bidding_zone, driver, outcome, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS correlation,
       CASE WHEN n >= 2 AND vx > 0 THEN c / vx END AS slope
FROM a
"""


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and measure: how many re-delivered keys revise a cleaned row, how many values change and by how much."""
    lake = Lake(spark, data_dir)
    weather_measures = ["temp", "pressure", "humidity", "wind_speed", "rain_1h", "clouds_all", "weather_main"]
    energy_measures = ["total_load_actual", "price_actual", "price_day_ahead", "generation_solar",
                       "generation_wind_onshore"]
    return an.revision_impact(lake.weather_base.silver, lake.weather_batch.silver, ["time", "city_name"],
                              weather_measures, "weather").unionByName(
        an.revision_impact(lake.energy_base.silver, lake.energy_batch.silver, ["time", "bidding_zone"],
                           energy_measures, "energy"))


# Reference SQL (DuckDB) for revision_impact over the raw tables.
REVISION_IMPACT_SQL = f"""
WITH {SILVER_WEATHER_CTES}, {SILVER_ENERGY_CTES},
w AS (SELECT b.*, r.temp AS r_temp, r.pressure AS r_pressure, r.humidity AS r_humidity, r.wind_speed AS r_wind_speed,
             r.rain_1h AS r_rain_1h, r.clouds_all AS r_clouds_all, r.weather_main AS r_weather_main
      FROM weather_base b JOIN weather_batch r USING (time, city_name)),
e AS (SELECT b.*, r.total_load_actual AS r_total_load_actual, r.price_actual AS r_price_actual,
             r.price_day_ahead AS r_price_day_ahead, r.generation_solar AS r_generation_solar,
             r.generation_wind_onshore AS r_generation_wind_onshore
      FROM energy_base b JOIN energy_batch r USING (time, bidding_zone))
{" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{m}' AS measure, count(*) AS revised_keys, "
    f"count(*) FILTER (WHERE {m} IS DISTINCT FROM r_{m}) AS changed, "
    + ("CAST(NULL AS DOUBLE) AS mean_abs_change, CAST(NULL AS DOUBLE) AS max_abs_change" if m == "weather_main"
       else f"avg(abs(r_{m} - {m})) AS mean_abs_change, max(abs(r_{m} - {m})) AS max_abs_change")
    + f" FROM {src}"
    for t, src, ms in (("weather", "w", ["temp", "pressure", "humidity", "wind_speed", "rain_1h", "clouds_all",
                                         "weather_main"]),
                       ("energy", "e", ["total_load_actual", "price_actual", "price_day_ahead", "generation_solar",
                                        "generation_wind_onshore"]))
    for m in ms)}
"""


def zone_price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price duration curve: each zone's hourly prices per year, sorted high to low."""
    return an.price_duration_curve(Lake(spark, data_dir).silver_energy)


# Reference SQL (DuckDB) for zone_price_duration_curve over the raw tables.
ZONE_PRICE_DURATION_CURVE_SQL = f"""
WITH {SILVER_ENERGY_CTES}
SELECT bidding_zone, CAST(year(time) AS INTEGER) AS year, time, price_actual,
       CAST(row_number() OVER w AS INTEGER) AS position,
       row_number() OVER w / count(*) OVER (PARTITION BY bidding_zone, year(time)) AS hour_share
FROM silver_energy WHERE price_actual IS NOT NULL
WINDOW w AS (PARTITION BY bidding_zone, year(time) ORDER BY price_actual DESC, time)
"""


def city_renewable_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which renewable source each city's climate favours, sun or wind."""
    lake = Lake(spark, data_dir)
    return cities.renewable_potential(lake.silver_weather, lake.cities)


def complete_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of each city without gaps of up to six hours, stored as a table."""
    return write_table(cities.complete_series(Lake(spark, data_dir).silver_weather), fresh_location(spark, "complete-weather"))


def unify_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for all spellings of a city; its readings are stored under it, one per city and instant."""
    lake = Lake(spark, data_dir)
    readings = readable_readings(lake.raw.weather().unionByName(lake.raw.weather("weather_revisions")))
    spellings = write_table(cities.city_spellings(readings, lake.cities), fresh_location(spark, "city-spellings"))
    named = readings.withColumnRenamed("city_name", "spelling").join(spellings.select("spelling", "city_name"), "spelling").drop("spelling")
    keep_one_per_key(named, ["time", "city_name"]).write.parquet(fresh_location(spark, "unified-weather"))
    return cities.unified_cities(readings, spellings)


def renewable_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a zone's renewable share stays low, with prices and weather meanwhile."""
    lake = Lake(spark, data_dir)
    return market.renewable_droughts(lake.silver_energy, fe.zone_weather_average(lake.zone_hours))


def daily_load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four typical daily shapes of demand, and which of them each day follows."""
    days = write_table(patterns.day_shapes(Lake(spark, data_dir).silver_energy), fresh_location(spark, "day-shapes"))
    return patterns.group_days(days, patterns=4)


def generation_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected generation of each source for the year ahead, and its share of the whole."""
    lake = Lake(spark, data_dir)
    return market.generation_outlook(lake.silver_energy, lake.generation_totals("bidding_zone", "year", "month"))


def zone_price_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely prices and demand of each pair of zones move together, neighbours included."""
    raw = Lake(spark, data_dir).raw
    base, batch = (clean_energy(raw.grid(f"grid_{part}").unionByName(raw.grid(f"neighbour_{part}"))).silver for part in ("hourly", "revisions"))
    return market.price_coupling(merge_by_key(base, batch, ENERGY_KEY))


# Reference SQL (DuckDB) over the raw tables.
CITY_RENEWABLE_POTENTIAL_SQL = f"""
WITH {SILVER_WEATHER_CTES},
ref AS (SELECT trim(city_name) AS tn, radians(arg_min(attrs.latitude, city_name)) AS lat, arg_min(attrs.longitude, city_name) AS lon
        FROM city_ref WHERE attrs.latitude IS NOT NULL AND attrs.longitude IS NOT NULL GROUP BY 1),
r AS (SELECT w.*, lat, radians(23.45 * sin(radians(360 * (284 + dayofyear(time)) / 365))) AS tilt,
             radians(15 * ((epoch(time) % 86400) / 3600 - 12) + lon) AS angle FROM silver_weather w JOIN ref ON trim(w.city_name) = tn),
p AS (SELECT city_name, avg((wind_speed / 3.6) ** 3) AS wind_potential,
             avg(greatest(0, sin(lat) * sin(tilt) + cos(lat) * cos(tilt) * cos(angle)) * (1 - 0.75 * (clouds_all / 100) ** 3.4))
             FILTER (WHERE clouds_all BETWEEN 0 AND 100) AS solar_potential FROM r GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY wind_potential DESC NULLS LAST, city_name) AS wind_rank,
             row_number() OVER (ORDER BY solar_potential DESC NULLS LAST, city_name) AS solar_rank FROM p)
SELECT *, CASE WHEN solar_rank <= wind_rank THEN 'solar' ELSE 'wind' END AS promote FROM k
"""

UNIFY_CITY_NAMES_SQL = f"""
WITH r AS (SELECT city_name AS spelling, {parsed_time_sql('dt_iso')} AS time
           FROM (SELECT city_name, dt_iso FROM weather_obs UNION ALL SELECT city_name, dt_iso FROM weather_revisions)),
s AS (SELECT spelling, time, trim(nfc_normalize(spelling)) AS clean, lower(trim(nfc_normalize(spelling))) AS city FROM r WHERE time IS NOT NULL),
ref AS (SELECT lower(trim(nfc_normalize(city_name))) AS city, arg_min((trim(nfc_normalize(city_name)), bidding_zone), city_name) AS listed FROM city_ref GROUP BY 1),
c AS (SELECT city, arg_min(clean, (-n, clean)) AS common FROM (SELECT city, clean, count(*) AS n FROM s GROUP BY 1, 2) GROUP BY 1)
SELECT coalesce(any_value(listed)[1], any_value(common)) AS city_name, any_value(listed)[2] AS bidding_zone,
       list_sort(list(DISTINCT spelling)) AS spellings, count(*) AS rows, count(DISTINCT time) AS hours
FROM s JOIN c USING (city) LEFT JOIN ref USING (city) GROUP BY city
"""

COMPLETE_WEATHER_SERIES_SQL = f"""
WITH {SILVER_WEATHER_CTES},
k AS (SELECT city_name, time, m.measure, m.value FROM silver_weather, unnest([
        {{'measure': 'temp', 'value': CAST(temp AS DOUBLE)}}, {{'measure': 'pressure', 'value': CAST(pressure AS DOUBLE)}},
        {{'measure': 'humidity', 'value': CAST(humidity AS DOUBLE)}}, {{'measure': 'wind_speed', 'value': CAST(wind_speed AS DOUBLE)}},
        {{'measure': 'clouds_all', 'value': CAST(clouds_all AS DOUBLE)}}]) t(m) WHERE time = date_trunc('hour', time)),
h AS (SELECT city_name, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM k GROUP BY 1),
m(measure) AS (VALUES ('temp'), ('pressure'), ('humidity'), ('wind_speed'), ('clouds_all')),
v AS (SELECT * FROM k WHERE value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT h.city_name, m.measure, h.time, v.time AS tb, v.value AS vb FROM (h CROSS JOIN m) ASOF LEFT JOIN v
      ON h.city_name = v.city_name AND m.measure = v.measure AND h.time >= v.time),
a AS (SELECT b.*, v.time AS ta, v.value AS va FROM b ASOF LEFT JOIN v ON b.city_name = v.city_name AND b.measure = v.measure AND b.time <= v.time),
f AS (SELECT city_name, time, measure, CASE WHEN tb = time THEN vb WHEN epoch(ta - tb) <= 21600
        THEN vb + (va - vb) * epoch(time - tb) / epoch(ta - tb) END AS value, coalesce(tb <> time AND epoch(ta - tb) <= 21600, false) AS filled FROM a)
SELECT city_name, time, max(value) FILTER (WHERE measure = 'temp') AS temp, max(value) FILTER (WHERE measure = 'pressure') AS pressure,
       max(value) FILTER (WHERE measure = 'humidity') AS humidity, max(value) FILTER (WHERE measure = 'wind_speed') AS wind_speed,
       max(value) FILTER (WHERE measure = 'clouds_all') AS clouds_all, count(*) FILTER (WHERE filled) AS filled
FROM f GROUP BY 1, 2
"""

_ALL_ZONES_CTES = silver_energy_ctes("(FROM grid_hourly UNION ALL BY NAME FROM neighbour_hourly)", "(FROM grid_revisions UNION ALL BY NAME FROM neighbour_revisions)")
ZONE_PRICE_COUPLING_SQL = f"""
WITH {_ALL_ZONES_CTES},
c AS (SELECT s.bidding_zone AS zone, s.time, s.price_actual AS price, s.price_actual - p.price_actual AS change, s.total_load_actual AS load
      FROM silver_energy s LEFT JOIN silver_energy p ON p.bidding_zone = s.bidding_zone AND p.time = s.time - INTERVAL 1 HOUR)
SELECT a.zone AS zone_a, b.zone AS zone_b, count(a.price + b.price) AS price_hours, avg(a.price - b.price) AS mean_spread,
       corr(a.change, b.change) AS change_correlation, corr(a.load, b.load) AS load_correlation
FROM c a JOIN c b ON a.time = b.time AND a.zone < b.zone GROUP BY 1, 2
"""

_ALL_GENERATION_SQL = " + ".join(
    f"coalesce(CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim({c}) AS DOUBLE) END, 0)" if c in GRID_TEXT_COLUMNS
    else f"coalesce({c}, 0)" for c in _GENERATION)
RENEWABLE_DROUGHTS_SQL = f"""
WITH {SILVER_WEATHER_CTES}, {SILVER_ENERGY_CTES}, {ZONED_WEATHER_CTE},
z AS (SELECT bidding_zone, time, avg(wind_speed) AS wind, avg(clouds_all) AS clouds FROM zoned_weather GROUP BY 1, 2),
s AS (SELECT bidding_zone, time, price_actual, round(({RENEWABLE_TOTAL_SQL}) / nullif({_ALL_GENERATION_SQL}, 0), 6) AS share FROM silver_energy),
l AS (SELECT *, quantile_disc(share, 0.25) OVER (PARTITION BY bidding_zone) AS limit_share FROM s),
r AS (SELECT *, time - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY bidding_zone ORDER BY time) AS run FROM l WHERE share <= limit_share)
SELECT bidding_zone, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, CAST(sum(CAST(share AS DECIMAL(20, 6))) AS DOUBLE) / count(*) AS mean_share, avg(price_actual) AS mean_price,
       avg(wind) AS mean_wind_kmh, avg(clouds) AS mean_clouds
FROM r LEFT JOIN z USING (bidding_zone, time) GROUP BY bidding_zone, run
"""
