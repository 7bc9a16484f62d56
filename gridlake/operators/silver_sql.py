"""Reference SQL (DuckDB dialect) for the silver energy table.

Written as common table expressions so the SQL of jobs built on silver energy
can state their results from the raw tables. The survivor of a key is the
first row in the order of all raw columns, nulls first, as in the DataFrame
cleaning.
"""

from __future__ import annotations

from gridlake.config import GRID_COLUMNS, GRID_MEDIAN_FILL, GRID_TEXT_COLUMNS

_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)$"


def parsed_time_sql(col: str) -> str:
    return (f"CASE WHEN {col} ~ '{_TIME_PATTERN}' "
            f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%d %H:%M:%S%z')) END")


def _clean_energy_ctes(table: str, prefix: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in GRID_COLUMNS)
    filled = []
    for c in GRID_COLUMNS:
        if c == "time":
            filled.append("_t AS time")
        elif c in GRID_MEDIAN_FILL:
            filled.append(f"coalesce({c}, quantile_disc({c}, 0.5) OVER (PARTITION BY bidding_zone)) AS {c}")
        elif c in GRID_TEXT_COLUMNS:
            filled.append(f"coalesce({c}, 'Unknown') AS {c}")
        else:
            filled.append(c)
    return f"""{prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _t, bidding_zone ORDER BY {order}) AS _rk
  FROM (SELECT *, {parsed_time_sql('time')} AS _t FROM {table}) WHERE _t IS NOT NULL),
{prefix} AS (
  SELECT {", ".join(filled)} FROM {prefix}_ranked
  WHERE _rk = 1 AND generation_fossil_brown_coal_or_lignite IS NOT NULL)"""


def silver_energy_ctes(base: str, batch: str) -> str:
    """CTEs ending in `silver_energy`: the re-delivery replaces the base rows of the keys it holds."""
    return f"""{_clean_energy_ctes(base, "energy_base")},
{_clean_energy_ctes(batch, "energy_batch")},
silver_energy AS (
  SELECT * FROM energy_batch
  UNION ALL
  SELECT b.* FROM energy_base b
  WHERE NOT EXISTS (SELECT 1 FROM energy_batch r WHERE r.time = b.time AND r.bidding_zone = b.bidding_zone))"""


# The same for the home zones' feeds.
SILVER_ENERGY_CTES = silver_energy_ctes("grid_hourly", "grid_revisions")


def _clean_weather_ctes(table: str, prefix: str) -> str:
    from gridlake.config import WEATHER_COLUMNS
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in WEATHER_COLUMNS)
    return f"""{prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _t, city_name ORDER BY {order}) AS _rk
  FROM (SELECT *, {parsed_time_sql('dt_iso')} AS _t FROM {table}) WHERE _t IS NOT NULL),
{prefix} AS (
  SELECT _t AS time, city_name, temp - 273.15 AS temp, temp_min - 273.15 AS temp_min, temp_max - 273.15 AS temp_max,
         pressure, humidity, wind_speed * 3.6 AS wind_speed, wind_deg, rain_1h, rain_3h, snow_3h, clouds_all,
         weather_main, weather_description
  FROM {prefix}_ranked
  WHERE _rk = 1 AND pressure BETWEEN 800 AND 1100 AND wind_speed * 3.6 BETWEEN 0 AND 248)"""


# CTEs ending in `silver_weather`: both weather deliveries cleaned on their own,
# the re-delivery replacing the base rows of the keys it holds.
SILVER_WEATHER_CTES = (
    _clean_weather_ctes("weather_obs", "weather_base") + ",\n"
    + _clean_weather_ctes("weather_revisions", "weather_batch") + """,
silver_weather AS (
  SELECT * FROM weather_batch
  UNION ALL
  SELECT b.* FROM weather_base b
  WHERE NOT EXISTS (SELECT 1 FROM weather_batch r WHERE r.time = b.time AND r.city_name = b.city_name))""")

# CTE `zoned_weather`: silver weather rows with the zone of their city (trimmed names).
ZONED_WEATHER_CTE = """zoned_weather AS (
  SELECT w.*, ref.bidding_zone FROM silver_weather w
  JOIN (SELECT trim(city_name) AS tn, arg_min(bidding_zone, city_name) AS bidding_zone FROM city_ref GROUP BY 1) ref
    ON trim(w.city_name) = ref.tn)"""

# CTEs ending in `zone_hours` (zone means and vector wind per zone-hour) and
# `model_table` (silver energy joined with the zone's weather); they need
# SILVER_WEATHER_CTES, SILVER_ENERGY_CTES and ZONED_WEATHER_CTE before them.
MODEL_TABLE_CTES = """zone_hours AS (
  SELECT bidding_zone, time, avg(temp) AS temp, avg(temp_min) AS temp_min, avg(temp_max) AS temp_max,
         avg(pressure) AS pressure, avg(humidity) AS humidity, avg(wind_speed) AS wind_mean, avg(rain_1h) AS rain_1h,
         avg(rain_3h) AS rain_3h, avg(snow_3h) AS snow_3h, avg(clouds_all) AS clouds_all, count(*) AS cities,
         avg(CASE WHEN wind_speed IS NOT NULL AND wind_deg IS NOT NULL THEN wind_speed * sin(radians(wind_deg)) END) AS u,
         avg(CASE WHEN wind_speed IS NOT NULL AND wind_deg IS NOT NULL THEN wind_speed * cos(radians(wind_deg)) END) AS v,
         count(*) FILTER (WHERE wind_speed IS NOT NULL AND wind_deg IS NOT NULL) AS readings
  FROM zoned_weather GROUP BY 1, 2),
vector_wind AS (
  SELECT bidding_zone, time, sqrt(u * u + v * v) AS wind_speed_vector,
         CASE WHEN u <> 0 OR v <> 0 THEN ((degrees(atan2(u, v)) % 360) + 360) % 360 END AS wind_deg_vector, readings
  FROM zone_hours WHERE readings > 0),
model_table AS (
  SELECT e.* EXCLUDE (generation_hydro_pumped_storage_aggregated, forecast_wind_offshore_eday_ahead),
         z.temp, z.temp_min, z.temp_max, z.pressure, z.humidity, vw.wind_speed_vector AS wind_speed,
         vw.wind_deg_vector AS wind_deg, z.rain_1h, z.rain_3h, z.snow_3h, z.clouds_all, z.cities
  FROM silver_energy e JOIN zone_hours z USING (bidding_zone, time) JOIN vector_wind vw USING (bidding_zone, time))"""
