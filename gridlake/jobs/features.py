"""Feature-engineering jobs over the hourly model table; each takes (spark, data_dir)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.config import GRID_COLUMNS, GRID_TEXT_COLUMNS, OPERATOR_FORECASTS, RENEWABLE_SUM_COLUMNS
from gridlake.lake import Lake
from gridlake.operators.silver_sql import (
    MODEL_TABLE_CTES, SILVER_ENERGY_CTES, SILVER_WEATHER_CTES, ZONED_WEATHER_CTE,
)
from gridlake.operators import stats
from gridlake.plans import features as fe

CAPPED_COLUMNS = ["total_load_actual", "price_actual", "generation_solar", "generation_wind_onshore", "temp",
                  "wind_speed", "pressure", "humidity", "rain_1h", "clouds_all"]


def zone_weather_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver weather averaged over the cities of each zone for every hour."""
    return fe.zone_weather_average(Lake(spark, data_dir).zone_hours)


def vector_wind_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour wind averaged as a vector."""
    return fe.vector_wind_mean(Lake(spark, data_dir).zone_hours)


def join_energy_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly model table: silver energy joined with zone weather."""
    return Lake(spark, data_dir).model


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model-table columns are constant or operator forecasts, and so dropped."""
    return fe.drop_constant_columns(Lake(spark, data_dir).model_stored)


def total_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total renewable generation per zone and hour."""
    return fe.total_renewable(Lake(spark, data_dir).silver_energy)


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of every numeric model-table column."""
    model = Lake(spark, data_dir).model_stored
    return stats.distribution_profile(model, fe.model_numeric_columns(model))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations between the numeric model-table columns."""
    model = Lake(spark, data_dir).model
    return stats.correlation_pairs(model, fe.model_numeric_columns(model))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-table variables clamped to their exact 1st and 99th percentiles; nulls stay null."""
    model = Lake(spark, data_dir).model_stored
    q = stats.quantile_table(model, CAPPED_COLUMNS, {"lo": 0.01, "hi": 0.99})
    # One row of 2 x 10 bounds, broadcast to every task.
    bounds = q.agg(*[x for c in CAPPED_COLUMNS for x in (
        F.max(F.when(F.col("column_name") == c, F.col("lo"))).alias(f"_lo_{c}"),
        F.max(F.when(F.col("column_name") == c, F.col("hi"))).alias(f"_hi_{c}"))])
    joined = model.crossJoin(F.broadcast(bounds))

    def clamp(c: str):
        x, lo, hi = F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        return F.when(x < lo, lo).when(x > hi, hi).otherwise(x).alias(c)
    return joined.select("bidding_zone", "time", *[clamp(c) for c in CAPPED_COLUMNS])


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the skewed non-negative model-table columns, one row per row and column."""
    model = Lake(spark, data_dir).model_stored
    cols = fe.model_numeric_columns(model)
    row = model.agg(*[x for c in cols for x in (
        F.min(c).cast("double").alias(f"min_{c}"),
        F.when(F.var_pop(c) > 0, F.skewness(c)).alias(f"sk_{c}"))]).collect()[0]
    chosen = [c for c in cols if row[f"min_{c}"] is not None and row[f"min_{c}"] >= 0
              and row[f"sk_{c}"] is not None and abs(row[f"sk_{c}"]) > 1]
    if not chosen:
        return spark.createDataFrame([], "bidding_zone string, time timestamp, column_name string, value double")
    long = model.select("bidding_zone", "time", *[F.col(c).cast("double").alias(c) for c in chosen]).unpivot(
        ["bidding_zone", "time"], chosen, "column_name", "x")
    return long.select("bidding_zone", "time", "column_name", F.log1p("x").alias("value"))


def _vif_inputs(lake: Lake) -> tuple[DataFrame, list[str]]:
    model = lake.model_stored
    drops = {r["column_name"] for r in fe.drop_constant_columns(model).filter("dropped").collect()}
    cands = [c for c in fe.model_numeric_columns(model)
             if c not in drops and c not in ("total_load_actual", "price_actual")]
    with_total = model.join(fe.total_renewable(lake.silver_energy), ["bidding_zone", "time"], "left")
    cands = cands + ["total_renewable_generation"]
    complete = with_total.dropna(subset=cands)
    return complete, cands


def vif_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination by variance inflation factor (threshold 10).

    The data pass is one aggregation of sums; the elimination works on the
    small correlation matrix it yields.
    """
    complete, cands = _vif_inputs(Lake(spark, data_dir))
    corr = nan_to_zero(stats.correlation_matrix_local(complete, cands))
    result = stats.vif_elimination(corr, cands, threshold=10.0)
    rows = [(c, *result[c]) for c in cands]
    return spark.createDataFrame(rows, "column_name string, kept boolean, drop_order int, vif double")


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour, weekday and month for each model-table row."""
    return fe.cyclical_features(Lake(spark, data_dir).model)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, price and renewables 1 and 24 hours earlier, by clock time."""
    return fe.lag_features(Lake(spark, data_dir).series)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour means of load, price and renewables per zone."""
    return fe.moving_average(Lake(spark, data_dir).series)


def weather_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat, frost, storm and heavy-rain indicators per zone-hour."""
    return fe.weather_event_flags(fe.zone_weather_average(Lake(spark, data_dir).zone_hours))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, price and renewables one to six hours ahead, by clock time."""
    return fe.horizon_targets(Lake(spark, data_dir).series)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """train / validation / test in time order with a six-hour gap before each boundary."""
    return fe.chronological_split(Lake(spark, data_dir).model)


def _split_model(lake: Lake) -> DataFrame:
    model = lake.model_stored
    return model.join(fe.chronological_split(model), ["bidding_zone", "time"])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main features scaled with statistics of the training rows only."""
    return fe.standard_scale(_split_model(Lake(spark, data_dir)))


def dimensionality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance explained by the principal components of the standardized main features."""
    scaled = fe.standard_scale(_split_model(Lake(spark, data_dir)))
    train = scaled.filter(F.col("split") == "train").dropna(subset=fe.SCALED_COLUMNS)
    corr = nan_to_zero(stats.correlation_matrix_local(train, fe.SCALED_COLUMNS))
    return spark.createDataFrame(stats.explained_variance(corr),
                                 "component int, explained_variance double, cumulative double")


def nan_to_zero(corr):
    """Treat correlations with a column constant over the rows as 0, keeping a unit diagonal."""
    out = np.where(np.isnan(corr), 0.0, corr)
    np.fill_diagonal(out, 1.0)
    return out


RENEWABLE_TOTAL_SQL = " + ".join(
    f"coalesce(CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim({c}) AS DOUBLE) END, 0)"
    if c in GRID_TEXT_COLUMNS else f"coalesce({c}, 0)" for c in RENEWABLE_SUM_COLUMNS)

# Reference SQL (DuckDB) for total_renewable over the raw tables.
TOTAL_RENEWABLE_SQL = f"""
WITH {SILVER_ENERGY_CTES}
SELECT bidding_zone, time, {RENEWABLE_TOTAL_SQL} AS total_renewable_generation FROM silver_energy
"""

# Reference SQL (DuckDB) for zone_weather_average over the raw tables.
ZONE_WEATHER_AVERAGE_SQL = f"""
WITH {SILVER_WEATHER_CTES},
{ZONED_WEATHER_CTE}
SELECT bidding_zone, time, avg(temp) AS temp, avg(temp_min) AS temp_min, avg(temp_max) AS temp_max,
       avg(pressure) AS pressure, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(rain_1h) AS rain_1h,
       avg(rain_3h) AS rain_3h, avg(snow_3h) AS snow_3h, avg(clouds_all) AS clouds_all, count(*) AS cities
FROM zoned_weather GROUP BY 1, 2
"""

_SERIES_CTES = f"""{SILVER_ENERGY_CTES},
series AS (SELECT bidding_zone, time, total_load_actual AS load, price_actual AS price,
                  {RENEWABLE_TOTAL_SQL} AS renewables FROM silver_energy)"""


def _shifted_sql(names: list[tuple[str, int]]) -> str:
    joins, cols = [], []
    for i, (alias_prefix, h) in enumerate(names):
        joins.append(f"LEFT JOIN series s{i} ON s{i}.bidding_zone = s.bidding_zone "
                     f"AND s{i}.time = s.time + INTERVAL ({h}) HOUR")
        cols += [f"s{i}.{p} AS {alias_prefix.format(p=p)}" for p in ("load", "price", "renewables")]
    return f"SELECT s.bidding_zone, s.time, {', '.join(cols)} FROM series s {' '.join(joins)}"


# Reference SQL (DuckDB) for lag_features over the raw tables.
LAG_FEATURES_SQL = f"WITH {_SERIES_CTES}\n" + _shifted_sql([("{p}_lag_1", -1), ("{p}_lag_24", -24)])

# Reference SQL (DuckDB) for horizon_targets over the raw tables.
HORIZON_TARGETS_SQL = f"WITH {_SERIES_CTES}\n" + _shifted_sql([("{p}_" + str(h), h) for h in range(1, 7)])

# Reference SQL (DuckDB) for moving_average over the raw tables.
MOVING_AVERAGE_SQL = f"""
WITH {_SERIES_CTES}
SELECT s.bidding_zone, s.time, avg(w.load) AS load_ma_24, avg(w.price) AS price_ma_24,
       avg(w.renewables) AS renewables_ma_24, count(*) AS rows_in_window
FROM series s JOIN series w ON w.bidding_zone = s.bidding_zone
  AND w.time > s.time - INTERVAL 24 HOUR AND w.time <= s.time
GROUP BY 1, 2
"""

_MODEL_CTES = f"{SILVER_WEATHER_CTES},\n{SILVER_ENERGY_CTES},\n{ZONED_WEATHER_CTE},\n{MODEL_TABLE_CTES}"

# Reference SQL (DuckDB) for the model-table jobs over the raw tables.
VECTOR_WIND_MEAN_SQL = f"WITH {_MODEL_CTES}\nSELECT * FROM vector_wind"
JOIN_ENERGY_WEATHER_SQL = f"WITH {_MODEL_CTES}\nSELECT * FROM model_table"
CYCLICAL_FEATURES_SQL = f"""WITH {_MODEL_CTES}
SELECT bidding_zone, time, sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos,
       sin(2 * pi() * (dayofweek(time) + 1) / 7) AS weekday_sin, cos(2 * pi() * (dayofweek(time) + 1) / 7) AS weekday_cos,
       sin(2 * pi() * month(time) / 12) AS month_sin, cos(2 * pi() * month(time) / 12) AS month_cos
FROM model_table"""
WEATHER_EVENT_FLAGS_SQL = f"""WITH {_MODEL_CTES}
SELECT bidding_zone, time, CAST(temp > 35 AS INTEGER) AS heat, CAST(temp < 0 AS INTEGER) AS frost,
       CAST(wind_mean > 60 AS INTEGER) AS storm, CAST(rain_1h > 5 AS INTEGER) AS heavy_rain
FROM zone_hours"""
CHRONOLOGICAL_SPLIT_SQL = f"""WITH {_MODEL_CTES},
times AS (SELECT time, row_number() OVER (ORDER BY time) - 1 AS i, count(*) OVER () AS n
          FROM (SELECT DISTINCT time FROM model_table)),
b AS (SELECT max(CASE WHEN i = floor(0.70 * n) THEN time END) AS t_a,
             max(CASE WHEN i = floor(0.85 * n) THEN time END) AS t_b FROM times)
SELECT bidding_zone, time, CASE WHEN time < t_a THEN 'train' WHEN time < t_b THEN 'validation' ELSE 'test' END AS split
FROM model_table, b
WHERE NOT (time < t_a AND time >= t_a - INTERVAL 6 HOUR) AND NOT (time < t_b AND time >= t_b - INTERVAL 6 HOUR)"""

_MODEL_NUMERIC = (
    [c for c in GRID_COLUMNS if c not in ("time", "bidding_zone") and c not in GRID_TEXT_COLUMNS]
    + ["temp", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "wind_deg", "rain_1h", "rain_3h",
       "snow_3h", "clouds_all"])

DROP_CONSTANT_COLUMNS_SQL = f"WITH {_MODEL_CTES}\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value,
           (min({c}) IS NULL OR min({c}) = max({c})) AS constant, {str(c in OPERATOR_FORECASTS).lower()} AS operator_forecast,
           (min({c}) IS NULL OR min({c}) = max({c}) OR {str(c in OPERATOR_FORECASTS).lower()}) AS dropped
        FROM model_table""" for c in _MODEL_NUMERIC)

DISTRIBUTION_PROFILE_SQL = f"WITH {_MODEL_CTES}\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
           CASE WHEN avg((x - mu) * (x - mu)) > 0
                THEN avg((x - mu) * (x - mu) * (x - mu)) / pow(avg((x - mu) * (x - mu)), 1.5) END AS skewness,
           min(x) AS min, quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS median,
           quantile_disc(x, 0.75) AS p75, max(x) AS max
        FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM model_table)"""
    for c in _MODEL_NUMERIC)

CAP_OUTLIERS_SQL = f"""WITH {_MODEL_CTES},
b AS (SELECT {", ".join(f"quantile_disc({c}, 0.01) AS lo_{c}, quantile_disc({c}, 0.99) AS hi_{c}"
                        for c in CAPPED_COLUMNS)} FROM model_table)
SELECT bidding_zone, time, {", ".join(
    f"CASE WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in CAPPED_COLUMNS)}
FROM model_table, b"""

_SPLIT_CTES = f"""{_MODEL_CTES},
times AS (SELECT time, row_number() OVER (ORDER BY time) - 1 AS i, count(*) OVER () AS n
          FROM (SELECT DISTINCT time FROM model_table)),
b AS (SELECT max(CASE WHEN i = floor(0.70 * n) THEN time END) AS t_a,
             max(CASE WHEN i = floor(0.85 * n) THEN time END) AS t_b FROM times),
kept AS (SELECT model_table.*, CASE WHEN time < t_a THEN 'train' WHEN time < t_b THEN 'validation' ELSE 'test' END
                  AS split
         FROM model_table, b
         WHERE NOT (time < t_a AND time >= t_a - INTERVAL 6 HOUR) AND NOT (time < t_b AND time >= t_b - INTERVAL 6 HOUR))"""

STANDARD_SCALE_SQL = f"""WITH {_SPLIT_CTES},
m AS (SELECT {", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in fe.SCALED_COLUMNS)}
      FROM kept WHERE split = 'train')
SELECT bidding_zone, time, split, {", ".join(
    f"CASE WHEN sd_{c} <> 0 THEN ({c} - mu_{c}) / sd_{c} END AS {c}" for c in fe.SCALED_COLUMNS)}
FROM kept, m"""

_PAIRS = [(a, b) for i, a in enumerate(sorted(_MODEL_NUMERIC)) for b in sorted(_MODEL_NUMERIC)[i + 1:]]

CORRELATION_MATRIX_SQL = f"WITH {_MODEL_CTES},\npairs AS (" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, corr(y, x) AS r,
           var_pop(x) AS vx, var_pop(y) AS vy
        FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM model_table
              WHERE {a} IS NOT NULL AND {b} IS NOT NULL)""" for a, b in _PAIRS) + """)
SELECT column_a, column_b, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, r)) END
    AS correlation FROM pairs"""

LOG_TRANSFORM_SQL = f"WITH {_MODEL_CTES},\nstats AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, min(x) AS lo,
           CASE WHEN avg((x - mu) * (x - mu)) > 0
                THEN avg((x - mu) * (x - mu) * (x - mu)) / pow(avg((x - mu) * (x - mu)), 1.5) END AS skew
        FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM model_table)"""
    for c in _MODEL_NUMERIC) + "),\nchosen AS (SELECT column_name FROM stats WHERE lo >= 0 AND abs(skew) > 1)\n" + \
    " UNION ALL ".join(
        f"SELECT bidding_zone, time, '{c}' AS column_name, ln(1 + CAST({c} AS DOUBLE)) AS value FROM model_table "
        f"WHERE '{c}' IN (SELECT column_name FROM chosen)" for c in _MODEL_NUMERIC)
