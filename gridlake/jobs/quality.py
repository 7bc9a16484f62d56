"""Data-quality jobs over the raw feeds; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.config import GRID_COLUMNS, GRID_TEXT_COLUMNS, WEATHER_COLUMNS
from gridlake.functions.timefmt import parse_hour
from gridlake.operators import quality as q
from gridlake.operators.corrections import spelling_fixes
from gridlake.operators.corrections import unusual_readings as find_unusual
from gridlake.operators.contracts import exact_layout, prefix_layout
from gridlake.session import fresh_location, prepare
from gridlake.sources.raw import RawFeeds, read_table
from gridlake.sources.tables import write_single_csv, write_table

WEATHER_TABLES = ["weather_obs", "weather_revisions"]
GRID_TABLES = ["grid_hourly", "grid_revisions"]


def _feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    return RawFeeds(prepare(spark), data_dir)


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw weather feed, written as one CSV and read back."""
    raw = _feeds(spark, data_dir)
    report = q.weather_quality_report(raw.weather())
    return write_single_csv(report, fresh_location(spark, "weather_quality_report"))


def energy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw grid feed, written as one CSV and read back."""
    raw = _feeds(spark, data_dir)
    report = q.energy_quality_report(raw.grid(), raw.weather())
    return write_single_csv(report, fresh_location(spark, "energy_quality_report"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both quality reports as one line per check, written as a table."""
    weather = weather_quality_report(spark, data_dir)
    energy = energy_quality_report(spark, data_dir)
    card = q.scorecard(weather, "weather").unionByName(q.scorecard(energy, "energy"))
    return write_table(card, fresh_location(spark, "quality_scorecard"))


def feed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw feed's column names against its contract: valid, missing and extra names."""
    prepare(spark)
    rows = []
    for name in WEATHER_TABLES:
        v = exact_layout(read_table(spark, data_dir, name).columns, WEATHER_COLUMNS)
        rows.append((name, v.valid, v.missing, v.extra))
    for name in GRID_TABLES:
        v = prefix_layout(read_table(spark, data_dir, name).columns)
        rows.append((name, v.valid, v.missing, v.extra))
    return spark.createDataFrame(rows, "table_name string, valid boolean, missing array<string>, extra array<string>")


def _per_table(spark: SparkSession, data_dir: str, build) -> DataFrame:
    prepare(spark)
    parts = []
    for name in WEATHER_TABLES + GRID_TABLES:
        df = read_table(spark, data_dir, name)
        time_col, key = ("dt_iso", "city_name") if name in WEATHER_TABLES else ("time", "bidding_zone")
        parts.append(build(df, time_col, key).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, readable rows and the covered span of each raw feed."""
    return _per_table(spark, data_dir, lambda df, t, k: q.table_extent(df, t))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate figures of the key of each raw feed, as stored text."""
    return _per_table(spark, data_dir, lambda df, t, k: q.duplicate_profile(df, [t, k]))


def timestamp_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, malformed and valid time values in each raw feed."""
    return _per_table(spark, data_dir, lambda df, t, k: q.timestamp_validity(df, t))


def numeric_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric text and negative values in each measure column of the grid feed."""
    prepare(spark)
    return q.numeric_validity(read_table(spark, data_dir, "grid_hourly"))


def domain_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """weather_main values outside the allowed condition groups."""
    return q.domain_violations(_feeds(spark, data_dir).weather())


def condition_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allowed condition group that each faulty one was probably meant to be."""
    feeds = _feeds(spark, data_dir)
    return spelling_fixes(feeds.weather().unionByName(feeds.weather("weather_revisions")))


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and grid readings far from what their place shows at the same season and hour."""
    feeds = _feeds(spark, data_dir)
    weather = find_unusual(feeds.weather(), "dt_iso", "city_name", ["temp", "pressure", "humidity", "wind_speed"])
    grid = find_unusual(feeds.grid(), "time", "bidding_zone", ["total_load_actual", "price_actual"])
    return weather.select(F.lit("weather_obs").alias("table_name"), "*").unionByName(grid.select(F.lit("grid_hourly").alias("table_name"), "*"))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stuck sensors: runs of at least 12 identical hourly readings per city and measure."""
    return q.repeated_readings(_feeds(spark, data_dir).weather(), min_run=12)


def cross_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours with calm air in every city but positive onshore wind generation."""
    raw = _feeds(spark, data_dir)
    return q.calm_but_windy(raw.weather(), raw.grid(), raw.cities())


def format_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written shapes of time values in the weather and grid feeds."""
    raw = _feeds(spark, data_dir)
    return q.shape_profile(raw.stored("weather_obs"), "weather_obs", "dt_iso").unionByName(
        q.shape_profile(raw.stored("grid_hourly"), "grid_hourly", "time"))


def orphan_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather city names with no entry in the city lookup."""
    raw = _feeds(spark, data_dir)
    return q.orphan_names(raw.weather(), raw.cities())


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours per city in the weather feed and per zone in the grid feed."""
    raw = _feeds(spark, data_dir)
    return q.hourly_gaps(raw.weather(), "dt_iso", "city_name", "weather_obs").unionByName(
        q.hourly_gaps(raw.grid(), "time", "bidding_zone", "grid_hourly"))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the main raw weather measures (rank error well under 1%).

    Quantile sketches merge map-side, so the whole feed is summarised without
    gathering any column in one place.
    """
    weather = _feeds(spark, data_dir).weather()
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    structs = []
    for m in ("temp", "pressure", "humidity", "wind_speed"):
        x = F.col(m).cast("double")
        qs = F.percentile_approx(x, probs, 1000)
        structs.append(F.struct(F.lit(m).alias("measure"), F.count(x).alias("n"),
                                *[qs[i].alias(f"p{int(p * 100):02d}") for i, p in enumerate(probs)]))
    row = weather.agg(*[s.alias(f"_m{i}") for i, s in enumerate(structs)])
    return row.select(F.explode(F.array(*row.columns)).alias("s")).select("s.*")


def approx_distinct_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct reporting cities per UTC day (HyperLogLog, about 2% error)."""
    weather = _feeds(spark, data_dir).weather()
    t = parse_hour("dt_iso")
    return (weather.withColumn("_t", t).filter(F.col("_t").isNotNull())
            .groupBy(F.to_date("_t").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("city_name", 0.02).alias("cities")))


# Reference SQL (DuckDB dialect) stating what some of these jobs return, over
# the raw tables registered as views under their own names. Times parse only
# in the 'yyyy-MM-dd HH:mm:ss+hh:mm' form.
_PARSED = ("CASE WHEN {c} ~ '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([+-][0-9]{{2}}:[0-9]{{2}}|Z)$' "
           "THEN timezone('UTC', try_strptime({c}, '%Y-%m-%d %H:%M:%S%z')) END")


def _parsed(col: str) -> str:
    return _PARSED.format(c=col)


DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sum(n) AS total_rows, count(*) AS distinct_keys,
           count(*) FILTER (WHERE n > 1) AS duplicated_keys, sum(n) - count(*) AS surplus_rows,
           sum(n) - count(*) FILTER (WHERE n > 1) AS report_duplicates,
           sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats
        FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, k in [("weather_obs", "dt_iso, city_name"), ("weather_revisions", "dt_iso, city_name"),
                 ("grid_hourly", "time, bidding_zone"), ("grid_revisions", "time, bidding_zone")])

TIMESTAMP_VALIDITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
           count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS empty,
           count(*) FILTER (WHERE NOT ({c} IS NULL OR trim({c}) = '') AND {_parsed(c)} IS NULL) AS malformed,
           count(*) FILTER (WHERE {_parsed(c)} IS NOT NULL) AS valid
        FROM {t}"""
    for t, c in [("weather_obs", "dt_iso"), ("weather_revisions", "dt_iso"), ("grid_hourly", "time"),
                 ("grid_revisions", "time")])

DOMAIN_VALIDITY_SQL = """
SELECT weather_main, count(*) AS rows,
       lower(trim(weather_main)) IN ('clear','clouds','rain','drizzle','mist','fog','snow','thunderstorm')
           AS normalized_allowed
FROM weather_obs
WHERE weather_main IS NOT NULL
  AND weather_main NOT IN ('clear','clouds','rain','drizzle','mist','fog','snow','thunderstorm')
GROUP BY weather_main
"""

ORPHAN_CITIES_SQL = """
SELECT city_name, count(*) AS rows FROM weather_obs w
WHERE NOT EXISTS (SELECT 1 FROM city_ref r WHERE trim(r.city_name) = trim(w.city_name))
GROUP BY city_name
"""

FORMAT_CONSISTENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, shape, rows, rows / sum(rows) OVER () AS share
        FROM (SELECT regexp_replace(regexp_replace({c}, '[0-9]', '9', 'g'), '\\pL', 'a', 'g') AS shape,
                     count(*) AS rows
              FROM {t} WHERE {c} IS NOT NULL GROUP BY 1)"""
    for t, c in [("weather_obs", "dt_iso"), ("grid_hourly", "time")])

HOURLY_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, e AS entity, present_hours,
           CAST(epoch(hi - lo) / 3600 + 1 - present_hours AS BIGINT) AS missing_hours, first_missing
        FROM (
          SELECT e, count(*) AS present_hours, any_value(lo) AS lo, any_value(hi) AS hi,
                 CASE WHEN min(h) > any_value(lo) THEN any_value(lo)
                      ELSE min(CASE WHEN nxt IS DISTINCT FROM h + INTERVAL 1 HOUR AND h < hi
                                    THEN h + INTERVAL 1 HOUR END) END AS first_missing
          FROM (
            SELECT e, h, lead(h) OVER (PARTITION BY e ORDER BY h) AS nxt, lo, hi
            FROM (SELECT DISTINCT {k} AS e, date_trunc('hour', {_parsed(c)}) AS h FROM {t}
                  WHERE {_parsed(c)} IS NOT NULL) d,
                 (SELECT min(date_trunc('hour', {_parsed(c)})) AS lo, max(date_trunc('hour', {_parsed(c)})) AS hi
                  FROM {t}) s)
          GROUP BY e)"""
    for t, c, k in [("weather_obs", "dt_iso", "city_name"), ("grid_hourly", "time", "bidding_zone")])

CROSS_TABLE_CONSISTENCY_SQL = f"""
WITH ref AS (SELECT trim(city_name) AS tn, min(bidding_zone) AS bidding_zone FROM city_ref GROUP BY 1),
w AS (SELECT ref.bidding_zone, {_parsed('dt_iso')} AS time, w.city_name, w.wind_speed
      FROM weather_obs w JOIN ref ON trim(w.city_name) = ref.tn
      WHERE w.wind_speed IS NOT NULL),
calm AS (SELECT bidding_zone, time, count(DISTINCT city_name) AS cities FROM w WHERE time IS NOT NULL
         GROUP BY 1, 2 HAVING max(wind_speed) = 0 AND min(wind_speed) = 0),
g AS (SELECT bidding_zone, {_parsed('time')} AS time, max(generation_wind_onshore) AS max_wind_generation
      FROM grid_hourly GROUP BY 1, 2)
SELECT calm.bidding_zone, calm.time, calm.cities, g.max_wind_generation
FROM calm JOIN g USING (bidding_zone, time) WHERE g.max_wind_generation > 0
"""

_WEATHER_COUNTED = ["dt_iso", "city_name", "temp", "temp_min", "temp_max", "pressure", "humidity", "wind_speed",
                    "wind_deg", "rain_1h", "rain_3h", "snow_3h", "clouds_all", "weather_main", "weather_description"]

WEATHER_QUALITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM weather_obs)
       - (SELECT count(*) FROM (SELECT dt_iso, city_name FROM weather_obs GROUP BY ALL HAVING count(*) > 1))
         AS duplicates,
       '-' AS sep,
       {", ".join(f"count({c}) AS {c}" for c in _WEATHER_COUNTED)},
       count(*) FILTER (WHERE temp BETWEEN 238.15 AND 321.15) AS temp_range,
       count(*) FILTER (WHERE temp_min BETWEEN 238.15 AND 321.15) AS temp_min_range,
       count(*) FILTER (WHERE temp_max BETWEEN 238.15 AND 321.15) AS temp_max_range,
       count(*) FILTER (WHERE temp BETWEEN -50 AND 60) AS ud_celsius,
       count(*) FILTER (WHERE pressure BETWEEN 800 AND 1100) AS pressure_range,
       count(*) FILTER (WHERE wind_speed BETWEEN 0 AND 68.88) AS wind_speed_range,
       CASE WHEN avg(wind_speed) > 7 THEN count(*) ELSE 0 END AS ud_kmh,
       count(*) FILTER (WHERE wind_deg BETWEEN 0 AND 360) AS wind_deg_range,
       count(*) FILTER (WHERE rain_1h >= 0) AS rain_1h_positive,
       count(*) FILTER (WHERE rain_3h >= 0) AS rain_3h_positive,
       count(*) FILTER (WHERE snow_3h >= 0) AS snow_3h_positive,
       count(*) FILTER (WHERE humidity BETWEEN 0 AND 100) AS humidity_percentage,
       count(*) FILTER (WHERE clouds_all BETWEEN 0 AND 100) AS clouds_all_percentage,
       count(*) AS total_rows
FROM weather_obs
"""

_GRID_STORED = ["time", "bidding_zone"] + [c for c in GRID_COLUMNS if c not in ("time", "bidding_zone")]

ENERGY_QUALITY_REPORT_SQL = f"""
WITH wt AS (SELECT DISTINCT {_parsed('dt_iso')} AS t FROM weather_obs),
g AS (SELECT grid_hourly.*, wt.t IS NOT NULL AS hit FROM grid_hourly
      LEFT JOIN wt ON wt.t = {_parsed('grid_hourly.time')})
SELECT (SELECT count(*) FROM grid_hourly)
       - (SELECT count(*) FROM (SELECT time, bidding_zone FROM grid_hourly GROUP BY ALL HAVING count(*) > 1))
         AS duplicates,
       '-' AS sep,
       {", ".join(f"count({c}) AS {c}" for c in _GRID_STORED)},
       count(*) FILTER (WHERE price_day_ahead >= 0) AS price_day_ahead_positive,
       count(*) FILTER (WHERE price_actual >= 0) AS price_actual_positive,
       count(*) FILTER (WHERE hit) AS integrity,
       count(*) AS total_rows
FROM g
"""

NUMERIC_VALIDITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null,
           {"count(*) FILTER (WHERE " + c + " IS NOT NULL AND NOT regexp_matches(trim(" + c + "), '^[+-]?[0-9]+(\\.[0-9]+)?$'))"
            if c in GRID_TEXT_COLUMNS else "0"} AS not_numeric,
           count(*) FILTER (WHERE {"CASE WHEN regexp_matches(trim(" + c + "), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(" + c + ") AS DOUBLE) END"
                                   if c in GRID_TEXT_COLUMNS else c} < 0) AS negative
        FROM grid_hourly"""
    for c in _GRID_STORED[2:])

FEED_EXTENT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows, count({_parsed(c)}) AS readable_rows,
           min({_parsed(c)}) AS first_time, max({_parsed(c)}) AS last_time FROM {t}"""
    for t, c in [("weather_obs", "dt_iso"), ("weather_revisions", "dt_iso"), ("grid_hourly", "time"),
                 ("grid_revisions", "time")])

REPEATED_READINGS_SQL = f"""
WITH r AS (SELECT city_name, {_parsed('dt_iso')} AS hour, temp, pressure, humidity, wind_speed FROM weather_obs),
h AS (SELECT city_name, hour, count(*) AS n,
             {", ".join(f"count({m}) AS n_{m}, min(CAST({m} AS DOUBLE)) AS lo_{m}, max(CAST({m} AS DOUBLE)) AS hi_{m}"
                        for m in ("temp", "pressure", "humidity", "wind_speed"))}
      FROM r WHERE hour IS NOT NULL GROUP BY 1, 2),
l AS ({" UNION ALL ".join(
    f"SELECT city_name, hour, '{m}' AS measure, lo_{m} AS value FROM h WHERE n_{m} = n AND lo_{m} = hi_{m}"
    for m in ("temp", "pressure", "humidity", "wind_speed"))}),
g AS (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY city_name, measure, value ORDER BY hour) AS grp
      FROM l)
SELECT city_name, measure, value, min(hour) AS start_time, max(hour) AS end_time, CAST(count(*) AS INTEGER) AS run_length
FROM g GROUP BY city_name, measure, value, grp HAVING count(*) >= 12
"""

QUALITY_SCORECARD_SQL = f"""
SELECT 'weather' AS dataset, "check", passed, total_rows
FROM (UNPIVOT ({WEATHER_QUALITY_REPORT_SQL}) ON COLUMNS(* EXCLUDE (sep, total_rows)) INTO NAME "check" VALUE passed)
UNION ALL
SELECT 'energy', "check", passed, total_rows
FROM (UNPIVOT ({ENERGY_QUALITY_REPORT_SQL}) ON COLUMNS(* EXCLUDE (sep, total_rows)) INTO NAME "check" VALUE passed)
"""

# Reference SQL (DuckDB): peers share place, measure, month of the year and hour of the day.
UNUSUAL_READINGS_SQL = f"""
WITH w AS (SELECT 'weather_obs' AS table_name, city_name AS entity, {_parsed('dt_iso')} AS time, measure, value FROM (
             UNPIVOT (SELECT city_name, dt_iso, temp, CAST(pressure AS DOUBLE) AS pressure, CAST(humidity AS DOUBLE) AS humidity, wind_speed FROM weather_obs)
             ON temp, pressure, humidity, wind_speed INTO NAME measure VALUE value)),
g AS (SELECT 'grid_hourly' AS table_name, bidding_zone AS entity, {_parsed('time')} AS time, measure, value FROM (
        UNPIVOT (SELECT bidding_zone, time, total_load_actual, price_actual FROM grid_hourly)
        ON total_load_actual, price_actual INTO NAME measure VALUE value)),
r AS (SELECT * FROM (SELECT * FROM w UNION ALL SELECT * FROM g) WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
u AS (SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY table_name, entity, measure, month(time), hour(time)) AS usual FROM r),
d AS (SELECT *, round(abs(value - usual), 6) AS deviation FROM u),
s AS (SELECT *, quantile_disc(deviation, 0.5) OVER (PARTITION BY table_name, entity, measure, month(time), hour(time)) AS spread FROM d)
SELECT table_name, entity, measure, time, value, usual, spread, count(*) AS rows
FROM s WHERE spread > 0 AND deviation > 10 * spread GROUP BY ALL
"""

CONDITION_SPELLING_FIXES_SQL = """
WITH r AS (SELECT weather_main AS label, weather_id AS code FROM (SELECT * FROM weather_obs UNION ALL SELECT * FROM weather_revisions) WHERE weather_main IS NOT NULL),
a(allowed) AS (VALUES ('clear'), ('clouds'), ('rain'), ('drizzle'), ('mist'), ('fog'), ('snow'), ('thunderstorm')),
f AS (SELECT label, count(*) AS rows FROM r WHERE label NOT IN (SELECT allowed FROM a) GROUP BY 1),
n AS (SELECT label, min((levenshtein(lower(trim(label)), allowed), allowed)) AS near FROM f, a GROUP BY 1),
c AS (SELECT f.label, r.label AS meant, count(*) AS n FROM f, r
      WHERE r.label IN (SELECT allowed FROM a) AND r.code IN (SELECT code FROM r x WHERE x.label = f.label) GROUP BY 1, 2),
b AS (SELECT label, arg_min(meant, (-n, meant)) AS by_code FROM c GROUP BY 1)
SELECT label AS weather_main, rows, near[2] AS nearest, CAST(near[1] AS INTEGER) AS distance, by_code
FROM f JOIN n USING (label) LEFT JOIN b USING (label)
"""
