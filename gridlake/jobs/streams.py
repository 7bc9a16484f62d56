"""Streaming jobs over the raw feeds; each takes (spark, data_dir) and returns the final sink contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.lake import ENERGY_KEY, Lake
from gridlake.operators.silver_sql import SILVER_ENERGY_CTES, parsed_time_sql
from gridlake.session import fresh_location, prepare
from gridlake.sources.raw import RawFeeds
from gridlake.sources.tables import PARTITION_COLUMN, read_or_empty, upsert_by_month
from gridlake.streaming import grid as gs
from gridlake.streaming import weather as ws


def weather_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable city-hour reading once, from the weather feed read as a stream."""
    prepare(spark)
    base = fresh_location(spark, "weather_stream_dedup")
    ws.run_to_end(ws.start_dedup(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    schema = ws.readable_readings(RawFeeds(spark, data_dir).weather()).schema
    return read_or_empty(spark, f"{base}/out", schema).drop(PARTITION_COLUMN)


def grid_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver energy from the base feed, then grid re-deliveries upserted batch by batch from a stream."""
    lake = Lake(spark, data_dir)
    base = fresh_location(spark, "grid_stream_upsert")
    target = f"{base}/silver_energy"
    upsert_by_month(spark, target, lake.energy_base.silver, ENERGY_KEY)
    gs_query = gs.start_upsert(spark, data_dir, target, f"{base}/quarantine",
                               f"{base}/checkpoint")
    ws.run_to_end(gs_query)
    return read_or_empty(spark, target, lake.energy_base.silver.schema).select(*lake.energy_base.silver.columns)


def stream_zone_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time windows per zone from the weather stream, each reported once, when the input has ended."""
    prepare(spark)
    base = fresh_location(spark, "stream_zone_hourly_weather")
    ws.run_to_end(ws.start_zone_hours(spark, data_dir, Lake(spark, data_dir).cities, f"{base}/out", f"{base}/checkpoint"))
    return ws.zone_hours(spark.read.parquet(f"{base}/out"))


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily quality counters from the weather stream, rewritten after every micro-batch."""
    prepare(spark)
    base = fresh_location(spark, "stream_quality_counts")
    counts = ws.daily_quality_counts(ws.weather_stream(spark, data_dir))
    out = f"{base}/out"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    ws.run_to_end(q)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for the stream jobs' final results over the raw tables.
GRID_STREAM_UPSERT_SQL = f"WITH {SILVER_ENERGY_CTES}\nSELECT * FROM silver_energy"

STREAM_ZONE_HOURLY_WEATHER_SQL = f"""
WITH ref AS (SELECT trim(city_name) AS tn, arg_min(bidding_zone, city_name) AS bidding_zone FROM city_ref GROUP BY 1),
r AS (SELECT ref.bidding_zone, {parsed_time_sql('dt_iso')} AS t, w.temp, w.wind_speed
      FROM weather_obs w JOIN ref ON trim(w.city_name) = ref.tn)
SELECT bidding_zone, date_trunc('hour', t) AS window_start, count(*) AS readings, avg(temp - 273.15) AS avg_temp_c,
       max(wind_speed) AS max_wind_ms
FROM r WHERE t IS NOT NULL GROUP BY 1, 2
"""

STREAM_QUALITY_COUNTS_SQL = f"""
SELECT CAST({parsed_time_sql('dt_iso')} AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(temp BETWEEN 238.15 AND 321.15, false)) AS temp_fail,
       count(*) FILTER (WHERE NOT coalesce(pressure BETWEEN 800 AND 1100, false)) AS pressure_fail,
       count(*) FILTER (WHERE NOT coalesce(wind_speed BETWEEN 0 AND 68.88, false)) AS wind_fail
FROM weather_obs GROUP BY 1
"""
