"""Structured Streaming jobs over the weather feed.

The feed is read as a file stream with a declared schema. Every query keeps
a checkpoint, so a restarted query resumes where it stopped, and writes to a
sink that commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.config import WEATHER_COLUMNS, WEATHER_TYPES, WEATHER_RANGE_RULES
from gridlake.functions.timefmt import month_key, parse_hour
from gridlake.operators.joins import unique_trimmed
from gridlake.sources.raw import struct_of
from gridlake.sources.tables import PARTITION_COLUMN, append_new_keys



def file_stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_trigger: int | None = None):
    """Parquet data arriving in ``folder`` under names that match ``pattern``, as a stream.

    A name may be a file or a folder of files, as Spark writes tables.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def weather_stream(spark: SparkSession, folder: str, pattern: str = "weather_obs*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """The raw weather feed as a stream with its declared 17-column schema."""
    return file_stream(spark, folder, pattern, struct_of(WEATHER_TYPES, WEATHER_COLUMNS), files_per_trigger)


def run_to_end(query) -> dict | None:
    """Wait for an available-now query to finish; returns its last progress report."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.lastProgress


def readable_readings(feed: DataFrame) -> DataFrame:
    """Rows whose time text can be read, with it as an instant."""
    columns = ["time"] + [c for c in WEATHER_COLUMNS if c != "dt_iso"]
    return feed.withColumn("time", parse_hour("dt_iso")).filter(F.col("time").isNotNull()).select(*columns)


def start_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str):
    """Append each readable (time, city_name) that the sink lacks, however late it arrives.

    The sink itself is the memory of what was seen. It is partitioned by month, and a micro-batch is compared
    only with the months it touches. A batch replayed after a stop finds its keys there and adds nothing.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        readings = readable_readings(batch).dropDuplicates(["time", "city_name"]).withColumn(PARTITION_COLUMN, month_key("time"))
        append_new_keys(spark, sink, readings, ["time", "city_name"], PARTITION_COLUMN)

    return (weather_stream(spark, source).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_zone_hours(spark: SparkSession, source: str, lookup: DataFrame, sink: str, checkpoint: str):
    """Add each micro-batch's share of the hourly windows per zone to ``sink``.

    Rows count in their own hour however late they arrive. A batch replayed after a stop replaces its share.
    """
    zones = unique_trimmed(lookup.select("city_name", "bidding_zone"))

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("time", parse_hour("dt_iso")).filter(F.col("time").isNotNull())
        (rows.join(zones, F.trim("city_name") == F.col("_trimmed"))
         .groupBy("bidding_zone", F.window("time", "1 hour")["start"].alias("window_start"))
         .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("temp") - 273.15).alias("temp_sum"),
              F.count("temp").alias("temp_rows"), F.max("wind_speed").alias("max_wind_ms"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    return (weather_stream(spark, source).writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def zone_hours(shares: DataFrame) -> DataFrame:
    """The windows that all batches' shares add up to."""
    return shares.groupBy("bidding_zone", "window_start").agg(
        F.sum("readings").alias("readings"), F.try_divide(F.sum("temp_sum"), F.sum("temp_rows")).alias("avg_temp_c"),
        F.max("max_wind_ms").alias("max_wind_ms"))


def daily_quality_counts(stream: DataFrame) -> DataFrame:
    """Running per-day row and rule-failure counts; unreadable times count under a null day."""
    lo_t, hi_t = WEATHER_RANGE_RULES["temp_range"][1:]
    lo_p, hi_p = WEATHER_RANGE_RULES["pressure_range"][1:]
    lo_w, hi_w = WEATHER_RANGE_RULES["wind_speed_range"][1:]

    def fails(c, lo, hi):
        return F.sum(F.when(F.coalesce(F.col(c).between(lo, hi), F.lit(False)), 0).otherwise(1))
    return stream.groupBy(F.to_date(parse_hour("dt_iso")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), fails("temp", lo_t, hi_t).cast("bigint").alias("temp_fail"),
        fails("pressure", lo_p, hi_p).cast("bigint").alias("pressure_fail"),
        fails("wind_speed", lo_w, hi_w).cast("bigint").alias("wind_fail"))
