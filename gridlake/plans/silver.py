"""Raw-to-silver job: validate, clean, quarantine and upsert both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.lake import ENERGY_KEY, WEATHER_KEY, Lake
from gridlake.sources.tables import read_or_empty, upsert_by_month


def write_silver(spark: SparkSession, location: str, base: DataFrame, batch: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Create the table from the base delivery, then upsert the re-delivery by key."""
    upsert_by_month(spark, location, base, keys)
    upsert_by_month(spark, location, batch, keys)
    return read_or_empty(spark, location, base.schema).select(*base.columns)


def raw_to_silver(lake: Lake, root: str) -> DataFrame:
    """Clean and upsert both feeds into ``root``/silver_*; returns rows and quarantined per table.

    Both raw schemas are checked (reading them raises on a bad layout) before
    anything is written. Quarantined rows of both deliveries are kept in
    ``root``/quarantine_* for inspection.
    """
    spark = lake.spark
    # Touching the schemas of all four feeds validates them before any write.
    for df in (lake.weather_base.silver, lake.weather_batch.silver, lake.energy_base.silver,
               lake.energy_batch.silver):
        _ = df.schema
    results = []
    for table, base, batch, keys in (
            ("silver_weather", lake.weather_base, lake.weather_batch, WEATHER_KEY),
            ("silver_energy", lake.energy_base, lake.energy_batch, ENERGY_KEY)):
        stored = write_silver(spark, f"{root}/{table}", base.silver, batch.silver, keys)
        unreadable = base.rejects.unionByName(batch.rejects).filter(F.col("reason") == "unreadable_time")
        quarantine = f"{root}/quarantine_{table}"
        unreadable.write.mode("overwrite").parquet(quarantine)
        results.append((table, stored.count(), spark.read.parquet(quarantine).count()))
    return spark.createDataFrame(results, "table_name string, rows bigint, quarantined bigint")
