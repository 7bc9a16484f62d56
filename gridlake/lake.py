"""Derived datasets of one data folder, built lazily from the raw feeds.

A ``Lake`` names every intermediate table of the flow (silver, gold, model
table) as a lazy DataFrame, so each job composes exactly the plan it needs and
Catalyst prunes the rest. In production the silver and gold tables are read
from storage instead; the builders take DataFrames either way.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.timefmt import calendar_columns
from gridlake.operators.cleaning import Cleaned, clean_energy, clean_weather, merged_weather
from gridlake.operators.dedup import merge_by_key
from gridlake.plans import features as fe
from gridlake.plans import star
from gridlake.session import prepare, storage_root
from gridlake.sources.raw import RawFeeds

WEATHER_KEY = ["time", "city_name"]
ENERGY_KEY = ["time", "bidding_zone"]


class Lake:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.raw = RawFeeds(spark, data_dir)

    # silver -----------------------------------------------------------
    @cached_property
    def weather_base(self) -> Cleaned:
        return clean_weather(self.raw.weather("weather_obs"))

    @cached_property
    def weather_batch(self) -> Cleaned:
        return clean_weather(self.raw.weather("weather_revisions"))

    @cached_property
    def energy_base(self) -> Cleaned:
        return clean_energy(self.raw.grid("grid_hourly"))

    @cached_property
    def energy_batch(self) -> Cleaned:
        return clean_energy(self.raw.grid("grid_revisions"))

    @cached_property
    def silver_weather(self) -> DataFrame:
        return merged_weather(self.raw.weather("weather_obs"), self.raw.weather("weather_revisions"))

    @cached_property
    def silver_energy(self) -> DataFrame:
        return merge_by_key(self.energy_base.silver, self.energy_batch.silver, ENERGY_KEY)

    @cached_property
    def cities(self) -> DataFrame:
        return self.raw.cities()

    # gold -------------------------------------------------------------
    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        return star.gold_tables(self.silver_weather, self.silver_energy, self.cities)

    def generation_totals(self, *by: str) -> DataFrame:
        """Generation of each source by any of bidding_zone, day, hour, month, season and year."""
        parts = {"bidding_zone": F.col("bidding_zone"), "day": F.to_date("time"), **{k: c for k, c in calendar_columns().items() if k != "day"}}
        return star.generation_totals(self.silver_energy, {name: parts[name] for name in by})

    # model table ------------------------------------------------------
    @cached_property
    def zoned_weather(self) -> DataFrame:
        return fe.weather_with_zone(self.silver_weather, self.cities)

    @cached_property
    def zone_hours(self) -> DataFrame:
        return fe.zone_hour_weather(self.zoned_weather)

    @cached_property
    def model(self) -> DataFrame:
        return fe.model_table(self.silver_energy, self.zone_hours)

    @cached_property
    def model_stored(self) -> DataFrame:
        """The model table materialized once in the checkpoint folder, for jobs that read it repeatedly."""
        storage_root(self.spark)
        return self.model.checkpoint(eager=True)

    @cached_property
    def series(self) -> DataFrame:
        return fe.series_input(self.silver_energy)
