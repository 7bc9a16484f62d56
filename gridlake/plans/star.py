"""Star schema over the silver tables: three dimensions and five facts.

Keys are SHA-256 hex strings. Times are hashed as 'yyyy-MM-dd HH:mm:ss' in
UTC. Every builder is a lazy plan; loading into storage is in ``load_gold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.config import (
    ENERGY_LABELS, EXCLUDED_GENERATION, GENERATION_PREFIX, GRID_TEXT_COLUMNS, RENEWABLE_KEYWORDS,
    TEXT_PLACEHOLDER,
)
from gridlake.functions.keys import composite_key, surrogate_key
from gridlake.functions.numeric import shortest_text, truncated_int
from gridlake.functions.timefmt import calendar_columns, key_text, month_key
from gridlake.operators.contracts import select_by_prefix
from gridlake.operators.joins import trimmed_lookup

DIM_TIME_COLUMNS = ["timeID", "time", "hour", "day", "week_day", "week_number_of_month", "month",
                    "day_month_year", "season", "year"]

# Load keys of the gold tables: a row is new when its key is absent.
GOLD_KEYS = {
    "dim_time": ["time"],
    "dim_city": ["city_name"],
    "dim_energy_type": ["name"],
    "fact_weather": ["timeID", "cityID"],
    "fact_energy_generation": ["timeID", "bidding_zone", "energyID"],
    "fact_energy_usage": ["timeID", "bidding_zone"],
    "fact_elec_forecast": ["timeID", "bidding_zone"],
    "fact_weather_forecast": ["timeID", "bidding_zone"],
}


def time_id(ts: str = "time"):
    return surrogate_key(key_text(ts))


def hourly_spine(times: DataFrame, time_col: str = "time") -> DataFrame:
    """Every whole hour from the earliest to the latest time, both included.

    Built in two steps, days then hours within each day, so no single array
    holds the whole span and the hours spread over partitions.
    """
    span = times.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    days = span.select("lo", "hi", F.explode(F.sequence(F.date_trunc("day", "lo"), F.date_trunc("day", "hi"),
                                                          F.expr("INTERVAL 1 DAY"))).alias("d"))
    hours = days.select("lo", "hi", F.explode(F.sequence(
        F.col("d"), F.col("d") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("time"))
    return hours.filter((F.col("time") >= F.date_trunc("hour", "lo")) & (F.col("time") <= F.col("hi"))) \
                .select("time")


def dim_time(*silver_times: DataFrame) -> DataFrame:
    """Hourly calendar over the span of all given tables' ``time`` columns."""
    times = silver_times[0].select("time")
    for other in silver_times[1:]:
        times = times.unionByName(other.select("time"))
    spine = hourly_spine(times)
    return spine.select(time_id().alias("timeID"), "time", *[c.alias(n) for n, c in calendar_columns().items()]) \
                .select(*DIM_TIME_COLUMNS)


def dim_city(silver_weather: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per observed city name (exact text) with key, attributes and zone.

    Attributes are matched on trimmed names and written as text, 'Unknown' when absent.
    """
    cities = silver_weather.select("city_name").distinct()
    matched = trimmed_lookup(cities, lookup.select("city_name", "bidding_zone", "attrs"))
    def attr(name: str):
        return F.coalesce(shortest_text(F.col(f"attrs.{name}")), F.lit(TEXT_PLACEHOLDER))
    return matched.select(
        surrogate_key("city_name").alias("cityID"), "city_name",
        attr("latitude").alias("latitude"), attr("longitude").alias("longitude"),
        attr("province_population").alias("province_population"), "bidding_zone")


def generation_columns(silver_energy: DataFrame) -> list[str]:
    return select_by_prefix(silver_energy.columns, GENERATION_PREFIX.rstrip("_"), (EXCLUDED_GENERATION,))


def energy_label(column: str) -> str:
    suffix = column[len(GENERATION_PREFIX):] if column.startswith(GENERATION_PREFIX) else column
    return ENERGY_LABELS.get(suffix, column)


def is_renewable_name(column: str) -> bool:
    return any(k in column for k in RENEWABLE_KEYWORDS)


def dim_energy_type(silver_energy: DataFrame) -> DataFrame:
    """One row per generation column except waste: key of the column name, label, renewable flag.

    Its size is the number of generation columns of the schema, so it is built
    from the schema and is always safe to broadcast.
    """
    spark = silver_energy.sparkSession
    rows = [(c, energy_label(c), is_renewable_name(c)) for c in generation_columns(silver_energy)]
    df = spark.createDataFrame(rows, "column_name string, name string, is_renewable boolean")
    return df.select(surrogate_key("column_name").alias("energyID"), "name", "is_renewable")


def fact_weather(silver_weather: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Weather per hour and city; temp_min and temp_max are left out."""
    measures = ["temp", "pressure", "humidity", "wind_speed", "wind_deg", "rain_1h", "rain_3h", "snow_3h",
                "clouds_all", "weather_main", "weather_description"]
    keyed = silver_weather.select(time_id().alias("timeID"), surrogate_key("city_name").alias("cityID"), *measures,
                                  *extra)
    return keyed.select("timeID", "cityID", *measures, composite_key("timeID", "cityID").alias("weatherID"), *extra)


def generation_rows(silver_energy: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The generation fact with its hour and column name still attached.

    Each column is truncated to int before the unpivot, so the single text
    column does not turn every value into text.
    """
    cols = generation_columns(silver_energy)
    ints = silver_energy.select(
        "time", "bidding_zone", *extra,
        *[truncated_int(F.col(c), is_text=c in GRID_TEXT_COLUMNS).alias(c) for c in cols])
    long = ints.unpivot(["time", "bidding_zone", *extra], cols, "column_name", "value")
    return long.select(
        surrogate_key("column_name").alias("energyID"), "value",
        composite_key(key_text("time"), "bidding_zone", "column_name").alias("generationID"),
        time_id().alias("timeID"), "bidding_zone", "time", "column_name", *extra)


def fact_energy_generation(silver_energy: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One integer value per (hour, zone, generation column), nulls kept."""
    return generation_rows(silver_energy, extra).select("energyID", "value", "generationID", "timeID",
                                                        "bidding_zone", *extra)


def _zone_hour_fact(silver_energy: DataFrame, values: dict[str, str], key_name: str,
                    extra: list[str] = ()) -> DataFrame:
    return silver_energy.select(
        *[F.col(src).alias(dst) for dst, src in values.items()],
        composite_key(key_text("time"), "bidding_zone").alias(key_name),
        time_id().alias("timeID"), "bidding_zone", *extra)


def fact_energy_usage(silver_energy: DataFrame, extra: list[str] = ()) -> DataFrame:
    return _zone_hour_fact(silver_energy, {"price_actual": "price_actual", "total_load_actual": "total_load_actual",
                                           "generation_waste": "generation_waste"}, "usageID", extra)


def fact_elec_forecast(silver_energy: DataFrame, extra: list[str] = ()) -> DataFrame:
    return _zone_hour_fact(silver_energy, {"price_forecast": "price_day_ahead",
                                           "total_load_forecast": "total_load_forecast"}, "elecForecastID", extra)


def fact_weather_forecast(silver_energy: DataFrame, extra: list[str] = ()) -> DataFrame:
    return _zone_hour_fact(silver_energy, {"forecast_solar_day_ahead": "forecast_solar_day_ahead",
                                           "forecast_wind_onshore_day_ahead": "forecast_wind_onshore_day_ahead"},
                           "weatherForecastID", extra)


# What builds each fact from its silver table.
FACT_BUILDERS = {
    "fact_weather": fact_weather,
    "fact_energy_generation": fact_energy_generation,
    "fact_energy_usage": fact_energy_usage,
    "fact_elec_forecast": fact_elec_forecast,
    "fact_weather_forecast": fact_weather_forecast,
}
FACT_TABLES = list(FACT_BUILDERS)
# Stored facts are partitioned by the month of their hour; readers drop this column.
FACT_PARTITION = "month_key"


def gold_tables(silver_weather: DataFrame, silver_energy: DataFrame, lookup: DataFrame,
                with_partition: bool = False) -> dict[str, DataFrame]:
    """All eight gold tables as lazy plans, in load order.

    ``with_partition`` adds the month partition column to the facts, for loading.
    """
    w = silver_weather.withColumn(FACT_PARTITION, month_key("time")) if with_partition else silver_weather
    e = silver_energy.withColumn(FACT_PARTITION, month_key("time")) if with_partition else silver_energy
    extra = [FACT_PARTITION] if with_partition else []
    return {
        "dim_time": dim_time(silver_weather, silver_energy),
        "dim_city": dim_city(silver_weather, lookup),
        "dim_energy_type": dim_energy_type(silver_energy),
        **{name: build(w if name == "fact_weather" else e, extra) for name, build in FACT_BUILDERS.items()},
    }


def load_gold(spark: SparkSession, warehouse: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Insert-only load of each gold table; returns (table_name, rows_appended, rows_total).

    Facts carrying the month column are stored partitioned by it, and each
    load compares keys only within the months it touches.
    """
    from gridlake.sources.tables import append_new_keys
    results = []
    for name, df in tables.items():
        part = FACT_PARTITION if FACT_PARTITION in df.columns else None
        appended, total = append_new_keys(spark, f"{warehouse}/{name}", df, GOLD_KEYS[name], part)
        results.append((name, appended, total))
    return spark.createDataFrame(results, "table_name string, rows_appended bigint, rows_total bigint")


def generation_totals(silver_energy: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Total of the generation fact's values for each source within the groups ``by``: name, is_renewable, value.

    The columns are summed as they stand and only the sums are turned into rows, so the work grows with the
    zone-hours, not with zone-hours times sources, and no key has to be hashed or joined.
    """
    cols = generation_columns(silver_energy)
    sums = silver_energy.groupBy(*(c.alias(n) for n, c in by.items())).agg(*(
        F.sum(truncated_int(F.col(c), is_text=c in GRID_TEXT_COLUMNS)).alias(c) for c in cols))
    rows = F.array(*(F.struct(F.lit(energy_label(c)).alias("name"), F.lit(is_renewable_name(c)).alias("is_renewable"),
                              F.col(c).alias("value")) for c in cols))
    return sums.select(*by, F.inline(rows))
