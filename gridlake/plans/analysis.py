"""Business questions over the star schema and the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.config import FOSSIL_KEYWORD, RENEWABLE_SUM_COLUMNS
from gridlake.plans.features import row_total
from gridlake.plans.star import energy_label, generation_columns


def _share(part: str, total: str):
    return F.when(F.col(total) != 0, F.col(part) / F.col(total))


def generation_mix(gen: DataFrame, silver_energy: DataFrame) -> DataFrame:
    """Daily renewable and fossil totals and shares per zone.

    ``gen`` has the generation of each source by zone and day. Fossil sources are
    those whose column name contains 'fossil'; their labels are looked up from
    the schema, so no extra join is needed.
    """
    fossil_labels = [energy_label(c) for c in generation_columns(silver_energy) if FOSSIL_KEYWORD in c]
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    daily = (gen.groupBy("bidding_zone", "day")
             .agg(F.sum(v).alias("total_generation"),
                  F.sum(F.when(F.col("is_renewable"), v).otherwise(0)).alias("renewable_generation"),
                  F.sum(F.when(F.col("name").isin(fossil_labels), v).otherwise(0)).alias("fossil_generation")))
    return daily.select("bidding_zone", "day", "total_generation", "renewable_generation", "fossil_generation",
                        _share("renewable_generation", "total_generation").alias("renewable_share"),
                        _share("fossil_generation", "total_generation").alias("fossil_share"))


SEASONS = ["winter", "spring", "summer", "autumn"]


def season_order(c):
    """Position of a season in the year, winter first."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), c)


def renewables_by_period(gen: DataFrame) -> DataFrame:
    """Renewable share rolled up over (year, season, month), ranked within each level."""
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    rolled = (gen.rollup("year", "season", "month")
              .agg(F.sum(F.when(F.col("is_renewable"), v).otherwise(0)).alias("renewable_generation"),
                   F.sum(v).alias("total_generation"),
                   F.grouping_id().alias("level")))
    rolled = rolled.withColumn("renewable_share", _share("renewable_generation", "total_generation"))
    # The ranking covers one row per period at each level: a few thousand rows at most.
    w = Window.partitionBy("level").orderBy(F.col("renewable_share").desc_nulls_last(), F.col("year").asc_nulls_last(),
                                            season_order(F.col("season")).asc_nulls_last(), F.col("month").asc_nulls_last())
    return rolled.select("year", "season", "month", F.col("level").cast("int").alias("level"),
                         "renewable_generation", "total_generation", "renewable_share",
                         F.row_number().over(w).cast("int").alias("share_rank"))


def yearly_trend(gen: DataFrame) -> DataFrame:
    """Total generation per source and year with the change from the previous year."""
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    yearly = gen.groupBy("name", "year").agg(F.sum(v).alias("total_generation"))
    prev = yearly.select("name", (F.col("year") + 1).alias("year"), F.col("total_generation").alias("previous_total"))
    joined = yearly.join(prev, ["name", "year"], "left")
    return joined.select("name", F.col("year").cast("int").alias("year"), "total_generation", "previous_total",
                         (F.col("total_generation") - F.col("previous_total")).alias("change"),
                         F.when(F.col("previous_total") != 0,
                                (F.col("total_generation") - F.col("previous_total")) / F.col("previous_total"))
                         .alias("pct_change"))


def top_sources_by_hour(gen: DataFrame, k: int = 3) -> DataFrame:
    """The k sources with the largest totals at each hour of the day (ties: first name)."""
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    totals = gen.groupBy("hour", "name").agg(F.sum(v).alias("total_generation"))
    w = Window.partitionBy("hour").orderBy(F.col("total_generation").desc(), F.col("name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("hour").cast("int").alias("hour"), F.col("rank").cast("int").alias("rank"),
                         "name", "total_generation")


def underused_sources(gen: DataFrame, k: int = 5) -> DataFrame:
    """The k sources with the smallest totals over the whole period, with their share."""
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    totals = gen.groupBy("name").agg(F.sum(v).alias("total_generation"))
    # One row per source: the global window below sees a schema-bounded handful of rows.
    w_all = Window.partitionBy()
    w = Window.orderBy(F.col("total_generation").asc(), F.col("name").asc())
    ranked = totals.withColumn("grand", F.sum("total_generation").over(w_all)) \
                   .withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "name", "total_generation",
        F.when(F.col("grand") != 0, F.col("total_generation") / F.col("grand")).alias("share"))


FORECAST_PAIRS = {
    "price": ("price_day_ahead", "price_actual"),
    "load": ("total_load_forecast", "total_load_actual"),
    "solar": ("forecast_solar_day_ahead", "generation_solar"),
    "wind": ("forecast_wind_onshore_day_ahead", "generation_wind_onshore"),
}


def forecast_error(silver_energy: DataFrame) -> DataFrame:
    """Bias, MAE and RMSE of each day-ahead forecast against the actual value, per zone."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.col(f) - F.col(a)).alias("e"))
        for m, (f, a) in FORECAST_PAIRS.items()])).alias("m")
    errs = silver_energy.select("bidding_zone", stack).select("bidding_zone", "m.measure", "m.e")
    return (errs.groupBy("bidding_zone", "measure")
            .agg(F.count("e").alias("n"), F.avg("e").alias("bias"), F.avg(F.abs("e")).alias("mae"),
                 F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))


def city_climate(silver_weather: DataFrame) -> DataFrame:
    """Per-city climate statistics and the most frequent condition group.

    Rows are summed per city and condition in one pass; ties between conditions go to the first text.
    """
    means = {"avg_temp": "temp", "avg_humidity": "humidity", "avg_clouds": "clouds_all", "avg_wind_kmh": "wind_speed"}
    parts = silver_weather.groupBy("city_name", "weather_main").agg(
        F.count(F.lit(1)).alias("hours"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.sum("rain_1h").alias("total_rain_1h"),
        *(F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in means.values()),
        *(F.count(c).alias(f"n_{c}") for c in means.values()))
    mean = {name: (F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(name) for name, c in means.items()}
    order = F.when(F.col("weather_main").isNotNull(), F.struct(-F.col("hours"), F.col("weather_main")))
    return parts.groupBy("city_name").agg(
        F.sum("hours").alias("hours"), mean["avg_temp"], F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"), mean["avg_humidity"], mean["avg_clouds"], mean["avg_wind_kmh"],
        F.sum("total_rain_1h").alias("total_rain_1h"), F.min_by("weather_main", order).alias("main_condition"))


def zone_daily_dashboard(silver_energy: DataFrame, mix: DataFrame, zone_weather_rows: DataFrame) -> DataFrame:
    """Daily per-zone feed: demand, price, renewable share and the zone's weather.

    ``zone_weather_rows`` holds silver weather rows tagged with their zone.
    """
    energy = (silver_energy.withColumn("day", F.to_date("time")).groupBy("bidding_zone", "day")
              .agg(F.avg("total_load_actual").alias("avg_load"), F.max("total_load_actual").alias("peak_load"),
                   F.avg("price_actual").alias("avg_price")))
    weather = (zone_weather_rows.withColumn("day", F.to_date("time")).groupBy("bidding_zone", "day")
               .agg(F.avg("temp").alias("avg_temp"), F.avg("wind_speed").alias("avg_wind_kmh")))
    return (energy.join(mix.select("bidding_zone", "day", "renewable_share"), ["bidding_zone", "day"], "left")
            .join(weather, ["bidding_zone", "day"], "left")
            .select("bidding_zone", "day", "avg_load", F.col("peak_load").cast("double").alias("peak_load"),
                    "avg_price", "renewable_share", "avg_temp", "avg_wind_kmh"))


def weather_influence(zone_weather: DataFrame, silver_energy: DataFrame,
                      drivers=("temp", "wind_speed", "humidity", "clouds_all"),
                      outcomes=("total_load_actual", "price_actual", "generation_solar", "generation_wind_onshore")
                      ) -> DataFrame:
    """Correlation and least-squares slope of each outcome on each weather driver, per zone."""
    joined = zone_weather.select("bidding_zone", "time", *drivers).join(
        silver_energy.select("bidding_zone", "time", *outcomes), ["bidding_zone", "time"])

    def measures(driver: str, outcome: str):
        x, y = F.col(driver).cast("double"), F.col(outcome).cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        return F.struct(F.lit(driver).alias("driver"), F.lit(outcome).alias("outcome"), F.count(x).alias("n"),
                        F.covar_samp(x, y).alias("cov"), F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"))

    # One aggregation for all pairs; only its one row per zone is then spread out.
    wide = joined.groupBy("bidding_zone").agg(*(measures(d, o).alias(f"{d}-{o}") for d in drivers for o in outcomes))
    agg = wide.select("bidding_zone", F.inline(F.array(*(f"`{c}`" for c in wide.columns[1:]))))
    return agg.select(
        "bidding_zone", "driver", "outcome", "n",
        F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
               F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
        F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cov") / F.col("vx")).alias("slope"))


def revision_impact(base: DataFrame, batch: DataFrame, keys: list[str], measures: list[str],
                    table: str) -> DataFrame:
    """How a re-delivery changes the cleaned rows it revises, per measure.

    Keys present in both cleaned deliveries are revised keys; a measure
    changes when the two values differ (null-safely). For numeric measures the
    mean and largest absolute change are given over keys where both are set.
    """
    b = base.select(*keys, *[F.col(m).alias(f"_b_{m}") for m in measures])
    r = batch.select(*keys, *[F.col(m).alias(f"_r_{m}") for m in measures])
    both = b.join(r, keys)
    types = dict(base.dtypes)
    structs = []
    for m in measures:
        old, new = F.col(f"_b_{m}"), F.col(f"_r_{m}")
        numeric = types[m] not in ("string", "boolean")
        delta = F.abs(new.cast("double") - old.cast("double")) if numeric else F.lit(None).cast("double")
        structs.append(F.struct(F.lit(m).alias("measure"),
                                F.count(F.lit(1)).alias("revised_keys"),
                                F.count_if(~old.eqNullSafe(new)).alias("changed"),
                                F.avg(delta).alias("mean_abs_change"), F.max(delta).alias("max_abs_change")))
    row = both.agg(*[s.alias(f"_m{i}") for i, s in enumerate(structs)])
    return row.select(F.explode(F.array(*row.columns)).alias("s")).select(F.lit(table).alias("table_name"), "s.*")


def price_duration_curve(silver_energy: DataFrame) -> DataFrame:
    """Hourly actual prices per zone and year sorted from highest to lowest.

    position is the hour's place in that order (ties: earlier hour first) and
    hour_share the fraction of the year's priced hours at or above it. A
    (zone, year) series holds at most one row per hour of the year, which
    bounds each window partition.
    """
    priced = silver_energy.filter(F.col("price_actual").isNotNull()).select(
        "bidding_zone", F.year("time").alias("year"), "time", "price_actual")
    w = Window.partitionBy("bidding_zone", "year").orderBy(F.col("price_actual").desc(), F.col("time").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy("bidding_zone", "year"))
    return priced.select("bidding_zone", F.col("year").cast("int").alias("year"), "time", "price_actual",
                         F.row_number().over(w).cast("int").alias("position"),
                         (F.row_number().over(w) / n).alias("hour_share"))


def zone_peak_hours(silver_energy: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hours of highest load per zone and month, earlier hours first among equals, with price and renewable share.

    A zone's month has at most 744 hours, which bounds each window.
    """
    sources = [c for c in silver_energy.columns if c.startswith("generation_") and c != "generation_waste"]
    month = F.to_date(F.date_trunc("month", "time"))
    rank = F.row_number().over(Window.partitionBy("bidding_zone", month).orderBy(F.desc("total_load_actual"), "time"))
    total = row_total(silver_energy, sources)
    return (silver_energy.filter(F.col("total_load_actual").isNotNull()).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("bidding_zone", month.alias("month"), "rank", "time", F.col("total_load_actual").cast("double"),
                    F.col("price_actual").cast("double"),
                    F.when(total != 0, row_total(silver_energy, RENEWABLE_SUM_COLUMNS) / total).alias("renewable_share")))
