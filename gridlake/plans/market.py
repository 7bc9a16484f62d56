"""Market questions: how zones move together, spells of little renewable power, and where generation is heading."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.config import RENEWABLE_SUM_COLUMNS
from gridlake.plans.features import row_total, with_value_at_offset


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of the rows where both are set; null with fewer than 2 of them or a constant side."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.greatest(F.least(F.corr(x, y), F.lit(1.0)), F.lit(-1.0)))


def price_coupling(silver_energy: DataFrame) -> DataFrame:
    """How closely hourly price changes and demand of each pair of zones move together.

    Zones are paired within each hour they share, so the rows grow with the hours and the pairs asked for. Pairs are
    summed up in each task before the shuffle.
    """
    rows = with_value_at_offset(silver_energy.select("bidding_zone", "time", "price_actual", "total_load_actual"), {"_earlier": ("price_actual", -1)})
    rows = rows.select("time", "bidding_zone", F.col("price_actual").alias("price"), (F.col("price_actual") - F.col("_earlier")).alias("change"),
                       F.col("total_load_actual").cast("double").alias("load"))
    a, b = (rows.select("time", *(F.col(c).alias(f"{side}_{c}") for c in rows.columns[1:])) for side in "ab")
    pairs = a.join(b, "time").filter("a_bidding_zone < b_bidding_zone")
    both = F.col("a_price").isNotNull() & F.col("b_price").isNotNull()
    return pairs.groupBy(F.col("a_bidding_zone").alias("zone_a"), F.col("b_bidding_zone").alias("zone_b")).agg(
        F.count_if(both).alias("price_hours"), F.avg(F.col("a_price") - F.col("b_price")).alias("mean_spread"),
        _correlation(F.col("a_change"), F.col("b_change")).alias("change_correlation"),
        _correlation(F.col("a_load"), F.col("b_load")).alias("load_correlation"))


def renewable_droughts(silver_energy: DataFrame, zone_weather: DataFrame, share: float = 0.25) -> DataFrame:
    """Spells in which a zone's renewable share stays within its lowest quarter, with the prices and weather meanwhile.

    A spell is a run of hours without a break; a missing hour ends it. A zone has one row per hour of the span, which
    bounds its windows.
    """
    sources = [c for c in silver_energy.columns if c.startswith("generation_") and c != "generation_waste"]
    total = row_total(silver_energy, sources)
    rows = silver_energy.select("bidding_zone", "time", F.col("price_actual").alias("price"), F.round(
        F.when(total != 0, row_total(silver_energy, RENEWABLE_SUM_COLUMNS) / total), 6).alias("share"))
    limit = F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY share)").over(Window.partitionBy("bidding_zone"))
    low = rows.withColumn("limit", limit).filter(F.col("share") <= F.col("limit"))
    # Hours of one run keep their distance from their own number.
    number = F.row_number().over(Window.partitionBy("bidding_zone").orderBy("time"))
    low = low.withColumn("run", F.unix_seconds("time") - 3600 * number)
    # Summed as decimals, shares give the same mean in any order.
    mean_share = F.sum(F.col("share").cast("decimal(20,6)")).cast("double") / F.count("*")
    weather = zone_weather.select("bidding_zone", "time", "wind_speed", "clouds_all")
    return low.join(weather, ["bidding_zone", "time"], "left").groupBy("bidding_zone", "run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("hours"), mean_share.alias("mean_share"),
        F.avg("price").alias("mean_price"), F.avg("wind_speed").alias("mean_wind_kmh"), F.avg("clouds_all").alias("mean_clouds")).drop("run")


OUTLOOK_SCHEMA = ("name string, month date, projected_mwh double, lower_mwh double, upper_mwh double, year_before_mwh double, "
                  "trend_mwh_per_year double, months_used int")


def project_year(history: pd.DataFrame) -> pd.DataFrame:
    """The 12 months after the last one of a source's monthly means (in MW), as energy: a trend plus a season.

    Both are fitted together by least squares. With fewer than two years they can't be told apart: the mean is then
    taken as the level, and a month seen before repeats. The range is 1.64 deviations of the fit, nine in ten if
    deviations stay as they were.
    """
    history = history.sort_values("month")
    months = pd.PeriodIndex(pd.to_datetime(history["month"]), freq="M")
    ahead = pd.period_range(months[-1] + 1, periods=12, freq="M")
    y, first = history["mean_mw"].to_numpy(float), months[0].ordinal

    def design(p: pd.PeriodIndex) -> np.ndarray:
        season = (p.month.to_numpy()[:, None] == np.arange(1, 13)).astype(float)
        return np.column_stack([(p.asi8 - first) / 12, season])

    if len(y) >= 24:
        weights = np.linalg.lstsq(design(months), y, rcond=None)[0]
        fitted, forecast, trend = design(months) @ weights, design(ahead) @ weights, weights[0]
        spread = np.sqrt(((y - fitted) ** 2).sum() / max(len(y) - 13, 1))
    else:
        seen = dict(zip(months.month, y))
        forecast, trend, spread = np.array([seen.get(m, y.mean()) for m in ahead.month]), np.nan, y.std()
    hours = ahead.days_in_month.to_numpy() * 24
    before = {p: v * p.days_in_month * 24 for p, v in zip(months, y)}
    # Only a source that was drawn from before, such as pumping, may go below zero.
    floor = 0 if (y >= 0).all() else -np.inf
    return pd.DataFrame({
        "name": history["name"].iloc[0], "month": ahead.to_timestamp().date, "projected_mwh": np.maximum(forecast, floor) * hours,
        "lower_mwh": np.maximum(forecast - 1.64 * spread, floor) * hours, "upper_mwh": np.maximum(forecast + 1.64 * spread, floor) * hours,
        "year_before_mwh": [before.get(p - 12) for p in ahead], "trend_mwh_per_year": trend * 8766, "months_used": len(y)})


def generation_outlook(silver_energy: DataFrame, sums: DataFrame) -> DataFrame:
    """Each source's projected generation for the next 12 months and its share of the whole.

    ``sums`` has the generation of each source by zone, year and month. Missing hours don't count as idle ones: a
    month's mean is taken over the hours that a zone has, and the zones' means are added. Months in which a zone has
    less than half of its hours are left out. A source has one row per month, so each projection is a small task.
    """
    hours = silver_energy.groupBy("bidding_zone", F.year("time").alias("year"), F.month("time").alias("month")).agg(F.count("*").alias("hours"))
    full = hours.withColumn("first", F.make_date("year", "month", F.lit(1))).filter(F.col("hours") >= 12 * F.dayofmonth(F.last_day("first")))
    monthly = (sums.join(full, ["bidding_zone", "year", "month"]).groupBy("name", F.col("first").alias("month"))
               .agg(F.sum(F.coalesce("value", F.lit(0)) / F.col("hours")).alias("mean_mw")))
    ahead = monthly.groupBy("name").applyInPandas(project_year, OUTLOOK_SCHEMA)
    total = F.sum("projected_mwh").over(Window.partitionBy("month"))
    return ahead.select("name", "month", "projected_mwh", "lower_mwh", "upper_mwh", F.when(total != 0, F.col("projected_mwh") / total).alias("share"),
                        "year_before_mwh", F.when(~F.isnan("trend_mwh_per_year"), F.col("trend_mwh_per_year")).alias("trend_mwh_per_year"), "months_used")
