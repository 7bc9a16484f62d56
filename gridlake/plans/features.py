"""Time-series features over the hourly model table.

The model table is silver energy per zone joined with the zone's averaged
weather for the same hour. Per-zone series are windowed by clock time with
range frames on epoch seconds, so a missing hour is never replaced by an
earlier row. A zone holds at most one row per hour of the span, which bounds
every window partition regardless of how many zones there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.config import GRID_TEXT_COLUMNS, OPERATOR_FORECASTS, RENEWABLE_SUM_COLUMNS
from gridlake.functions.numeric import decimal_value
from gridlake.functions.timefmt import epoch_seconds
from gridlake.operators.joins import trimmed_lookup

HOUR = 3600
ZONE_MEAN_COLUMNS = ["temp", "temp_min", "temp_max", "pressure", "humidity", "wind_speed", "rain_1h", "rain_3h",
                     "snow_3h", "clouds_all"]


def weather_with_zone(silver_weather: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver weather rows tagged with the zone of their city; unmatched cities are left out."""
    return trimmed_lookup(silver_weather, lookup.select("city_name", "bidding_zone"), how="inner")


def zone_hour_weather(zoned: DataFrame) -> DataFrame:
    """Zone means and the vector wind mean per (zone, hour), from one aggregation."""
    usable = F.col("wind_speed").isNotNull() & F.col("wind_deg").isNotNull()
    rad = F.radians("wind_deg")
    agg = zoned.groupBy("bidding_zone", "time").agg(
        *[F.avg(c).alias(c) for c in ZONE_MEAN_COLUMNS],
        F.count(F.lit(1)).alias("cities"),
        F.avg(F.when(usable, F.col("wind_speed") * F.sin(rad))).alias("_u"),
        F.avg(F.when(usable, F.col("wind_speed") * F.cos(rad))).alias("_v"),
        F.count(F.when(usable, 1)).alias("readings"))
    deg = F.pmod(F.degrees(F.atan2("_u", "_v")), F.lit(360.0))
    return agg.withColumns({
        "wind_speed_vector": F.sqrt(F.col("_u") * F.col("_u") + F.col("_v") * F.col("_v")),
        "wind_deg_vector": F.when((F.col("_u") != 0) | (F.col("_v") != 0), deg),
    }).drop("_u", "_v")


def zone_weather_average(zone_hours: DataFrame) -> DataFrame:
    return zone_hours.select("bidding_zone", "time", *ZONE_MEAN_COLUMNS, "cities")


def vector_wind_mean(zone_hours: DataFrame) -> DataFrame:
    return zone_hours.filter(F.col("readings") > 0).select(
        "bidding_zone", "time", "wind_speed_vector", "wind_deg_vector", "readings")


def numeric_energy_columns(silver_energy: DataFrame) -> list[str]:
    return [c for c in silver_energy.columns if c not in ("time", "bidding_zone") and c not in GRID_TEXT_COLUMNS]


def model_table(silver_energy: DataFrame, zone_hours: DataFrame) -> DataFrame:
    """Silver energy joined with the zone's averaged weather for the same hour (inner)."""
    energy_cols = numeric_energy_columns(silver_energy)
    weather = zone_hours.filter(F.col("readings") > 0).select(
        "bidding_zone", "time", "temp", "temp_min", "temp_max", "pressure", "humidity",
        F.col("wind_speed_vector").alias("wind_speed"), F.col("wind_deg_vector").alias("wind_deg"),
        "rain_1h", "rain_3h", "snow_3h", "clouds_all", "cities")
    return (silver_energy.select("time", "bidding_zone", *energy_cols)
            .join(weather, ["bidding_zone", "time"], "inner")
            .select("time", "bidding_zone", *energy_cols, "temp", "temp_min", "temp_max", "pressure", "humidity",
                    "wind_speed", "wind_deg", "rain_1h", "rain_3h", "snow_3h", "clouds_all", "cities"))


def model_numeric_columns(model: DataFrame) -> list[str]:
    return [c for c in model.columns if c not in ("time", "bidding_zone", "cities")]


def row_total(silver_energy: DataFrame, columns: list[str]) -> Column:
    """Row-wise sum of generation columns, null counted as 0 and text read as a number."""
    parts = [F.coalesce(decimal_value(F.col(c)) if c in GRID_TEXT_COLUMNS else F.col(c), F.lit(0.0))
             for c in columns if c in silver_energy.columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def total_renewable(silver_energy: DataFrame, columns: list[str] = RENEWABLE_SUM_COLUMNS) -> DataFrame:
    """Total of the renewable generation columns per zone-hour."""
    total = row_total(silver_energy, columns)
    return silver_energy.select("bidding_zone", "time", total.alias("total_renewable_generation"))


def drop_constant_columns(model: DataFrame) -> DataFrame:
    """Min and max of every numeric column, flagging constants and operator forecasts."""
    cols = model_numeric_columns(model)
    row = model.agg(*[F.struct(F.lit(c).alias("column_name"), F.min(c).cast("double").alias("min_value"),
                               F.max(c).cast("double").alias("max_value")) for c in cols])
    long = row.select(F.explode(F.array(*row.columns)).alias("s")).select("s.*")
    constant = F.col("min_value").isNull() | (F.col("min_value") == F.col("max_value"))
    operator = F.col("column_name").isin(OPERATOR_FORECASTS)
    return long.select("column_name", "min_value", "max_value", constant.alias("constant"),
                       operator.alias("operator_forecast"), (constant | operator).alias("dropped"))


def _series_window(keys=("bidding_zone",)) -> Window:
    return Window.partitionBy(*keys).orderBy(epoch_seconds("time"))


def with_value_at_offset(df: DataFrame, specs: dict[str, tuple[str, int]]) -> DataFrame:
    """For each output name, the column's value in the same zone exactly ``hours`` later (negative: earlier)."""
    base = _series_window()
    return df.withColumns({
        name: F.first(F.col(col)).over(base.rangeBetween(hours * HOUR, hours * HOUR)).cast("double")
        for name, (col, hours) in specs.items()})


def series_input(silver_energy: DataFrame) -> DataFrame:
    """Load, price and total renewable generation per zone-hour."""
    return silver_energy.select("bidding_zone", "time", "total_load_actual", "price_actual",
                                row_total(silver_energy, RENEWABLE_SUM_COLUMNS).alias("total_renewable_generation"))


SERIES = {"load": "total_load_actual", "price": "price_actual", "renewables": "total_renewable_generation"}


def lag_features(series: DataFrame, lags=(1, 24)) -> DataFrame:
    specs = {f"{p}_lag_{h}": (c, -h) for p, c in SERIES.items() for h in lags}
    out = with_value_at_offset(series, specs)
    names = [f"{p}_lag_{h}" for p in SERIES for h in lags]
    return out.select("bidding_zone", "time", *names)


def moving_average(series: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing means over (time - hours, time], current row included, nulls ignored."""
    w = _series_window().rangeBetween(-(hours * HOUR - 1), 0)
    return series.select("bidding_zone", "time",
                         *[F.avg(c).over(w).alias(f"{p}_ma_{hours}") for p, c in SERIES.items()],
                         F.count(F.lit(1)).over(w).alias("rows_in_window"))


def horizon_targets(series: DataFrame, horizons=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    specs = {f"{p}_{h}": (c, h) for p, c in SERIES.items() for h in horizons}
    out = with_value_at_offset(series, specs)
    return out.select("bidding_zone", "time", *[f"{p}_{h}" for p in SERIES for h in horizons])


def cyclical_columns(ts: str = "time") -> dict[str, Column]:
    """Sine and cosine of hour (period 24), weekday (7, Sunday is 1) and month (12)."""
    out = {}
    for name, value, period in (("hour", F.hour(ts), 24), ("weekday", F.dayofweek(ts), 7),
                                ("month", F.month(ts), 12)):
        angle = F.lit(2 * math.pi) * value / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def cyclical_features(df: DataFrame) -> DataFrame:
    return df.select("bidding_zone", "time", *[c.alias(n) for n, c in cyclical_columns().items()])


def event_flag_columns(heat: float = 35.0, frost: float = 0.0, storm_kmh: float = 60.0,
                       heavy_rain_mm: float = 5.0) -> dict[str, Column]:
    """1 when the event holds, 0 when not, null when its input is null."""
    return {"heat": (F.col("temp") > heat).cast("int"), "frost": (F.col("temp") < frost).cast("int"),
            "storm": (F.col("wind_speed") > storm_kmh).cast("int"),
            "heavy_rain": (F.col("rain_1h") > heavy_rain_mm).cast("int")}


def weather_event_flags(zone_weather: DataFrame, **thresholds) -> DataFrame:
    return zone_weather.select("bidding_zone", "time",
                               *[c.alias(n) for n, c in event_flag_columns(**thresholds).items()])


def split_boundaries(model: DataFrame, fractions=(0.70, 0.85)) -> DataFrame:
    """One row with the times at indexes floor(f * N) of the sorted distinct times.

    Distinct hours are bounded by the span, so numbering them in one ordered
    window is cheap; the result is a single row.
    """
    times = model.select("time").distinct()
    numbered = times.withColumn("i", F.row_number().over(Window.orderBy("time")) - 1)
    n = times.agg(F.count(F.lit(1)).alias("n"))
    # Whole percents keep the arithmetic exact: 0.70 * 90 is just below 63 in binary fractions.
    a_idx, b_idx = (F.floor(F.col("n") * round(100 * f) / 100) for f in fractions)
    return numbered.crossJoin(F.broadcast(n)).agg(
        F.max(F.when(F.col("i") == a_idx, F.col("time"))).alias("t_a"),
        F.max(F.when(F.col("i") == b_idx, F.col("time"))).alias("t_b"),
        F.first("n").alias("n"))


def chronological_split(model: DataFrame, gap_hours: int = 6, fractions=(0.70, 0.85)) -> DataFrame:
    """train / validation / test by time order, leaving out rows whose labels cross a boundary."""
    b = F.broadcast(split_boundaries(model, fractions))
    t = F.col("time")
    gap = F.expr(f"INTERVAL {gap_hours} HOURS")
    near_a = (t < F.col("t_a")) & (t >= F.col("t_a") - gap)
    near_b = (t < F.col("t_b")) & (t >= F.col("t_b") - gap)
    split = (F.when(F.col("t_a").isNull() | (t < F.col("t_a")), "train")
             .when(F.col("t_b").isNull() | (t < F.col("t_b")), "validation").otherwise("test"))
    return (model.crossJoin(b).filter(~(F.coalesce(near_a, F.lit(False)) | F.coalesce(near_b, F.lit(False))))
            .select("bidding_zone", "time", split.alias("split")))


SCALED_COLUMNS = ["temp", "wind_speed", "pressure", "humidity", "rain_1h", "clouds_all", "generation_solar",
                  "generation_wind_onshore", "total_load_actual", "price_actual"]


def train_moments(df: DataFrame, columns: list[str], split_col: str = "split") -> DataFrame:
    """One row: mean and population deviation of each column over training rows."""
    train = df.filter(F.col(split_col) == "train")
    return train.agg(*[x for c in columns for x in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))])


def standard_scale(df: DataFrame, columns: list[str] = SCALED_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / s with statistics of training rows only; null when s is 0."""
    moments = F.broadcast(train_moments(df, columns))
    scaled = df.crossJoin(moments)
    keep = keep if keep is not None else ["bidding_zone", "time", "split"]
    return scaled.select(*keep, *[
        F.when(F.col(f"_sd_{c}") != 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias(c)
        for c in columns])
