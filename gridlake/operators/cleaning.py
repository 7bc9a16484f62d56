"""Silver cleaning of the weather and grid feeds.

Each cleaner returns the silver rows and the removed rows, every removed row
labelled with the first reason that applies: an unreadable time, an exact
repeat of another row, another row of a key that keeps one, then the feed's
own rules. Removed rows plus silver rows always equal the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.config import (
    GRID_MEDIAN_FILL, GRID_PRESENCE_COLUMN, GRID_TEXT_COLUMNS, KELVIN_OFFSET, MS_TO_KMH,
    PRESSURE_BOUNDS, TEXT_PLACEHOLDER, WIND_KMH_BOUNDS,
)
from gridlake.functions.timefmt import parse_hour
from gridlake.operators.dedup import keep_one_per_key, merge_by_key, repeated_hashes, split_by_keys

SILVER_WEATHER_COLUMNS = [
    "time", "city_name", "temp", "temp_min", "temp_max", "pressure", "humidity", "wind_speed",
    "wind_deg", "rain_1h", "rain_3h", "snow_3h", "clouds_all", "weather_main", "weather_description",
]

WEATHER_REASONS = ["unreadable_time", "exact_repeat", "duplicate_key", "pressure_range", "wind_range"]
ENERGY_REASONS = ["unreadable_time", "exact_repeat", "duplicate_key", "null_lignite"]


@dataclass
class Cleaned:
    silver: DataFrame
    rejects: DataFrame   # raw columns plus 'reason'


def _between(c: Column, lo: float, hi: float) -> Column:
    """Inclusive bounds where null fails."""
    return F.coalesce(c.between(lo, hi), F.lit(False))


def _readable(raw: DataFrame, time_text: str) -> DataFrame:
    """Rows whose time text parses; the explicit null check is pushed down to the scan."""
    return (raw.filter(F.col(time_text).isNotNull())
            .withColumn("_time", parse_hour(time_text)).filter(F.col("_time").isNotNull()))


def _unreadable(raw: DataFrame, time_text: str) -> DataFrame:
    return raw.filter(parse_hour(time_text).isNull()).withColumn("reason", F.lit("unreadable_time"))


def _of_repeated_keys(readable: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key more than one row has, told by the key's hash.

    Few keys are repeated, so their hashes are usually broadcast, and whole rows are compared for them alone.
    """
    hashed = readable.withColumn("_key_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_key_hash").agg(F.count("*").alias("_n")).filter("_n > 1").select("_key_hash")
    return hashed.join(repeated, "_key_hash", "left_semi").drop("_key_hash")


def _dedup_rejects(readable: DataFrame, keys: list[str], raw_cols: list[str]) -> DataFrame:
    """Label every readable row that the dedup removes, without gathering a key in one task.

    Only rows of repeated keys can be removed. Identical rows form a group;
    its first row (smallest row id, which the deterministic scan reproduces on
    retry) stands for it and the others are exact repeats. A group's first row
    is kept if it equals the key's survivor, else it is a duplicate of the key.
    The group minimum is combined map-side and both joins have one row per key
    or group on the build side, so a hot key or a huge group of copies is split
    by adaptive skew handling instead of landing in one task.
    """
    row = _row_struct(raw_cols)
    rows = _of_repeated_keys(readable.withColumn("_rid", F.monotonically_increasing_id()), keys)
    with_id = rows.withColumn("_row", row)
    first = with_id.groupBy(*keys, "_row").agg(F.min("_rid").alias("_first"))
    kept = keep_one_per_key(rows.drop("_rid"), keys, raw_cols).select(*keys, row.alias("_kept"))
    labelled = with_id.select(*keys, "_rid", "_row").join(first, keys + ["_row"]).join(kept, keys)
    reason = (F.when(F.col("_rid") != F.col("_first"), "exact_repeat")
              .when(~F.col("_row").eqNullSafe(F.col("_kept")), "duplicate_key"))
    return (labelled.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*[F.col("_row")[c].alias(c) for c in raw_cols], "reason"))


def _row_struct(columns: list[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in columns])


def weather_units(df: DataFrame) -> DataFrame:
    """Kelvin to Celsius on the temperatures, m/s to km/h on wind speed, unrounded."""
    return df.withColumns({
        "temp": F.col("temp") - KELVIN_OFFSET,
        "temp_min": F.col("temp_min") - KELVIN_OFFSET,
        "temp_max": F.col("temp_max") - KELVIN_OFFSET,
        "wind_speed": F.col("wind_speed") * MS_TO_KMH,
    })


def _silver_weather(survivors: DataFrame) -> DataFrame:
    """Converted rows whose pressure and wind are in range."""
    kept = weather_units(survivors)
    in_range = _between(F.col("pressure"), *PRESSURE_BOUNDS) & _between(F.col("wind_speed"), *WIND_KMH_BOUNDS)
    return kept.filter(in_range).withColumn("time", F.col("_time")).select(*SILVER_WEATHER_COLUMNS)


def clean_weather(raw: DataFrame) -> Cleaned:
    """Raw weather to silver: one row per (time, city_name), converted and range-checked.

    The survivor of a key is chosen before the range checks, so a key whose
    survivor fails is dropped even when another of its rows would pass. Only
    rows of repeated keys are sorted and shuffled for that choice.
    """
    raw_cols, keys = raw.columns, ["_time", "city_name"]
    readable = _readable(raw, "dt_iso")
    repeated, single = split_by_keys(readable, keys, repeated_hashes(readable, keys))
    survivors = single.unionByName(keep_one_per_key(repeated, keys, raw_cols))
    pressure_ok = _between(F.col("pressure"), *PRESSURE_BOUNDS)
    range_rejects = (survivors
                     .withColumn("_wind_kmh", F.col("wind_speed") * MS_TO_KMH)
                     .filter(~(pressure_ok & _between(F.col("_wind_kmh"), *WIND_KMH_BOUNDS)))
                     .select(*[F.col(f"`{c}`") for c in raw_cols],
                             F.when(~pressure_ok, "pressure_range").otherwise("wind_range").alias("reason")))
    rejects = (_unreadable(raw, "dt_iso")
               .unionByName(_dedup_rejects(readable, keys, raw_cols))
               .unionByName(range_rejects))
    return Cleaned(_silver_weather(survivors), rejects)


def merged_weather(raw: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Silver weather of a feed with its much smaller re-delivery upserted, each cleaned as ``clean_weather`` does.

    Rows whose key is neither repeated nor delivered again are kept where they are, in one pass; only the others
    are sorted, shuffled and compared.
    """
    keys, silver_keys = ["_time", "city_name"], ["time", "city_name"]
    readable = _readable(raw, "dt_iso")
    batch = _silver_weather(keep_one_per_key(_readable(redelivered, "dt_iso"), keys, redelivered.columns))
    compared = repeated_hashes(readable, keys).unionByName(batch.select(F.xxhash64(*silver_keys).alias("_hash")))
    maybe, single = split_by_keys(readable, keys, compared)
    chosen = _silver_weather(keep_one_per_key(maybe, keys, raw.columns))
    return merge_by_key(chosen, batch, silver_keys).unionByName(_silver_weather(single))


def lower_median_fills(df: DataFrame, by: str, columns: list[str], exact: bool = True,
                       accuracy: int = 100) -> DataFrame:
    """One row per ``by`` value with the lower median of each column.

    The exact form is the smallest observed v with at least half of the
    non-null values <= v. The approximate form keeps the rank within
    1/accuracy of n and merges sketches map-side, for unbounded groups.
    """
    if exact:
        aggs = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(c) for c in columns]
    else:
        aggs = [F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]
    return df.groupBy(by).agg(*aggs)


def fill_with_zone_medians(df: DataFrame, by: str, columns: list[str], exact: bool = True,
                           accuracy: int = 100) -> DataFrame:
    """Replace nulls with the group's lower median, computed as a window over the group.

    The window avoids a second pass over the rows and a join back; a zone
    holds at most one row per hour of the span, so its window is bounded.
    """
    w = Window.partitionBy(by)
    if exact:
        med = {c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").over(w) for c in columns}
    else:
        med = {c: F.percentile_approx(c, 0.5, accuracy).over(w) for c in columns}
    return df.withColumns({c: F.coalesce(F.col(c), m) for c, m in med.items()})


def grid_survivors(raw: DataFrame) -> DataFrame:
    """Grid rows kept before gap filling: readable time, one row per key, lignite present."""
    survivors = keep_one_per_key(_readable(raw, "time"), ["_time", "bidding_zone"], raw.columns)
    return survivors.filter(F.col(GRID_PRESENCE_COLUMN).isNotNull())


def clean_energy(raw: DataFrame, exact_medians: bool = True) -> Cleaned:
    """Raw grid to silver: one row per (time, bidding_zone), empty rows dropped, gaps filled.

    Medians are taken per bidding zone over the rows that survive the dedup
    and the drop, and the two text columns get a placeholder for null.
    """
    raw_cols = raw.columns
    readable = _readable(raw, "time")
    survivors = keep_one_per_key(readable, ["_time", "bidding_zone"], raw_cols)
    present = survivors.filter(F.col(GRID_PRESENCE_COLUMN).isNotNull()) \
                       .withColumn("time", F.col("_time")).select(*raw_cols)
    filled = fill_with_zone_medians(present, "bidding_zone", GRID_MEDIAN_FILL, exact=exact_medians)
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(TEXT_PLACEHOLDER))
                                 for c in GRID_TEXT_COLUMNS if c in raw_cols})
    silver = filled.select(*raw_cols)
    lignite_rejects = (survivors.filter(F.col(GRID_PRESENCE_COLUMN).isNull())
                       .select(*[F.col(f"`{c}`") for c in raw_cols], F.lit("null_lignite").alias("reason")))
    rejects = (_unreadable(raw, "time")
               .unionByName(_dedup_rejects(readable, ["_time", "bidding_zone"], raw_cols))
               .unionByName(lignite_rejects))
    return Cleaned(silver, rejects)
