import datetime as dt

from gridlake.config import GRID_COLUMNS, GRID_TYPES, WEATHER_COLUMNS, WEATHER_TYPES
from gridlake.operators.cleaning import _of_repeated_keys, clean_energy, clean_weather, lower_median_fills, merged_weather
from gridlake.operators.dedup import merge_by_key, repeated_hashes, split_by_keys
from gridlake.sources.raw import struct_of
from gridlake.sources.tables import read_partitioned, upsert_by_month


def weather_row(t, city, temp=280.0, pressure=1010, wind=2.0, **kw):
    base = dict(dt_iso=t, city_name=city, temp=temp, temp_min=temp - 1, temp_max=temp + 1, pressure=pressure,
                humidity=50, wind_speed=wind, wind_deg=90, rain_1h=0.0, rain_3h=0.0, snow_3h=0.0, clouds_all=10,
                weather_id=800, weather_main="clear", weather_description="sky is clear", weather_icon="01d")
    base.update(kw)
    return tuple(base[c] for c in WEATHER_COLUMNS)


def weather_df(spark, rows):
    return spark.createDataFrame(rows, struct_of(WEATHER_TYPES, WEATHER_COLUMNS))


def test_clean_weather_rules(spark):
    rows = [
        weather_row("2015-01-01 01:00:00+01:00", "A"),
        weather_row("2015-01-01 01:00:00+01:00", "A"),               # exact repeat
        weather_row("2015-01-01 00:00:00Z", "A", temp=281.0),       # same instant, other text
        weather_row("2015-01-01 02:00:00+01:00", "A", pressure=0),  # impossible pressure
        weather_row("2015-01-01 03:00:00+01:00", "A", wind=70.0),   # 252 km/h
        weather_row("2015-01-01 04:00:00+01:00", "A", pressure=None),
        weather_row("01/01/2015 05:00", "A"),                       # unreadable time
        weather_row(None, "A"),
        weather_row("2015-01-01 01:00:00+01:00", " B", wind=68.88),  # 247.968 km/h passes
    ]
    cleaned = clean_weather(weather_df(spark, rows))
    silver = cleaned.silver.collect()
    keys = {(r.time, r.city_name) for r in silver}
    assert keys == {(dt.datetime(2015, 1, 1, 0, 0), "A"), (dt.datetime(2015, 1, 1, 0, 0), " B")}
    a = [r for r in silver if r.city_name == "A"][0]
    assert abs(a.temp - (280.0 - 273.15)) < 1e-9 or abs(a.temp - (281.0 - 273.15)) < 1e-9
    assert abs(a.wind_speed - 7.2) < 1e-9
    reasons = sorted(r.reason for r in cleaned.rejects.collect())
    assert reasons == sorted(["exact_repeat", "duplicate_key", "pressure_range", "wind_range", "pressure_range",
                              "unreadable_time", "unreadable_time"])
    assert len(silver) + len(reasons) == len(rows)
    assert "weather_id" not in cleaned.silver.columns and "weather_icon" not in cleaned.silver.columns


def grid_row(t, zone, **kw):
    base = {c: 1.0 for c in GRID_COLUMNS}
    base.update(time=t, bidding_zone=zone, generation_hydro_pumped_storage_aggregated=None,
                forecast_wind_offshore_eday_ahead=None)
    base.update(kw)
    return tuple(base[c] for c in GRID_COLUMNS)


def test_clean_energy_lower_median_per_zone(spark):
    rows = [grid_row(f"2015-01-01 0{h}:00:00+00:00", "Z", generation_biomass=float(v))
            for h, v in enumerate([1, 2, 3, 4])]
    rows += [grid_row("2015-01-01 05:00:00+00:00", "Z", generation_biomass=None),
             grid_row("2015-01-01 06:00:00+00:00", "Z", generation_fossil_brown_coal_or_lignite=None),
             grid_row("2015-01-01 00:00:00+00:00", "Y", generation_biomass=None)]
    df = spark.createDataFrame(rows, struct_of(GRID_TYPES, GRID_COLUMNS))
    cleaned = clean_energy(df)
    silver = {(r.bidding_zone, r.time.hour): r for r in cleaned.silver.collect()}
    assert silver[("Z", 5)].generation_biomass == 2.0     # lower median of 1, 2, 3, 4
    assert silver[("Y", 0)].generation_biomass is None    # zone without values stays null
    assert ("Z", 6) not in silver
    assert silver[("Z", 0)].generation_hydro_pumped_storage_aggregated == "Unknown"
    assert [r.reason for r in cleaned.rejects.collect()] == ["null_lignite"]


def test_lower_median_exact_and_approx(spark):
    df = spark.createDataFrame([("k", float(v)) for v in [5, 1, 4, 2, 3, 6]], "g string, v double")
    exact = lower_median_fills(df, "g", ["v"]).first().v
    approx = lower_median_fills(df, "g", ["v"], exact=False).first().v
    assert exact == 3.0 and approx == 3.0


def test_upsert_by_month_is_idempotent(spark, tmp_path):
    target = spark.createDataFrame([(dt.datetime(2015, 1, 1), "a", 1.0), (dt.datetime(2015, 2, 1), "a", 2.0),
                                    (dt.datetime(2015, 3, 1), "a", 3.0)], "time timestamp, k string, v double")
    batch = spark.createDataFrame([(dt.datetime(2015, 2, 1), "a", 20.0), (dt.datetime(2015, 2, 2), "a", 21.0)],
                                  "time timestamp, k string, v double")
    loc = str(tmp_path / "t")
    upsert_by_month(spark, loc, target, ["time", "k"])
    upsert_by_month(spark, loc, batch, ["time", "k"])
    first = sorted(read_partitioned(spark, loc, target.columns).collect())
    upsert_by_month(spark, loc, batch, ["time", "k"])
    second = sorted(read_partitioned(spark, loc, target.columns).collect())
    assert first == second
    assert [r.v for r in first] == [1.0, 20.0, 21.0, 3.0]
    assert sorted(merge_by_key(target, batch, ["time", "k"]).collect()) == first


def test_empty_first_delivery_does_not_break_the_next(spark, tmp_path):
    from gridlake.sources.tables import append_new_keys, read_if_exists
    rows = spark.createDataFrame([(dt.datetime(2015, 1, 1), "a", 1)], "time timestamp, k string, v int")
    loc, facts = str(tmp_path / "silver"), str(tmp_path / "facts")
    upsert_by_month(spark, loc, rows.limit(0), ["time", "k"])
    assert read_if_exists(spark, loc) is None
    upsert_by_month(spark, loc, rows, ["time", "k"])
    assert read_partitioned(spark, loc, rows.columns).count() == 1
    assert append_new_keys(spark, facts, rows.limit(0), ["time"], "k") == (0, 0)
    assert append_new_keys(spark, facts, rows, ["time"], "k") == (1, 1)
    assert [p.name for p in tmp_path.iterdir() if "staging" in p.name] == []


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = spark.createDataFrame([("A", 1, "x"), ("A", 1, "y"), ("A", 2, "x"), ("B", 1, "x"), ("B", 3, "z"), ("B", 3, "z")],
                                 "city string, hour int, reading string")
    found = sorted(tuple(r) for r in _of_repeated_keys(rows, ["city", "hour"]).select(*rows.columns).collect())
    assert found == [("A", 1, "x"), ("A", 1, "y"), ("B", 3, "z"), ("B", 3, "z")]


def test_rows_of_single_keys_need_no_comparison(spark):
    rows = spark.range(10_000).selectExpr("id", "id % 9990 AS k")
    repeated, single = split_by_keys(rows, ["k"], repeated_hashes(rows, ["k"]))
    found = {r.k for r in repeated.collect()}
    assert found >= set(range(10)) and len(found) < 50
    assert repeated.count() + single.count() == 10_000 and single.filter("k < 10").count() == 0


def test_merged_weather_equals_cleaning_then_merging(spark):
    hour = "2015-01-01 0{}:00:00+01:00".format
    base = weather_df(spark, [weather_row(hour(h), c) for h in range(1, 9) for c in "AB"] + [
        weather_row(hour(1), "A", temp=270.0), weather_row("2015-01-01 03:00:00+02:00", "B", temp=260.0), weather_row(None, "A"),
        weather_row(hour(5), "A", pressure=0)])
    # The re-delivery repeats a key, revises some, adds one, and has one that fails the range check.
    batch = weather_df(spark, [weather_row(hour(3), "A", temp=290.0), weather_row(hour(3), "A", temp=285.0),
                               weather_row(hour(1), "A", temp=291.0), weather_row(hour(9), "A"), weather_row(hour(4), "B", pressure=0)])
    want = merge_by_key(clean_weather(base).silver, clean_weather(batch).silver, ["time", "city_name"])
    got = merged_weather(base, batch)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() == 16
