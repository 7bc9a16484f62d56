import datetime as dt

from pyspark.sql import functions as F

from gridlake.functions.keys import composite_key, surrogate_key
from gridlake.functions.numeric import decimal_value, shortest_text, truncated_int
from gridlake.functions.timefmt import calendar_columns, key_text, parse_hour
from gridlake.operators.contracts import SchemaError, exact_layout, prefix_layout, sanitize_columns, sanitized_name

import pytest


def test_parse_hour_accepts_only_offset_form(spark):
    rows = [("2016-03-27 03:00:00+02:00",), ("06/05/2016 17:00",), ("",), (None,), ("2016-13-01 00:00:00+01:00",),
            ("2016-03-27 03:00:00",), ("2016-02-30 03:00:00+01:00",)]
    out = spark.createDataFrame(rows, "s string").select(parse_hour("s").alias("t")).collect()
    assert out[0].t == dt.datetime(2016, 3, 27, 1, 0)
    assert all(r.t is None for r in out[1:])


def test_parse_hour_reads_plain_text_as_the_formatter_does(spark):
    texts = ["2015-01-01 01:00:00+01:00", "2015-12-31 23:59:59-09:30", "2016-02-29 00:00:00+17:59", "2015-02-29 00:00:00+01:00",
             "1582-10-10 00:00:00+00:00", "0000-01-01 00:00:00+00:00", "2015-01-01 24:00:00+01:00", "2015-01-01 01:60:00+01:00",
             "2015-01-01 01:00:00+18:00", "2015-01-01 01:00:00+18:30", "2015-01-01 01:00:00+01:60", "2015-01-01 01:00:00Z",
             "2015-01-01T01:00:00+01:00", " 2015-01-01 01:00:00+01:00", "2015-01-01 01:00:00+01:00\n", "2015-00-01 01:00:00-00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    slow = F.try_to_timestamp("s", F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    assert df.filter(~F.unix_micros(parse_hour("s")).eqNullSafe(F.unix_micros(slow))).collect() == []


def test_time_key_hash_matches_known_value(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 1, 1, 0, 0),)], "t timestamp")
    h = df.select(surrogate_key(key_text("t")).alias("h")).first().h
    assert h == "ec23b18ccc7dfbc38cff29d47a9a2c8232fea8aa633f87b1064a2031d559eeea"


def test_composite_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    got = df.select(composite_key("x", "y", "z").alias("k")).first().k
    want = df.select(F.sha2(F.lit("a_b"), 256).alias("k")).first().k
    assert got == want


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 5, 0),), (dt.datetime(2016, 3, 21, 0, 0),),
                                (dt.datetime(2016, 12, 21, 0, 0),), (dt.datetime(2016, 9, 21, 0, 0),)], "time timestamp")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns().items()]).collect()
    assert rows[0].week_number_of_month == 53 and rows[0].day_month_year == "3-1-2016"
    assert rows[0].week_day == 1 and rows[0].season == "winter" and rows[0].hour == 5
    assert [r.season for r in rows[1:]] == ["spring", "winter", "autumn"]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("447.0",), (" 298 ",), ("n/a",), ("1,204.5",), ("Unknown",), (None,), ("-3.7",)],
                               "s string")
    got = [r.v for r in df.select(truncated_int(F.col("s"), is_text=True).alias("v")).collect()]
    assert got == [447, 298, None, None, None, None, -3]
    assert df.select(decimal_value(F.col("s")).alias("v")).collect()[6].v == -3.7


def test_shortest_text(spark):
    df = spark.createDataFrame([(40.0,), (37.362554,), (2424866.0,), (0.0005,), (-0.000123,), (-8.0,)], "x double")
    got = [r.t for r in df.select(shortest_text(F.col("x")).alias("t")).collect()]
    assert got == ["40", "37.362554", "2424866", "0.0005", "-0.000123", "-8"]


def test_schema_layouts():
    assert exact_layout(["a", "b"], ["a", "b"]).valid
    v = exact_layout(["b", "a"], ["a", "b"])
    assert not v.valid and v.missing == [] and v.extra == []
    v = prefix_layout(["time", "bidding_zone", "x"], ["time", "bidding_zone"], "generation_")
    assert not v.valid and v.extra == ["x"]
    assert prefix_layout(["time", "generation_a"], ["time"], "generation_").valid
    assert not prefix_layout(["time"], ["time"], "generation_").valid


def test_sanitize(spark):
    assert sanitized_name("generation fossil (oil)=x;") == "generation_fossil_oilx"
    assert sanitized_name("a-b/c.d") == "a-b/c.d"
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(SchemaError):
        sanitize_columns(df)
