import os

import pytest
from gridlake.sources.tables import correct_by_month

TABLES = ["weather_obs", "weather_revisions", "grid_hourly", "grid_revisions", "city_ref"]


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_only_changed_months_are_written(spark, tmp_path):
    location, schema = str(tmp_path / "fact"), "id string, value double, month_key int"
    correct_by_month(spark, location, spark.createDataFrame([("a", 1.0, 201501), ("b", None, 201501), ("c", 3.0, 201502)], schema), ["id"], "month_key")

    def files():
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "fact").rglob("*.parquet")}
    old = files()
    rows = spark.createDataFrame([("a", 1.0, 201501), ("b", None, 201501), ("c", None, 201502), ("d", 4.0, 201502)], schema)
    got = correct_by_month(spark, location, rows, ["id"], "month_key").collect()
    assert sorted(tuple(r) for r in got) == [(201501, 2, 2, 0, 0), (201502, 1, 2, 1, 1)]
    assert {p for p in old if "201501" in p} == {p for p in files() if "201501" in p} and spark.read.parquet(location).count() == 4
    assert correct_by_month(spark, location, rows.limit(0), ["id"], "month_key").collect() == []
