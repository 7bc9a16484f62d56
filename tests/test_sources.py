import json

import pytest

from gridlake.config import WEATHER_COLUMNS
from gridlake.operators.contracts import SchemaError
from gridlake.sources.raw import read_city_lookup, read_weather_feed
from gridlake.sources.tables import read_if_exists, write_single_csv


def test_csv_feed_checked_and_typed(spark, tmp_path):
    header = ",".join(WEATHER_COLUMNS)
    row = "2015-01-01 01:00:00+01:00,A,280.1,279,281,1010,50,2.5,90,0,0,0,10,800,clear,sky,01d"
    good = tmp_path / "good.csv"
    good.write_text(header + "\n" + row + "\n")
    df = read_weather_feed(spark, str(good), fmt="csv")
    r = df.first()
    assert r.temp == 280.1 and r.pressure == 1010 and dict(df.dtypes)["pressure"] == "bigint"
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(WEATHER_COLUMNS[:-1]) + "\n" + row.rsplit(",", 1)[0] + "\n")
    with pytest.raises(Exception):
        read_weather_feed(spark, str(bad), fmt="csv").collect()


def test_parquet_feed_with_wrong_layout_fails(spark, tmp_path):
    df = spark.createDataFrame([("x", "y")], "dt_iso string, city string")
    df.write.parquet(str(tmp_path / "w"))
    with pytest.raises(SchemaError):
        read_weather_feed(spark, str(tmp_path / "w"))


def test_nested_json_lookup(spark, tmp_path):
    doc = [{"city_name": " Casvala", "bidding_zone": "BZ-1",
            "attrs": {"latitude": 37.3, "longitude": -0.05, "province_population": 2424866}},
           {"city_name": "Sarvala", "bidding_zone": "BZ-1", "attrs": None}]
    path = tmp_path / "cities.json"
    path.write_text(json.dumps(doc))
    rows = {r.city_name: r for r in read_city_lookup(spark, str(path), fmt="json").collect()}
    assert rows[" Casvala"].attrs.province_population == 2424866 and rows["Sarvala"].attrs is None


def test_report_round_trip_and_missing_table(spark, tmp_path):
    report = spark.createDataFrame([(3, "-", 7)], "duplicates bigint, sep string, total_rows bigint")
    loc = str(tmp_path / "report")
    write_single_csv(report, loc)
    back = write_single_csv(report, loc).collect()
    assert back == report.collect()
    assert len([p for p in (tmp_path / "report").iterdir() if p.name.endswith(".csv")]) == 1
    assert read_if_exists(spark, str(tmp_path / "absent")) is None


def test_lookup_document_with_map_and_keywords(spark, tmp_path):
    from gridlake.sources.raw import city_lookup_from_map, keywords_from_document
    # A made-up lookup document: cities keyed by name, and a keyword list.
    doc = {"cities": {" Barcelona": {"latitude": 41.38, "longitude": 2.17, "province_population": 5500000,
                                      "bidding_zone": "BZ-1"},
                      "Madrid": {"latitude": 40.4, "longitude": -3.7, "province_population": None,
                                 "bidding_zone": "BZ-1"}},
           "renewable_keywords": ["biomass", "hydro", "wind"]}
    path = tmp_path / "doc.json"
    path.write_text(json.dumps(doc))
    schema = ("cities map<string, struct<latitude double, longitude double, province_population bigint, "
              "bidding_zone string>>, renewable_keywords array<string>")
    frame = spark.read.json(str(path), schema=schema, multiLine=True)
    cities = {r.city_name: r for r in city_lookup_from_map(frame).collect()}
    assert cities[" Barcelona"].attrs.province_population == 5500000 and cities["Madrid"].bidding_zone == "BZ-1"
    assert keywords_from_document(frame) == ["biomass", "hydro", "wind"]
