import pytest

from gridlake.config import WEATHER_COLUMNS, WEATHER_TYPES
from gridlake.operators.contracts import SchemaError
from gridlake.sources.delivery import UNFIT, content_figures, ingest_deliveries


def test_figures_of_each_column(spark):
    table = spark.createDataFrame([("é\n", 1.5, 2), ("", None, 3), (None, None, None)], "t string, d double, n bigint")
    assert [tuple(r) for r in content_figures(table).collect()] == [("t", 3, 2, 2, None), ("d", 3, 1, None, 1.5), ("n", 3, 2, None, 5.0)]
    assert [tuple(r)[1:] for r in content_figures(table.limit(0)).collect()] == [(0, 0, 0, None), (0, 0, None, None), (0, 0, None, None)]


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Made-up deliveries with deliberately broken lines.
    good = '2015-01-01 01:00:00+01:00," A ""x"", \\ é\n",280.1,279,281,1010,50,2.5,90,0,0,0,10,800,clear,"",01d'
    lines = [",".join(WEATHER_COLUMNS), good, good, good.replace("1010", "high"), "x,y", good.replace("280.1", "")]
    (tmp_path / "weather.csv").write_text("\n".join(lines) + "\n")
    got = ingest_deliveries(spark, {"weather": str(tmp_path / "weather.csv")}, str(tmp_path / "store"))["weather"]
    assert got.dtypes == [(c, WEATHER_TYPES[c]) for c in WEATHER_COLUMNS]
    rows = got.collect()
    assert len(rows) == 3 and rows[0].city_name == ' A "x", \\ é\n' and rows[0].weather_description == ""
    assert sorted(r.temp is None for r in rows) == [False, False, True]
    assert len([r[UNFIT] for r in spark.read.parquet(str(tmp_path / "store/unfit_weather")).collect()]) == 2


def test_a_wrong_header_stops_the_load(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(",".join(WEATHER_COLUMNS) + "\n")
    (tmp_path / "grid.csv").write_text("time,bidding_zone,generation solar\n")
    with pytest.raises(SchemaError):
        ingest_deliveries(spark, {"weather": str(tmp_path / "weather.csv"), "grid": str(tmp_path / "grid.csv")}, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
