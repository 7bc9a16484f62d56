import datetime as dt

from gridlake.plans import analysis as an


def test_renewables_levels_and_ranks(spark):
    rows = [(2015, "winter", 1, True, 10), (2015, "winter", 1, False, 30), (2015, "spring", 4, True, 50),
            (2015, "spring", 4, False, None), (2016, "winter", 1, False, 0)]
    gen = spark.createDataFrame(rows, "year int, season string, month int, is_renewable boolean, value int")
    out = {(r.level, r.year, r.season, r.month): r for r in an.renewables_by_period(gen).collect()}
    assert out[(7, None, None, None)].total_generation == 90
    assert out[(3, 2015, None, None)].renewable_share == 60 / 90
    assert out[(0, 2016, "winter", 1)].renewable_share is None
    months = sorted((r.share_rank, r.year, r.month) for k, r in out.items() if k[0] == 0)
    assert months == [(1, 2015, 4), (2, 2015, 1), (3, 2016, 1)]


def test_yearly_trend_and_rankings(spark):
    rows = [("A", 2015, 0, 10), ("A", 2016, 0, 15), ("B", 2015, 1, 5), ("B", 2015, 1, None), ("C", 2016, 2, 5)]
    gen = spark.createDataFrame(rows, "name string, year int, hour int, value int")
    trend = {(r.name, r.year): r for r in an.yearly_trend(gen).collect()}
    assert trend[("A", 2016)].change == 5 and trend[("A", 2016)].pct_change == 0.5
    assert trend[("C", 2016)].previous_total is None
    under = an.underused_sources(gen, k=2).collect()
    assert [(r.rank, r.name) for r in under] == [(1, "B"), (2, "C")] and under[0].share == 5 / 35


def test_forecast_error_and_mix(spark):
    rows = [("Z", dt.datetime(2015, 1, 1, h), 10.0 + h, 12.0, 100.0, 90.0, 5.0, None, 1.0, 1.0) for h in range(3)]
    df = spark.createDataFrame(rows, "bidding_zone string, time timestamp, price_day_ahead double, price_actual double, "
                                     "total_load_forecast double, total_load_actual double, forecast_solar_day_ahead double, "
                                     "generation_solar double, forecast_wind_onshore_day_ahead double, "
                                     "generation_wind_onshore double")
    out = {r.measure: r for r in an.forecast_error(df).collect()}
    assert out["price"].n == 3 and abs(out["price"].bias - (-1.0)) < 1e-9 and abs(out["price"].mae - 1.0) < 1e-9
    assert out["solar"].n == 0 and out["solar"].bias is None


def test_city_climate_reads_its_rows_once(spark):
    from gridlake.plans.analysis import city_climate
    rows = spark.createDataFrame(
        [("A", 1.0, 10, 0, 5.0, 0.0, "rain"), ("A", 3.0, None, 0, None, 0.5, "clear"), ("A", None, 20, 3, None, None, None),
         ("A", 5.0, 30, 0, None, 1.0, None), ("B", None, None, None, None, None, None)],
        "city_name string, temp double, humidity bigint, clouds_all bigint, wind_speed double, rain_1h double, weather_main string")
    found = city_climate(rows)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert sorted(map(tuple, found.collect())) == [("A", 4, 3.0, 1.0, 5.0, 20.0, 0.75, 5.0, 1.5, "clear"),
                                                   ("B", 1, None, None, None, None, None, None, None, None)]
