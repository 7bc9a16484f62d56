import datetime as dt
import math

from gridlake.plans import features as fe


def series(spark, hours, zone="Z"):
    rows = [(zone, dt.datetime(2015, 1, 1) + dt.timedelta(hours=h), float(100 + h), float(h), float(10 * h))
            for h in hours]
    return spark.createDataFrame(rows, "bidding_zone string, time timestamp, total_load_actual double, "
                                       "price_actual double, total_renewable_generation double")


def test_lag_by_clock_time(spark):
    out = {r.time.hour: r for r in fe.lag_features(series(spark, [0, 1, 3])).collect()}
    assert out[1].load_lag_1 == 100.0
    assert out[3].load_lag_1 is None


def test_horizon_targets_and_moving_average(spark):
    s = series(spark, [0, 1, 2, 4, 30])
    h = {r.time: r for r in fe.horizon_targets(s).collect()}
    t0 = dt.datetime(2015, 1, 1)
    assert h[t0].load_1 == 101.0 and h[t0].load_3 is None and h[t0].load_4 == 104.0
    ma = {r.time: r for r in fe.moving_average(s).collect()}
    assert ma[t0 + dt.timedelta(hours=4)].rows_in_window == 4
    assert ma[t0 + dt.timedelta(hours=30)].rows_in_window == 1   # hours 6..30 hold only itself


def test_vector_wind_north(spark):
    rows = [("Z", dt.datetime(2015, 1, 1), 10.0, 350), ("Z", dt.datetime(2015, 1, 1), 10.0, 10)]
    df = spark.createDataFrame(rows, "bidding_zone string, time timestamp, wind_speed double, wind_deg bigint")
    for c in fe.ZONE_MEAN_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, df.wind_speed * 0)
    r = fe.vector_wind_mean(fe.zone_hour_weather(df)).first()
    deg = r.wind_deg_vector
    assert min(deg, 360 - deg) < 1e-6
    assert abs(r.wind_speed_vector - 10 * math.cos(math.radians(10))) < 1e-9


def test_chronological_split_gap(spark):
    rows = [("Z", dt.datetime(2015, 1, 1) + dt.timedelta(hours=h)) for h in range(100)]
    df = spark.createDataFrame(rows, "bidding_zone string, time timestamp")
    out = {r.time: r.split for r in fe.chronological_split(df).collect()}
    t = lambda h: dt.datetime(2015, 1, 1) + dt.timedelta(hours=h)
    assert out[t(63)] == "train" and t(64) not in out and t(69) not in out and out[t(70)] == "validation"
    assert t(79) not in out and out[t(85)] == "test" and len(out) == 100 - 12


def test_standard_scale_train_mean_zero(spark):
    rows = [("Z", dt.datetime(2015, 1, 1) + dt.timedelta(hours=h), "train" if h < 8 else "test", float(h))
            for h in range(10)]
    df = spark.createDataFrame(rows, "bidding_zone string, time timestamp, split string, temp double")
    out = fe.standard_scale(df, ["temp"]).collect()
    train = [r.temp for r in out if r.split == "train"]
    assert abs(sum(train)) < 1e-9


def test_split_boundary_is_exact_for_ninety_hours(spark):
    from gridlake.plans.features import split_boundaries
    hours = spark.range(90).selectExpr("timestamp_seconds(id * 3600) as time")
    row = split_boundaries(hours).selectExpr("unix_seconds(t_a) div 3600 as a", "unix_seconds(t_b) div 3600 as b").first()
    assert (row.a, row.b) == (63, 76)


def test_quantiles_of_a_column_of_one_value(spark):
    from gridlake.operators.stats import exact_lower_quantiles
    rows = spark.range(1000).selectExpr("0.0 as flat", "cast(id as double) as id")
    got = {(r.column_name, r.p): r.value for r in exact_lower_quantiles(rows, ["flat", "id"], [0.25, 0.5]).collect()}
    assert got == {("flat", 0.25): 0.0, ("flat", 0.5): 0.0, ("id", 0.25): 249.0, ("id", 0.5): 499.0}
