import datetime as dt

from pyspark.sql import functions as F

from gridlake.config import GRID_COLUMNS, GRID_TYPES
from gridlake.plans import star
from gridlake.sources.raw import CITY_LOOKUP_SCHEMA, struct_of
from gridlake.sources.tables import append_new_keys


def silver_energy(spark, rows):
    types = {**GRID_TYPES, "time": "timestamp"}
    return spark.createDataFrame(rows, struct_of(types, GRID_COLUMNS))


def energy_row(t, zone, **kw):
    base = {c: 1.5 for c in GRID_COLUMNS}
    base.update(time=t, bidding_zone=zone, generation_hydro_pumped_storage_aggregated="Unknown",
                forecast_wind_offshore_eday_ahead="Unknown")
    base.update(kw)
    return tuple(base[c] for c in GRID_COLUMNS)


def test_dim_energy_type(spark):
    df = silver_energy(spark, [energy_row(dt.datetime(2015, 1, 1), "Z")])
    dim = {r.name: r for r in star.dim_energy_type(df).collect()}
    assert len(dim) == 20 and sum(r.is_renewable for r in dim.values()) == 11
    assert dim["Consumo de bombeo hidráulico"].is_renewable and not dim["Nuclear"].is_renewable
    want = df.select(F.sha2(F.lit("generation_biomass"), 256)).first()[0]
    assert dim["Biomasa"].energyID == want


def test_generation_fact_values_and_keys(spark):
    t = dt.datetime(2015, 1, 1, 3)
    df = silver_energy(spark, [energy_row(t, "Z", generation_hydro_pumped_storage_aggregated=" 447.9 ",
                                          generation_solar=-2.7, generation_nuclear=None)])
    fact = star.generation_rows(df).collect()
    assert len(fact) == 20
    by = {r.column_name: r for r in fact}
    assert by["generation_hydro_pumped_storage_aggregated"].value == 447
    assert by["generation_solar"].value == -2 and by["generation_nuclear"].value is None
    gid = df.select(F.sha2(F.lit("2015-01-01 03:00:00_Z_generation_solar"), 256)).first()[0]
    assert by["generation_solar"].generationID == gid


def test_dim_time_span_and_city_lookup(spark):
    w = spark.createDataFrame([(dt.datetime(2015, 1, 1, 22), " Casvala"), (dt.datetime(2015, 1, 2, 1), "Nowhere")],
                              "time timestamp, city_name string")
    e = spark.createDataFrame([(dt.datetime(2015, 1, 2, 3),)], "time timestamp")
    dim = star.dim_time(w, e).collect()
    assert [r.time.hour for r in dim] == [22, 23, 0, 1, 2, 3]
    lookup = spark.createDataFrame([("Casvala", "BZ-1", (40.0, -0.057067, 2424866))], CITY_LOOKUP_SCHEMA)
    cities = {r.city_name: r for r in star.dim_city(w, lookup).collect()}
    assert cities[" Casvala"].latitude == "40" and cities[" Casvala"].province_population == "2424866"
    assert cities[" Casvala"].bidding_zone == "BZ-1"
    assert cities["Nowhere"].latitude == "Unknown" and cities["Nowhere"].bidding_zone is None


def test_insert_only_load_with_null_keys(spark, tmp_path):
    loc = str(tmp_path / "fact")
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert append_new_keys(spark, loc, first, ["k"]) == (2, 2)
    second = spark.createDataFrame([("a", 9), (None, 9), ("b", 3)], "k string, v int")
    assert append_new_keys(spark, loc, second, ["k"]) == (1, 3)
    stored = {r.k: r.v for r in spark.read.parquet(loc).collect()}
    assert stored == {"a": 1, None: 2, "b": 3}
    assert append_new_keys(spark, loc, second, ["k"]) == (0, 3)


def test_time_keys_and_orphans(spark):
    from gridlake.operators.joins import attach_time_id, referential_orphans
    fact = spark.createDataFrame([(dt.datetime(2015, 1, 1, 0), 1.0), (dt.datetime(2030, 1, 1, 0), 2.0)],
                                 "time timestamp, v double")
    dim = star.dim_time(fact.filter("v = 1"))
    got = {r.v: r.timeID for r in attach_time_id(fact, dim).collect()}
    assert got[1.0] == "ec23b18ccc7dfbc38cff29d47a9a2c8232fea8aa633f87b1064a2031d559eeea" and got[2.0] is None
    assert [r.v for r in referential_orphans(fact, dim, "time").collect()] == [2.0]
