import pyarrow as pa
import pyarrow.parquet as pq

from gridlake.config import WEATHER_COLUMNS, WEATHER_TYPES
from gridlake.streaming import weather as ws

ARROW = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}


def write_feed_file(path, rows):
    """A weather feed file with only time and city filled in."""
    cols = {c: [None] * len(rows) for c in WEATHER_COLUMNS}
    cols["dt_iso"] = [r[0] for r in rows]
    cols["city_name"] = [r[1] for r in rows]
    schema = pa.schema([(c, ARROW[WEATHER_TYPES[c]]) for c in WEATHER_COLUMNS])
    pq.write_table(pa.table(cols, schema=schema), path)


def test_stream_dedup_resumes_without_repeats(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    write_feed_file(src / "weather_obs_1.parquet", [("2015-01-01 01:00:00+01:00", "A"),
                                                    ("2015-01-01 01:00:00+01:00", "A"),
                                                    ("2015-01-01 02:00:00+01:00", "A"), ("bad", "A")])
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ws.run_to_end(ws.start_dedup(spark, str(src), sink, ckpt))
    first = spark.read.parquet(sink).count()
    # A second file arrives with a repeated key and a new one; the restarted query resumes from its checkpoint.
    write_feed_file(src / "weather_obs_2.parquet", [("2015-01-01 02:00:00+01:00", "A"),
                                                    ("2015-01-01 03:00:00+01:00", "A")])
    ws.run_to_end(ws.start_dedup(spark, str(src), sink, ckpt))
    keys = [(r.time, r.city_name) for r in spark.read.parquet(sink).collect()]
    assert first == 2 and len(keys) == 3 and len(set(keys)) == 3
    # Restarting with nothing new writes nothing.
    ws.run_to_end(ws.start_dedup(spark, str(src), sink, ckpt))
    assert spark.read.parquet(sink).count() == 3


def test_grid_batch_replay_is_idempotent(spark, tmp_path):
    from gridlake.config import GRID_COLUMNS, GRID_TYPES
    from gridlake.sources.raw import struct_of
    from gridlake.sources.tables import read_partitioned
    from gridlake.streaming.grid import upsert_batches

    def row(t, zone, load):
        base = {c: 1.0 for c in GRID_COLUMNS}
        base.update(time=t, bidding_zone=zone, total_load_actual=load,
                    generation_hydro_pumped_storage_aggregated=None, forecast_wind_offshore_eday_ahead=None)
        return tuple(base[c] for c in GRID_COLUMNS)

    schema = struct_of(GRID_TYPES, GRID_COLUMNS)
    target, quarantine = str(tmp_path / "silver"), str(tmp_path / "q")
    handle = upsert_batches(spark, target, quarantine)
    handle(spark.createDataFrame([row("2015-01-01 00:00:00+00:00", "Z", 10.0),
                                  row("2015-02-01 00:00:00+00:00", "Z", 20.0)], schema), 0)
    batch = spark.createDataFrame([row("2015-02-01 00:00:00+00:00", "Z", 25.0), row("bad", "Z", 1.0)], schema)
    handle(batch, 1)
    first = sorted(read_partitioned(spark, target, GRID_COLUMNS).collect())
    handle(batch, 1)   # the same micro-batch replayed after a restart
    assert sorted(read_partitioned(spark, target, GRID_COLUMNS).collect()) == first
    assert sorted(r.total_load_actual for r in first) == [10.0, 25.0]
    assert spark.read.parquet(f"{quarantine}/batch_id=1").count() == 1


def test_late_files_and_tables_stored_as_folders_lose_nothing(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    (src / "weather_obs.parquet").mkdir()
    write_feed_file(src / "weather_obs.parquet" / "part-0.parquet", [("2015-03-20 01:00:00+01:00", "A")])
    ws.run_to_end(ws.start_dedup(spark, str(src), sink, ckpt))
    write_feed_file(src / "weather_obs.parquet" / "part-1.parquet", [("2015-01-01 01:00:00+01:00", "A"),
                                                                     ("2015-03-20 01:00:00+01:00", "A")])
    ws.run_to_end(ws.start_dedup(spark, str(src), sink, ckpt))
    assert spark.read.parquet(sink).count() == 2


def test_late_rows_count_in_their_own_window(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    lookup = spark.createDataFrame([("A", "Z")], "city_name string, bidding_zone string")
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for n, hour in enumerate(["2015-03-20 01:10:00+00:00", "2015-01-01 01:00:00+00:00", "2015-03-20 01:00:00+00:00"]):
        write_feed_file(src / f"weather_obs_{n}.parquet", [(hour, "A"), (hour, " A"), (hour, "elsewhere")])
        ws.run_to_end(ws.start_zone_hours(spark, str(src), lookup, sink, ckpt))
    got = ws.zone_hours(spark.read.parquet(sink)).collect()
    assert sorted(r.readings for r in got) == [2, 4] and all(r.avg_temp_c is None for r in got)
