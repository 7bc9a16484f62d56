"""Jobs without reference SQL, checked against brute-force results on the smallest data set."""

import math
import os

import duckdb
import numpy as np
import pytest

from gridlake.jobs import features, quality, streams

TABLES = ["weather_obs", "weather_revisions", "grid_hourly", "grid_revisions", "city_ref"]


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return c


def test_approx_weather_quantiles_rank_error(spark, small_dir, con):
    for r in quality.approx_weather_quantiles(spark, small_dir).collect():
        values = np.sort(np.array([v[0] for v in con.execute(
            f"SELECT CAST({r.measure} AS DOUBLE) FROM weather_obs WHERE {r.measure} IS NOT NULL").fetchall()]))
        n = len(values)
        assert r.n == n
        for p, got in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo = np.searchsorted(values, got, "left") + 1
            hi = np.searchsorted(values, got, "right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_cities_within_five_percent(spark, small_dir, con):
    exact = dict(con.execute(f"""SELECT CAST({quality._parsed('dt_iso')} AS DATE) AS d, count(DISTINCT city_name)
                                FROM weather_obs WHERE {quality._parsed('dt_iso')} IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.day: r.cities for r in quality.approx_distinct_cities_per_day(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_dimensionality_report_matches_numpy(spark, small_dir):
    from gridlake.plans import features as fe
    scaled = features.standard_scale(spark, small_dir).filter("split = 'train'").dropna(subset=fe.SCALED_COLUMNS)
    x = scaled.select(*fe.SCALED_COLUMNS).toPandas().to_numpy()
    corr = np.nan_to_num(np.corrcoef(x, rowvar=False))
    np.fill_diagonal(corr, 1.0)
    want = np.sort(np.linalg.eigvalsh(corr))[::-1] / corr.shape[0]
    got = sorted(features.dimensionality_report(spark, small_dir).collect())
    assert [r.component for r in got] == list(range(1, 11))
    assert np.allclose([r.explained_variance for r in got], want, atol=1e-9)
    assert abs(got[-1].cumulative - 1.0) < 1e-9


def test_feed_schema_check_on_valid_feeds(spark, small_dir):
    rows = quality.feed_schema_check(spark, small_dir).collect()
    assert len(rows) == 4 and all(r.valid and not r.missing and not r.extra for r in rows)


def test_stream_dedup_key_set(spark, small_dir, con):
    want = set(con.execute(f"""SELECT DISTINCT {quality._parsed('dt_iso')}, city_name FROM weather_obs
                               WHERE {quality._parsed('dt_iso')} IS NOT NULL""").fetchall())
    got = [(r.time, r.city_name) for r in streams.weather_stream_dedup(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
