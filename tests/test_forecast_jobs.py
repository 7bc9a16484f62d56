import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from gridlake.jobs import features
from gridlake.lake import Lake
from gridlake.plans.market import project_year


def forecasts(spark, n=200):
    """Made-up forecasts: one errs by twice as much as the other, in the opposite direction."""
    rng, start, rows = np.random.default_rng(5), dt.datetime(2015, 1, 1), []
    for i in range(n):
        actual, e = 100 + 10 * math.sin(i), float(rng.normal())
        rows.append(("load", "Z", start + dt.timedelta(hours=i), 1, "validation" if i < n // 2 else "test", actual, actual + e, actual - 2 * e))
    return spark.createDataFrame(rows, "target string, bidding_zone string, time timestamp, horizon int, split string, actual double, boosted double, challenger double")


def test_outlook_continues_trend_and_season():
    months = pd.period_range("2015-01", periods=36, freq="M")
    season = 10 * np.sin(2 * np.pi * months.month / 12)
    history = pd.DataFrame({"name": "x", "month": months.to_timestamp().date, "mean_mw": 100 + np.arange(36) / 2 + season})
    got = project_year(history.sample(frac=1, random_state=1))
    ahead = pd.period_range("2018-01", periods=12, freq="M")
    want = (100 + np.arange(36, 48) / 2 + season[:12]) * ahead.days_in_month * 24
    assert np.allclose(got.projected_mwh, want) and np.allclose(got.trend_mwh_per_year, 6 * 8766) and list(got.month) == list(ahead.to_timestamp().date)
    assert np.allclose(got.year_before_mwh, history.mean_mw[24:] * months[24:].days_in_month * 24)
    short = project_year(history[:3])
    hours = 24 * np.array([30, 31])
    assert len(short) == 12 and np.allclose(short.projected_mwh.iloc[[0, -1]], [history.mean_mw[:3].mean(), history.mean_mw[2]] * hours)
    assert short.trend_mwh_per_year.isna().all()


def test_redundant_features_are_removed_until_none_exceeds_the_limit(spark, small_dir):
    rows = {r.column_name: r for r in features.vif_selection(spark, small_dir).collect()}
    complete, candidates = features._vif_inputs(Lake(spark, small_dir))
    values = complete.select(*candidates).dropna().toPandas().astype(float)
    assert set(rows) == set(candidates)

    def factor(name, others):
        design = np.column_stack([np.ones(len(values)), values[others]])
        design = np.column_stack([design[:, 0], (design[:, 1:] - design[:, 1:].mean(0)) / design[:, 1:].std(0)])
        rest = values[name] - design @ np.linalg.lstsq(design, values[name], rcond=None)[0]
        return values[name].var(ddof=0) / np.mean(rest ** 2)

    left = list(candidates)
    for name in sorted((n for n in rows if not rows[n].kept), key=lambda n: rows[n].drop_order):
        if rows[name].vif is not None:
            assert rows[name].vif > 10 and np.isclose(factor(name, [c for c in left if c != name]), rows[name].vif, rtol=1e-4)
        left.remove(name)
    assert left and all(rows[n].vif <= 10 and np.isclose(factor(n, [c for c in left if c != n]), rows[n].vif, rtol=1e-4) for n in left)
