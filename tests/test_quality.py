import datetime as dt
from gridlake.operators.corrections import unusual_readings
from gridlake.operators.stats import correlation_pairs, distribution_profile, vif_elimination, correlation_matrix_local

import numpy as np


def test_distribution_profile_against_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = distribution_profile(df, ["x"]).first()
    x = np.array([v for v in vals if v is not None])
    m2 = ((x - x.mean()) ** 2).mean()
    m3 = ((x - x.mean()) ** 3).mean()
    assert r.n == 5 and abs(r.skewness - m3 / m2 ** 1.5) < 1e-9
    assert (r.p25, r.median, r.p75) == (2.0, 2.0, 3.0)


def test_correlation_pairs_against_numpy(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=50)
    b = a * 2 + rng.normal(size=50)
    rows = [(float(a[i]), float(b[i]) if i % 7 else None, 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): r for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    mask = np.array([i % 7 != 0 for i in range(50)])
    assert got[("a", "b")].n == mask.sum()
    assert abs(got[("a", "b")].correlation - np.corrcoef(a[mask], b[mask])[0, 1]) < 1e-9
    assert got[("a", "c")].correlation is None


def test_vif_elimination_brute_force(spark):
    rng = np.random.default_rng(2)
    x1 = rng.normal(size=200)
    x2 = rng.normal(size=200)
    x3 = x1 + x2            # exact combination: infinite VIFs
    x4 = rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(x1, x2, x3, x4)], "x1 double, x2 double, x3 double, x4 double")
    names = ["x1", "x2", "x3", "x4"]
    res = vif_elimination(correlation_matrix_local(df, names), names)
    assert res["x3"][:2] == (False, 1) and res["x3"][2] is None
    assert all(res[n][0] for n in ["x1", "x2", "x4"])
    # Kept VIFs equal 1 / (1 - R2) from an ordinary least-squares fit.
    X = np.column_stack([np.ones(200), x2, x4])
    beta, *_ = np.linalg.lstsq(X, x1, rcond=None)
    r2 = 1 - ((x1 - X @ beta) ** 2).sum() / ((x1 - x1.mean()) ** 2).sum()
    assert abs(res["x1"][2] - 1 / (1 - r2)) < 1e-6


def test_exact_lower_quantiles_brute_force(spark):
    import math
    from gridlake.operators.stats import exact_lower_quantiles
    rng = np.random.default_rng(0)
    a = np.round(rng.normal(size=5000), 2)          # many ties
    b = rng.integers(0, 5, size=5000).astype(float)
    rows = [(float(a[i]), float(b[i]) if i % 3 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.column_name, r.p): r.value for r in exact_lower_quantiles(df, ["a", "b"], probs, accuracy=200).collect()}
    for name, arr in (("a", a), ("b", np.array([b[i] for i in range(5000) if i % 3]))):
        s = np.sort(arr)
        for p in probs:
            assert got[(name, p)] == s[max(math.ceil(p * len(s)), 1) - 1]


def test_correlation_keeps_precision_far_from_zero(spark):
    rows = spark.range(500).selectExpr("1e6 + 0.3 * sin(id) as a", "1e6 + 0.3 * sin(id + 1) as b")
    assert abs(correlation_pairs(rows, ["a", "b"]).first().correlation - rows.corr("a", "b")) < 1e-6


def test_readings_become_rows_of_their_own_only_when_unusual(spark):
    rows = [(f"2015-01-{d:02d} 05:00:00+00:00", "C", 10.0 + d % 3, None if d % 2 else 7.0) for d in range(1, 29)]
    odd = ("2015-01-30 05:00:00+00:00", "C", 90.0, float("nan"))
    feed = spark.createDataFrame([*rows, odd, odd, ("no time", "C", 500.0, 500.0)], "t string, place string, a double, b double")
    found = unusual_readings(feed, "t", "place", ["a", "b"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1 and plan.index("Generate inline") < plan.index("Join")
    assert [(r.entity, r.measure, r.value, r.usual, r.spread, r.rows) for r in found.collect()] == [("C", "a", 90.0, 11.0, 1.0, 2)]
