import datetime as dt

import numpy as np

from gridlake.plans.patterns import day_shapes, group_days


def test_each_day_is_nearest_to_its_own_pattern(spark):
    # Made-up loads: four kinds of days with noise, at different levels.
    rng, rows = np.random.default_rng(1), []
    for day in range(80):
        level, kind = rng.uniform(50, 5000), day % 10 % 4
        load = level * (1 + 0.4 * np.sin((np.arange(24) + 6 * kind) * np.pi / 12) + rng.normal(size=24) * 0.03)
        rows += [("Z", dt.datetime(2015, 1, 1) + dt.timedelta(days=day, hours=h), float(load[h])) for h in range(24 if day else 23)]
    days = day_shapes(spark.createDataFrame(rows, "bidding_zone string, time timestamp, total_load_actual double")).cache()
    shapes = {r.day: np.array(r["shape"]) for r in days.collect()}
    got = {r.day: r for r in group_days(days).collect()}
    assert len(shapes) == 79 and set(got) == set(shapes)
    means = {p: np.mean([shapes[d] for d in got if got[d].pattern == p], axis=0) for p in (1, 2, 3, 4)}
    for d, r in got.items():
        distances = {p: np.linalg.norm(shapes[d] - m) for p, m in means.items()}
        assert min(distances, key=distances.get) == r.pattern and np.isclose(distances[r.pattern], r.distance)
        assert r.days == sum(o.pattern == r.pattern for o in got.values())
    assert [next(r.days for r in got.values() if r.pattern == p) for p in (1, 2, 3, 4)] == sorted((r.days for r in {r.pattern: r for r in got.values()}.values()), reverse=True)
    same = days.limit(1).crossJoin(spark.range(3)).selectExpr("bidding_zone", "date_add(day, CAST(id AS INT)) AS day", "shape")
    assert {(r.pattern, r.days) for r in group_days(same).collect()} == {(1, 3)} and group_days(days.limit(0)).collect() == []
