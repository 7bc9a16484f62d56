"""Typical daily shapes of demand, found by grouping days whose hourly loads rise and fall alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_shapes(silver_energy: DataFrame) -> DataFrame:
    """The 24 hourly loads of each complete day of a zone, divided by their mean: bidding_zone, day, shape."""
    hours = silver_energy.filter((F.col("time") == F.date_trunc("hour", "time")) & F.col("total_load_actual").isNotNull())
    days = hours.groupBy("bidding_zone", F.to_date("time").alias("day")).agg(
        F.avg("total_load_actual").alias("mean"), F.sort_array(F.collect_list(F.struct("time", "total_load_actual"))).alias("hours"))
    return days.filter((F.size("hours") == 24) & (F.col("mean") > 0)).select(
        "bidding_zone", "day", F.transform("hours", lambda h: h["total_load_actual"] / F.col("mean")).alias("shape"))


def _nearest(shapes: list[list[float]]) -> Column:
    """Distance to the nearest of some shapes, and its number."""
    def distance(other: list[float]) -> Column:
        squares = F.zip_with("shape", F.array(*map(F.lit, other)), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return F.array_min(F.array(*(F.struct(distance(s).alias("distance"), F.lit(i).alias("number")) for i, s in enumerate(shapes))))


def group_days(days: DataFrame, patterns: int = 4) -> DataFrame:
    """Divide days into patterns so that each lies nearest to the mean shape of its own: pattern, days and distance.

    ``days`` should be stored, as it is read in every round. The first shapes are a day's and then, one by one, that
    of the day farthest from all before, so none is chosen twice. Each round sends only the patterns' means, 24 numbers
    each, to the driver; rounds end when the means stay the same. A pattern left without days takes the farthest one.
    """
    first = days.orderBy("bidding_zone", "day").first()
    if first is None:
        return days.select("bidding_zone", "day", F.lit(0).alias("pattern"), F.lit(0).cast("long").alias("days"), F.lit(0.0).alias("distance"))
    shapes, means = [list(first["shape"])], None
    while means is None or max(abs(a - b) for old, new in zip(shapes, means) for a, b in zip(old, new)) > 1e-12:
        shapes = means or shapes
        while len(shapes) < patterns:
            far = days.select(F.max(F.struct(_nearest(shapes)["distance"].alias("distance"), "bidding_zone", "day", "shape")).alias("far")).first()["far"]
            if far["distance"] < 1e-12:
                break  # there are no more different shapes
            shapes.append(list(far["shape"]))
        found = days.groupBy(_nearest(shapes)["number"].alias("number")).agg(
            F.count("*").alias("days"), F.array(*(F.avg(F.col("shape")[h]) for h in range(24))).alias("mean")).orderBy("number").collect()
        means = [list(r["mean"]) for r in found]
        if len(means) < len(shapes):
            shapes = [[float("inf")] * 24]  # a pattern lost its days: choose another shape for it
    order = sorted(range(len(found)), key=lambda i: -found[i]["days"])
    rank, size = (F.array(*map(F.lit, values)) for values in ([order.index(i) + 1 for i in range(len(found))], [r["days"] for r in found]))
    near = days.select("bidding_zone", "day", _nearest(means).alias("near"))
    return near.select("bidding_zone", "day", rank[F.col("near.number")].alias("pattern"), size[F.col("near.number")].cast("long").alias("days"), "near.distance")
