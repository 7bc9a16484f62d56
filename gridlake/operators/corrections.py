"""Readings and labels that pass the plain rules yet look wrong, with what they should be compared to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.config import WEATHER_MAIN_ALLOWED
from gridlake.functions.timefmt import parse_hour
from gridlake.llm.storage import stored

PEERS = ["entity", "month", "hour"]


def unusual_readings(feed: DataFrame, time_text: str, entity: str, measures: list[str], times: float = 10.0) -> DataFrame:
    """Readings far from what their place shows in the same month of the year and hour of the day.

    ``usual`` is the median of these peers, and ``spread`` the median distance from it; both ignore how extreme the
    odd values are. A reading is unusual if it lies more than ``times`` spreads away; peers without any spread have
    no unusual readings. Returns distinct readings with the number of rows that hold them.
    """
    value = [F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double")).alias(m) for m in measures]
    rows = (feed.select(F.col(entity).alias("entity"), parse_hour(time_text).alias("time"), *value).filter(F.col("time").isNotNull())
            .withColumns({"month": F.month("time"), "hour": F.hour("time")}))

    def medians(values: DataFrame, name: str) -> DataFrame:
        """The median of each measure. Equal values are counted together, and a place has few others in one month and hour."""
        return values.groupBy(*PEERS).agg(*(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{m}`)").alias(f"{name}_{m}") for m in measures))

    far = {m: F.round(F.abs(F.col(m) - F.col(f"usual_{m}")), 6) for m in measures}
    usual = stored(medians(rows, "usual"), "usual-readings")
    distances = rows.join(usual, PEERS).select(*PEERS, *(far[m].alias(m) for m in measures))
    limits = stored(usual.join(medians(distances, "spread"), PEERS), "reading-limits")
    found = F.filter(F.array(*(F.when((F.col(f"spread_{m}") > 0) & (far[m] > times * F.col(f"spread_{m}")), F.struct(
        F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"usual_{m}").alias("usual"), F.col(f"spread_{m}").alias("spread")))
        for m in measures)), lambda r: r.isNotNull())
    return (rows.join(limits, PEERS).select("entity", "time", F.inline(found))
            .groupBy("entity", "measure", "time", "value", "usual", "spread").agg(F.count("*").alias("rows"))
            .select("entity", "measure", "time", "value", "usual", "spread", "rows"))


def spelling_fixes(labels: DataFrame, label: str = "weather_main", code: str = "weather_id", allowed: list[str] = WEATHER_MAIN_ALLOWED) -> DataFrame:
    """What each faulty label was probably meant to be: by spelling, and by the code delivered with it.

    ``nearest`` takes the fewest edits from the trimmed lower-case text, ``distance``. ``by_code`` is the allowed label
    found most often with the codes that the faulty one has, null if there is none. Equals go to the first in order.
    Labels and codes are counted before anything is compared, so the work is that of their distinct pairs.
    """
    pairs = labels.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label"), F.col(code).alias("code")).agg(F.count("*").alias("n"))
    right = F.col("label").isin(list(allowed))
    faulty = pairs.filter(~right)
    text = F.lower(F.btrim("label", F.lit(" \t\r\n\f\v")))
    near = F.array_min(F.array(*(F.struct(F.levenshtein(text, F.lit(a)).alias("distance"), F.lit(a).alias("nearest")) for a in allowed)))
    meant = (faulty.select("label", "code").join(pairs.filter(right).select("code", F.col("label").alias("meant"), "n"), "code")
             .groupBy("label", "meant").agg(F.sum("n").alias("n")).groupBy("label").agg(F.min_by("meant", F.struct(-F.col("n"), F.col("meant"))).alias("by_code")))
    fixes = faulty.groupBy("label").agg(F.sum("n").alias("rows")).withColumn("near", near).join(meant, "label", "left")
    return fixes.select(F.col("label").alias(label), "rows", "near.nearest", "near.distance", "by_code")
