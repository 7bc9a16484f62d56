"""Join helpers: trimmed-name lookups, key attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def unique_trimmed(lookup: DataFrame, name_col: str = "city_name") -> DataFrame:
    """Lookup rows keyed by trimmed name; if two names trim alike, the first in sort order wins."""
    w = Window.partitionBy("_trimmed").orderBy(F.col(name_col))
    return (lookup.withColumn("_trimmed", F.trim(name_col))
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", name_col))


def trimmed_lookup(df: DataFrame, lookup: DataFrame, name_col: str = "city_name", how: str = "left") -> DataFrame:
    """Attach lookup columns where the trimmed names are equal (case and Unicode form exact)."""
    lk = unique_trimmed(lookup, name_col)
    return df.join(lk, F.trim(df[name_col]) == lk["_trimmed"], how).drop("_trimmed")


def attach_time_id(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace ``time`` by the dimension's ``timeID``; a miss gives null."""
    return fact.join(dim.select("time", "timeID"), "time", "left").drop("time")


def referential_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(key).distinct(), key, "left_anti")
