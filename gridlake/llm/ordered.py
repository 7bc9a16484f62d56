"""Orders and running totals of groups of any size: rows are sorted into parts, and totals of parts are added up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.storage import stored


def in_parts(rows: DataFrame, order: Sequence[str], label: str) -> DataFrame:
    """``rows`` with the column part, stored: ranges in the given order, each as large as one task's input.

    A group that the order keeps together may take several parts, so no task has to hold all of it.
    """
    return stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), label)


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """``rows`` of :func:`in_parts` with running sums, each row's own value included, over every group in its order.

    Sums run within a part first; what the group has in earlier parts is then added. Null groups are left out.
    """
    within = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "part").agg(*(F.sum(value).alias(name) for name, value in totals.items()))
    before = parts.select(*group, "part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    return (rows.withColumns({name: F.sum(value).over(within) for name, value in totals.items()}).join(before, [*group, "part"])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(*(f"_{name}" for name in totals)))
