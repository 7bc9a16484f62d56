"""Positions in a linked list too long for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

#: What the last element of a list has as its next one.
END = -1
#: Chains that one task may rank, at some 100 bytes each.
TASK_CHAINS = 1_000_000


def follow(ids: np.ndarray, following: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow links among the given elements, all at once, by doubling.

    For each element: the first one on its way that isn't among them, the steps to get there, and whether no
    other one here leads to it.
    """
    order = np.argsort(ids)
    at = np.searchsorted(ids, following, sorter=order)
    to = order[np.minimum(at, len(ids) - 1)]
    inside = ids[to] == following
    jump, target, steps = np.where(inside, to, END), following.copy(), steps.copy()
    first = np.ones(len(ids), dtype=bool)
    first[to[inside]] = False
    while len(moving := np.flatnonzero(jump != END)):
        via = jump[moving]
        steps[moving], target[moving], jump[moving] = steps[moving] + steps[via], target[via], jump[via]
    return target, steps, first


def _follow(table: pa.Table) -> pa.Table:
    target, steps, first = follow(*(table.column(name).to_numpy() for name in ("id", "next", "steps")))
    return pa.table({"id": table.column("id"), "next": target, "steps": steps, "first": first})


SCHEMA = "id long, next long, steps long, first boolean"


def rank_list(links: DataFrame, task_chains: int = TASK_CHAINS) -> DataFrame:
    """How many elements are left from each one to the end of its list, itself included: id, left.

    ``links`` has id, next (END after the last) and part, an integer under which elements are gathered that fit one
    task; the more links stay within a part, the less is left to do. Each part's chains are first shortened to one
    link each. Those are ranked in one task if they fit, else by doubling: every join halves the distance to the end.
    """
    chains = stored(links.withColumn("steps", F.lit(1).cast("long")).groupBy("part").applyInArrow(_follow, SCHEMA), "chains")
    heads = chains.where("first").drop("first")
    if heads.count() <= task_chains:
        heads = heads.groupBy().applyInArrow(_follow, SCHEMA)
    else:
        while not (moving := heads.where(F.col("next") != END)).isEmpty():
            via = heads.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
            heads = stored(moving.join(via, "next").select("id", F.col("_next").alias("next"), (F.col("steps") + F.col("_steps")).alias("steps"))
                           .union(heads.where(F.col("next") == END)), "chains")
    ranks = heads.select(F.col("id").alias("next"), F.col("steps").alias("_left"))
    return chains.join(ranks, "next", "left").select("id", (F.col("steps") + F.coalesce("_left", F.lit(0))).alias("left"))
