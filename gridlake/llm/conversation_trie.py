"""Prefix tree of conversations: the beginnings they share, and what storing each only once would save."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.list_ranking import END, rank_list
from gridlake.llm.ordered import in_parts, running_totals
from gridlake.llm.storage import stored

#: Stretch of the tour whose running sums one task makes.
TOUR_STRETCH = 1 << 16


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` has a row for each node, named by its smallest conversation and its depth; see :func:`prefix_tree`.

    ``ends`` tells where each conversation ends: conv_id, node_conv_id, depth.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_order(turns: DataFrame) -> DataFrame:
    """conv_id, depth, bytes and two numbers that stand for the first ``depth`` turns; equal for equal beginnings only.

    The numbers are sums of independent hashes of each turn with its place, so they too come from running totals.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"))
    order = ["turn", "digest", "row"]
    rows = running_totals(in_parts(rows, ["conv_id", *order], "turns"), ["conv_id"], order, {"depth": F.lit(1).cast("long")})
    rows = rows.withColumns({f"own{i}": F.xxhash64(F.lit(i), "digest", "depth").cast("decimal(20,0)") for i in (1, 2)})
    return running_totals(rows, ["conv_id"], order, {f"path{i}": F.col(f"own{i}") for i in (1, 2)})


def _merged(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Nodes with the paths of their parents, and the path at which each conversation ends."""
    paths = stored(_turn_order(turns).select("conv_id", "depth", "bytes", "path1", "path2", *(
        (F.col(f"path{i}") - F.col(f"own{i}")).alias(f"parent{i}") for i in (1, 2))), "paths")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("depth", "path1", "path2"), "depth").alias("last"))
    if conversations is not None:
        last = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(last, "conv_id", "full")
    ends = stored(last.select("conv_id", F.coalesce("last.depth", F.lit(0)).alias("depth"), *(
        F.coalesce(f"last.path{i}", F.lit(0)).alias(f"path{i}") for i in (1, 2))), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("decimal(38,0)").alias(f"path{i}") for i in (1, 2)), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("bytes"), *(F.lit(None).cast("decimal(38,0)").alias(f"parent{i}") for i in (1, 2)))
    nodes = paths.groupBy("depth", "path1", "path2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in ("bytes", "parent1", "parent2")))
    # Nodes of a conversation get neighbouring numbers, each beginning with the number of the task that wrote it.
    return stored(root.unionByName(nodes).repartitionByRange("conv_id", "depth").withColumn("node", F.monotonically_increasing_id()), "nodes"), ends


def _linked(nodes: DataFrame) -> DataFrame:
    """Nodes with parent, next sibling and first child; siblings are ordered by conv_id, in parts if there are many."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path1").alias("parent1"), F.col("path2").alias("parent2"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    siblings = in_parts(nodes.join(parents, ["depth", "parent1", "parent2"], "left").drop("parent1", "parent2", "path1", "path2"),
                        ["parent", "conv_id"], "siblings")
    parts = siblings.groupBy("parent", "part").agg(F.min_by("node", "conv_id").alias("first"), F.count("*").alias("n"))
    later = parts.select("parent", "part", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("later"))
    children = parts.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "part").alias("child"), F.sum("n").alias("n_children"))
    after = F.lead("node").over(Window.partitionBy("parent", "part").orderBy("conv_id"))
    return stored(siblings.withColumn("after", after).join(later, ["parent", "part"], "left").join(children, "node", "left")
                  .withColumn("sibling", F.coalesce("after", "later")).withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .drop("after", "later", "part"), "tree")


def _subtree_sums(tree: DataFrame) -> DataFrame:
    """n_leaves and saved of each node's subtree, from an Euler tour: the list of steps into and out of every node.

    Ranking the list places each step; the sums of a subtree are what running sums gain between its two steps.
    """
    into, out = 2 * F.col("node"), 2 * F.col("node") + 1
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    steps = F.array(
        F.struct(into.alias("id"), F.coalesce(2 * F.col("child"), out).alias("next"), leaf.alias("leaves"), saved.alias("saved")),
        F.struct(out.alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(END)).alias("next"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    tour = tree.select(F.inline(steps))
    # Nodes that one task wrote are mostly linked with each other.
    left = rank_list(tour.select("id", "next", F.shiftright("id", 34).alias("part")))
    placed = stored(tour.join(left, "id").select("id", "left", "leaves", "saved", F.floor(-F.col("left") / TOUR_STRETCH).alias("part"), F.lit(0).alias("tour")),
                    "tour")
    sums = running_totals(placed.withColumn("place", -F.col("left")), ["tour"], ["place"], {"to_leaves": F.col("leaves"), "to_saved": F.col("saved")})
    entered = F.col("id") % 2 == 0
    return sums.groupBy(F.shiftright("id", 1).alias("node")).agg(*(
        F.sum(F.when(entered, F.col(name) - F.col(f"to_{name}")).otherwise(F.col(f"to_{name}"))).alias(name) for name in ("leaves", "saved")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """Merge conversations that begin alike into a tree; each node is a distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken in order of ``turn``, null
    first, and those with equal numbers in an order that depends on their contents alone; repeated rows are turns of
    their own. Null roles and texts are empty. Turns without conv_id belong to no conversation and are left out.
    ``conversations`` may name (in conv_id) further conversations, which have no turns. Without any there are no nodes.

    Nodes have: conv_id (the smallest with this beginning), depth (turns, 0 at the root), parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in the subtree, itself included), and saved: the bytes of text
    spared in the subtree if conversations share their nodes' last turns.
    """
    merged, ends = _merged(turns, conversations)
    tree = _linked(merged)
    nodes = tree.join(_subtree_sums(tree), "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved")
    names = merged.select("depth", "path1", "path2", F.col("conv_id").alias("node_conv_id"))
    return PrefixTree(nodes, ends.join(names, ["depth", "path1", "path2"]).select("conv_id", "node_conv_id", "depth"))
