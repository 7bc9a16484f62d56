"""Sharding by fixed virtual slots: texts hash to slots, and a stored, versioned map gives slots to shards."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.storage import stored

SLOTS = 4096
_CELLS = 64


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot. Each change makes a new version."""

    version: int
    shards: tuple[int, ...]

    def loads(self, slot_bytes: Mapping[int, int], n_shards: int) -> list[int]:
        """Bytes in each shard."""
        loads = [0] * n_shards
        for slot, shard in enumerate(self.shards):
            loads[shard] += slot_bytes.get(slot, 0)
        return loads


def _place(slots: list[int], slot_bytes: Mapping[int, int], shards: list[int], loads: list[int]) -> None:
    """Give each slot, the largest first, to the shard with the fewest bytes."""
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for slot in sorted(slots, key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = heapq.heappop(lightest)
        shards[slot] = shard
        heapq.heappush(lightest, (load + slot_bytes.get(slot, 0), shard))


def plan_slots(slot_bytes: Mapping[int, int], n_shards: int, n_slots: int = SLOTS) -> SlotMap:
    """First version of the map: shards of nearly equal bytes."""
    shards = [0] * n_slots
    _place(list(range(n_slots)), slot_bytes, shards, [0] * n_shards)
    return SlotMap(1, tuple(shards))


def rebalance(slot_map: SlotMap, slot_bytes: Mapping[int, int], n_shards: int) -> SlotMap:
    """Next version for new sizes or another number of shards, moving few slots.

    Slots leave shards that no longer exist, and shards that hold the mean without them, and go to the lightest
    shards. All others stay where they are; an added shard only takes.
    """
    shards, mean = list(slot_map.shards), sum(slot_bytes.values()) / n_shards
    moving = [slot for slot, shard in enumerate(shards) if shard >= n_shards]
    gone = set(moving)
    loads = [0] * n_shards
    for slot, shard in enumerate(shards):
        if slot not in gone:
            loads[shard] += slot_bytes.get(slot, 0)
    for slot in sorted(range(len(shards)), key=lambda s: (slot_bytes.get(s, 0), s)):
        size = slot_bytes.get(slot, 0)
        if slot not in gone and size and loads[shards[slot]] - size >= mean:
            loads[shards[slot]] -= size
            moving.append(slot)
    _place(moving, slot_bytes, shards, loads)
    return SlotMap(slot_map.version + 1, tuple(shards))


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add a version to the map table at ``path``; earlier versions stay readable."""
    shards = F.split(F.lit(",".join(map(str, slot_map.shards))), ",")
    (spark.range(0, len(slot_map.shards), 1, 1)
     .select(F.col("id").alias("slot"), F.element_at(shards, (F.col("id") + 1).cast("int")).cast("int").alias("shard"))
     .write.parquet(f"{path.rstrip('/')}/version={slot_map.version}"))


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """One version of the stored map, by default the latest."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").collect()  # one row a slot
    return SlotMap(version, tuple(row.shard for row in rows))


def _hashed(docs: DataFrame, id_col: str, text_col: str, n_slots: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(n_slots)).cast("int").alias("virtual_slot"),
                       F.pmod(F.xxhash64(id_col), F.lit(_CELLS)).cast("int").alias("cell"))


def slot_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of each slot, split into 64 cells by id so that a slot of many copies isn't one group."""
    return (_hashed(docs, id_col, text_col, n_slots).groupBy("virtual_slot", "cell")
            .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))


def assign_shards(docs: DataFrame, n_shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                  n_slots: int = SLOTS) -> DataFrame:
    """One row per document: ``id_col``, size, text_crc32, shard, position and virtual_slot.

    A document's size is its UTF-8 bytes plus 1; a null text counts as empty. Equal texts share a slot and
    so a shard. Shards get nearly equal bytes, except that a slot is never split: copies of one text that
    outweigh a fair share fill a shard alone. position numbers the rows of a shard from 0 without gaps; the
    order of rows with the same id and text is open. Null ids are ids like any other.

    The map goes to ``map_path`` as version 1; ``load_slot_map``, ``rebalance`` and ``save_slot_map`` edit it.
    """
    spark = docs.sparkSession
    cells = stored(slot_sizes(docs, id_col, text_col, n_slots), "slot-sizes")
    slot_bytes = {r[0]: r[1] for r in cells.groupBy("virtual_slot").agg(F.sum("bytes")).collect()}  # one row a slot
    save_slot_map(spark, plan_slots(slot_bytes, n_shards, n_slots), map_path)
    slots = spark.read.parquet(f"{map_path.rstrip('/')}/version=1").withColumnRenamed("slot", "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    places = (cells.join(slots, "virtual_slot")
              .select("virtual_slot", "cell", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    rank = F.row_number().over(Window.partitionBy("virtual_slot", "cell").orderBy("id", "text_crc32"))
    # places has at most n_slots * 64 short rows.
    return (_hashed(docs, id_col, text_col, n_slots).withColumn("rank", rank)
            .join(F.broadcast(places), ["virtual_slot", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("rank") - 1).alias("position"), "virtual_slot"))
