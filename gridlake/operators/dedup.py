"""Keyed deduplication with a deterministic survivor, and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the map that tells apart keys; at most a 64th as many rows are broadcast, however many keys there are.
MAP_BITS = 1 << 26


def keep_one_per_key(df: DataFrame, keys: list[str], row_columns: list[str] | None = None) -> DataFrame:
    """One row per key: the first in the order of ``row_columns``, so reruns and retries agree.

    Only a rank-1 filter follows the window, so Spark keeps the top row per
    key within each map task before the shuffle (WindowGroupLimit): a hot key
    or a large group of copies crosses the network as one row per task.
    """
    cols = row_columns or [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in cols])
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def split_by_keys(rows: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key may have one of the ``hashes``, and those whose key surely has none.

    ``hashes`` holds one column, the ``xxhash64`` of some keys. The first part then needs an exact comparison; the
    second, usually by far the larger, needs no shuffle. With very many hashes the first part holds all rows.
    """
    def word(value):
        return F.shiftright(value.bitwiseAND(F.lit(MAP_BITS - 1)), 6)

    def bit(value):
        return value.bitwiseAND(F.lit(63)).cast("int")

    member, own = F.col(f"`{hashes.columns[0]}`"), F.xxhash64(*keys)
    words = hashes.groupBy(word(member).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(member))).alias("_bits"))
    marked = rows.join(F.broadcast(words), word(own) == F.col("_word"), "left")
    maybe = F.coalesce(F.getbit("_bits", bit(own)) == 1, F.lit(False))
    return tuple(marked.filter(part).drop("_word", "_bits") for part in (maybe, ~maybe))


def repeated_hashes(df: DataFrame, keys: list[str]) -> DataFrame:
    """The hashes that more than one row's key has, as ``split_by_keys`` takes them."""
    return df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count("*").alias("_n")).filter("_n > 1").select("_hash")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert semantics as a plan: every batch row, plus target rows whose key the batch lacks."""
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return batch.unionByName(kept)


def merge_small_batch(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``merge_by_key`` for stored tables, where the batch is usually much smaller than the target.

    Only target rows that the batch may replace are shuffled.
    """
    maybe, other = split_by_keys(target, keys, batch.select(F.xxhash64(*keys).alias("_hash")))
    return merge_by_key(maybe, batch, keys).unionByName(other)
