"""Bitmaps of 32,768 bits each, as Spark's ``bitmap_construct_agg`` makes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 32768


def bucket(position: Column) -> Column:
    """Number of the bitmap that holds a position."""
    return F.floor(position / BITS)


def construct(position: Column) -> Column:
    """Aggregate: the bitmap of the positions of one bucket."""
    return F.bitmap_construct_agg(F.pmod(position, F.lit(BITS)).cast("long"))


def is_set(bitmap: Column, position: Column) -> Column:
    """Whether a position's bit is set in its bucket's bitmap; false for a null bitmap."""
    bit = F.pmod(position, F.lit(BITS)).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1, F.lit(False))


def split_by_members(rows: DataFrame, key: Column, members: DataFrame, member_key: Column, bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key may be among the members' keys, and those whose key surely isn't.

    A join of wide rows with a long list of keys then has to shuffle the first part only. The bitmap has a fixed
    size, at most ``bits`` / 8 bytes, and is broadcast; with far more members than bits the first part holds all
    rows. Both keys must have the same type; null is a key like any other.
    """
    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits))

    bitmap = F.broadcast(members.groupBy(bucket(slot(member_key)).alias("_member_bucket"))
                         .agg(construct(slot(member_key)).alias("_member_bitmap")))
    marked = rows.join(bitmap, bucket(slot(key)) == F.col("_member_bucket"), "left")
    maybe = is_set(F.col("_member_bitmap"), slot(key))
    return tuple(marked.where(part).drop("_member_bucket", "_member_bitmap") for part in (maybe, ~maybe))


def drop_members(rows: DataFrame, key: Column, members: DataFrame, member_key: Column, same: Column) -> DataFrame:
    """``rows`` that match no row of ``members`` under ``same``, which implies equal keys.

    The two must share no column name.
    """
    maybe, other = split_by_members(rows, key, members, member_key)
    # An outer join, as the optimizer moves an anti join below the bitmap, where it would shuffle every row.
    found = maybe.join(members.withColumn("_is_member", F.lit(True)), same, "left").where("_is_member IS NULL")
    return found.select(*(F.col(f"`{c}`") for c in rows.columns)).unionByName(other)
