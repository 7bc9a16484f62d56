"""Exact deduplication by progressive refinement: length, then the head of the text, then all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm import bitmaps
from gridlake.llm.storage import stored


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, head_chars: int = 256,
                     filter_bits: int = 1 << 26, digest_all: bool = False) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical; a null text counts as empty. Of equal texts the largest id stays.
    Rows are counted by length, then rows of repeated lengths by a hash of their first ``head_chars``
    characters. Only texts that still have a possible twin are hashed whole. They are recognised by a
    bitmap of ``filter_bits`` bits, small enough to broadcast; too small a bitmap costs needless hashing
    but never changes the result. No text is shuffled.

    ``digest_all`` fills text_sha256 for every row; otherwise it is null where no full hash was needed.
    Rows with a null id take part, and stay only where no row with an id has the same text. Rows that
    repeat both id and text get the same answer. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), F.octet_length(text).alias("length"))
    lengths = rows.groupBy("length").count().where("count > 1").select("length")
    key = F.xxhash64("length", F.substring("body", 1, head_chars))
    # An inner join, as the optimizer would move a semi join below the hash and shuffle the texts.
    heads = rows.select("length", key.alias("key")).join(lengths, "length").groupBy("key").count().where("count > 1")
    slot = F.pmod("key", F.lit(filter_bits))
    # At most filter_bits / 8 bytes in all, however many keys there are.
    bitmap = F.broadcast(heads.groupBy(bitmaps.bucket(slot).alias("bucket")).agg(bitmaps.construct(slot).alias("bitmap")))
    candidate = bitmaps.is_set(F.col("bitmap"), slot)
    digest = F.sha2("body", 256)
    hashed = stored(rows.withColumn("key", key).withColumn("bucket", bitmaps.bucket(slot))
                    .join(bitmap, "bucket", "left")
                    .select("id", candidate.alias("candidate"), F.hex("key").alias("head"),
                            (digest if digest_all else F.when(candidate, digest)).alias("digest")), "text-digests")
    groups = (hashed.where("candidate").groupBy(F.col("digest").alias("twin"))
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    # Rows without a possible twin join on their own head, which no digest equals, so nulls never pile up.
    twin = F.when(F.col("candidate"), F.col("digest")).otherwise(F.col("head"))
    keep_id = F.coalesce("keep_id", "id")
    return (hashed.join(groups, twin == F.col("twin"), "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, all columns as they were.

    Rows that repeat both id and text are one document; which of them stays is open.
    """
    copies = stored(exact_duplicates(docs, id_col, text_col).where("group_size > 1")
                    .groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_digest"))
                    .agg(F.first("kept").alias("kept"), F.count("*").alias("n")), "copies")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256) == F.col("_digest"))
    repeated = stored(copies.where("kept AND n > 1").select("_id", "_digest"), "repeated-rows")
    dropped = stored(copies.where("n > 1 OR NOT kept").select("_id", "_digest"), "dropped-copies")
    once = bitmaps.drop_members(docs, F.col(id_col), dropped, F.col("_id"), same)
    maybe, _ = bitmaps.split_by_members(docs, F.col(id_col), repeated, F.col("_id"))
    again = maybe.join(repeated, same).select(*(F.col(f"`{c}`") for c in docs.columns))
    return once.unionByName(again.dropDuplicates([id_col, text_col]))
