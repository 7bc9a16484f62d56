"""Line deduplication over levelled, sorted runs of line hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import bitmaps
from gridlake.llm.storage import write

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case; other letters stay as they are."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(lowered, F.lit(_BLANKS))


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Every line that takes part: its document's id and text hash, its position and its own 128-bit hash."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(text, "\n", -1)).alias("position", "text_line"))
            .withColumn("key", line_key(F.col("text_line"))).where(F.char_length("key") >= min_chars)
            .select("id", "version", "position", F.unhex(F.md5("key")).alias("line")))


class LineIndex:
    """The lines seen so far and the document that keeps each.

    A batch adds one run: its new lines, sorted by hash. When a level holds ``fan_out`` runs they are merged
    into one run of the next level, so n batches leave about log(n) runs a level and every line is
    rewritten about log(n) times. No line is in two runs. ``levels`` lists the runs' paths; keep it to go on later.
    """

    def __init__(self, spark: SparkSession, levels: list[list[str]] | None = None, *, fan_out: int = 3,
                 min_chars: int = 10):
        self.spark, self.levels, self.fan_out, self.min_chars = spark, levels or [], fan_out, min_chars

    def lines(self) -> DataFrame:
        """All lines seen: line (hash) and owner (document id)."""
        return self.spark.read.parquet(*(path for level in self.levels for path in level))

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take in a batch. Lines that no run has yet belong to the smallest id of the batch that holds them."""
        owners = (_lines(docs, id_col, text_col, self.min_chars).groupBy("line").agg(F.min("id").alias("owner")))
        if any(self.levels):
            owners = owners.join(self.lines().select("line"), "line", "left_anti")
        self._write(owners, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_out:
                merged = self.spark.read.parquet(*self.levels[level])
                self.levels[level] = []
                self._write(merged, level + 1)

    def _write(self, lines: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(write(lines.repartitionByRange("line").sortWithinPartitions("line"), f"lines-{level}"))

    def strip(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` with ``text_col`` freed of lines that another document keeps, plus n_lines and n_dropped."""
        dropped = (_lines(docs, id_col, text_col, self.min_chars).join(self.lines(), "line")
                   .where(~F.col("id").eqNullSafe(F.col("owner"))).drop("line", "owner")
                   # Rows that repeat both id and text have the same lines; one of each is enough.
                   .groupBy("id", "version", bitmaps.bucket(F.col("position")).alias("bucket"))
                   .agg(bitmaps.construct(F.col("position")).alias("bitmap"), F.count_distinct("position").alias("n"))
                   .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
                   .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "bitmap"))).alias("_bitmaps"),
                        F.sum("n").alias("_n")))
        text = F.coalesce(F.col(text_col), F.lit(""))
        lines = F.split(text, "\n", -1)
        kept = F.filter(lines, lambda _, i: ~bitmaps.is_set(F.element_at("_bitmaps", bitmaps.bucket(i)), i))
        return (docs.join(dropped, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version")), "left")
                .withColumns({text_col: F.when(F.col("_n").isNull(), text).otherwise(F.array_join(kept, "\n")),
                              "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce("_n", F.lit(0))})
                .drop("_id", "_version", "_bitmaps", "_n"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, batches: int = 4,
                        min_chars: int = 10) -> DataFrame:
    """``docs`` where each line of ``min_chars`` or more characters stays only in the smallest id that holds it.

    Lines are compared by ``line_key``. All its occurrences stay in the document that keeps a line; shorter
    lines stay everywhere. A null or empty text is one empty line. The table goes through the index in
    ``batches`` by rising id. A null id counts as the largest: its lines go where any row with an id holds them.
    n_lines and n_dropped are added and replace columns of those names.
    """
    index = LineIndex(docs.sparkSession, min_chars=min_chars)
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx(id_col, shares)).first()[0] or []
    key, low = F.col(id_col), None
    for high in [*sorted(set(cuts)), None]:
        after = F.lit(True) if low is None else key > low
        index.add(docs.where((after | key.isNull()) if high is None else after & (key <= high)), id_col, text_col)
        low = high
    return index.strip(docs, id_col, text_col)
