"""Table sinks: keyed upserts by month, insert-only loads and one-file reports.

Tables are Parquet folders. Only a missing folder counts as an absent table;
any other read error propagates.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.functions.timefmt import month_key
from gridlake.operators.dedup import merge_small_batch

PARTITION_COLUMN = "month_key"


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    """The stored table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The stored table, or a table of this schema without rows when nothing has been written there yet.

    Loads without rows leave no files behind, so their readers take this one.
    """
    stored = read_if_exists(spark, location)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_partitioned(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """A month-partitioned table with its partition column dropped and its columns ordered."""
    return spark.read.parquet(location).select(*columns)


def upsert_by_month(spark: SparkSession, location: str, batch: DataFrame, keys: list[str],
                    time_col: str = "time") -> None:
    """Keyed upsert into a month-partitioned table.

    A new table is created from the whole batch; an empty batch creates none. Otherwise only the months the
    batch touches are read (partition pruning), merged with the batch (batch
    rows win), staged, and written back with dynamic partition overwrite, so
    untouched months are never rewritten. Re-applying a batch changes nothing.
    This assumes a single writer; it is not atomic across months.
    """
    columns = batch.columns
    staging = f"{location.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    try:
        # The batch is computed once; its months, its keys and its rows are then read from here.
        batch.withColumn(PARTITION_COLUMN, month_key(time_col)).write.parquet(f"{staging}/batch")
        batch = spark.read.parquet(f"{staging}/batch")
        # The touched months are few (bounded by the span in months), so they are
        # collected and used as a static partition filter.
        months = [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]
        if not months:
            return
        existing = read_if_exists(spark, location)
        if existing is None:
            batch.write.partitionBy(PARTITION_COLUMN).parquet(location)
            return
        old = existing.filter(F.col(PARTITION_COLUMN).isin(months))
        stored = [*columns, PARTITION_COLUMN]
        merged = merge_small_batch(old.select(*stored), batch.select(*stored), keys)
        merged.write.partitionBy(PARTITION_COLUMN).parquet(f"{staging}/merged")
        (spark.read.parquet(f"{staging}/merged").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).parquet(location))
    finally:
        _remove_staging(spark, staging)


def _remove_staging(spark: SparkSession, staging: str) -> None:
    """Remove the folder that the upsert made for itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(staging)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_rows(batch: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Batch rows whose key is absent from ``existing``, keys compared null-safely."""
    if existing is None:
        return batch
    ex = existing.select(*[F.col(k).alias(f"_ex_{k}") for k in keys])
    cond = [batch[k].eqNullSafe(ex[f"_ex_{k}"]) for k in keys]
    return batch.join(ex, on=cond, how="left_anti")


def append_new_keys(spark: SparkSession, location: str, batch: DataFrame, keys: list[str],
                    partition_col: str | None = None) -> tuple[int, int]:
    """Insert-only load: append rows with unseen keys; never update stored rows.

    With ``partition_col`` (a column the keys determine, such as the month of
    the hour), the table is partitioned by it and the stored side of the
    anti join is limited to the partitions the batch touches, so a monthly
    load does not scan the whole history. Returns (rows appended, rows stored
    afterwards). A missing table counts as empty and is created.
    """
    existing = read_if_exists(spark, location)
    before = 0 if existing is None else existing.count()
    if existing is not None and partition_col:
        touched = batch.select(partition_col).distinct()
        existing = existing.join(touched, partition_col, "left_semi")
    fresh = new_rows(batch, existing, keys)
    if existing is None and partition_col and fresh.isEmpty():
        return 0, 0  # a partitioned table without rows would have no files to read
    writer = fresh.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(location)
    after = spark.read.parquet(location).count()
    return after - before, after


def correct_by_month(spark: SparkSession, location: str, rows: DataFrame, keys: list[str], partition_col: str) -> DataFrame:
    """Make stored months equal ``rows``, which must hold each month in whole; what changed per month.

    Rows are compared by key, null equal to null. Only months with a new or changed row are written again, with
    dynamic partition overwrite, so a repeated load writes nothing. Returns ``partition_col``, rows_before,
    rows_after, rows_inserted and rows_changed.
    """
    staging = f"{location.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    values = [c for c in rows.columns if c not in (*keys, partition_col)]
    try:
        rows.write.parquet(f"{staging}/rows")
        rows = spark.read.schema(rows.schema).parquet(f"{staging}/rows")
        months = [r[0] for r in rows.select(partition_col).distinct().collect()]  # bounded by the span
        old = read_or_empty(spark, location, rows.schema).filter(F.col(partition_col).isin(months)).select(*rows.columns)
        before = old.groupBy(partition_col).agg(F.count("*").alias("rows_before"))
        stored = old.select(*keys, partition_col, F.struct(*values).alias("_old"))
        compared = rows.select(*keys, partition_col, F.struct(*values).alias("_new")).join(stored, [*keys, partition_col], "left")
        known = F.col("_old").isNotNull()
        counts = (compared.groupBy(partition_col).agg(
            F.count("*").alias("rows_after"), F.count_if(~known).alias("rows_inserted"),
            F.count_if(known & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("rows_changed"))
            .join(before, partition_col, "left").select(
                partition_col, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after", "rows_inserted", "rows_changed"))
        found = counts.collect()
        touched = [r[partition_col] for r in found if r.rows_inserted or r.rows_changed]
        if touched:
            (rows.filter(F.col(partition_col).isin(touched)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_col).parquet(location))
        return spark.createDataFrame(found, counts.schema)
    finally:
        _remove_staging(spark, staging)


def write_single_csv(df: DataFrame, location: str) -> DataFrame:
    """Replace a small report with one CSV part file with header, and read it back."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(location)
    spark = df.sparkSession
    return spark.read.csv(location, header=True, schema=df.schema)


def write_table(df: DataFrame, location: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(location)
    return df.sparkSession.read.parquet(location)
