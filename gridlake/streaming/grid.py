"""Streaming upsert of grid re-deliveries into the silver energy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.config import GRID_COLUMNS, GRID_TYPES
from gridlake.lake import ENERGY_KEY
from gridlake.operators.cleaning import clean_energy
from gridlake.sources.raw import struct_of
from gridlake.sources.tables import upsert_by_month
from gridlake.streaming.weather import file_stream


def grid_stream(spark: SparkSession, folder: str, pattern: str = "grid_revisions*.parquet") -> DataFrame:
    """Grid re-delivery files arriving in ``folder``, as a stream with the declared grid schema."""
    return file_stream(spark, folder, pattern, struct_of(GRID_TYPES, GRID_COLUMNS))


def upsert_batches(spark: SparkSession, target: str, quarantine: str):
    """foreachBatch handler: clean the micro-batch on its own and upsert it by key.

    The upsert replaces matched keys with the batch rows, so replaying a batch
    after a restart leaves the table unchanged; unreadable rows are kept per
    batch id, overwritten on replay.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_energy(batch)
        upsert_by_month(spark, target, cleaned.silver, ENERGY_KEY)
        (cleaned.rejects.filter(F.col("reason") == "unreadable_time")
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
    return handle


def start_upsert(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str):
    return (grid_stream(spark, source).writeStream.foreachBatch(upsert_batches(spark, target, quarantine))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
