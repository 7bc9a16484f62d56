"""Tables that cut lineage: written once to the shared folder, then read as often as needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import fresh_location


def write(df: DataFrame, label: str, **options: str) -> str:
    """Write ``df`` to a new folder under the session's shared one; returns its path."""
    path = fresh_location(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written and read back: later steps neither recompute it nor depend on the executors that made it.

    Its size is then known, so a join with it needs no shuffle of the other side where it is small.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write(df, label))
