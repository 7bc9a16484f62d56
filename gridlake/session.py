"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Hours are instants rendered in UTC (calendar parts and hashed keys depend on
    it), and adaptive execution re-plans joins and partition counts at run time.
    Tasks that write by month keep a file open for each of their months, instead of
    sorting all rows by month first; with more months than that they sort the rest.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "60")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a folder of its own, which is then registered so later
    calls and ``DataFrame.checkpoint`` use it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for gridlake tables")
        root = tempfile.mkdtemp(prefix="gridlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/gridlake/{label}-{uuid.uuid4().hex[:12]}"
