"""Pretraining corpus pipeline: filter, deduplicate, decontaminate and pack documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm.decontamination import drop_contaminated
from gridlake.llm.exact_dedup import drop_exact_duplicates
from gridlake.llm.jobs import table
from gridlake.llm.near_dedup import drop_near_duplicates
from gridlake.llm.packing import pack
from gridlake.llm.quality import drop_low_quality
from gridlake.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


#: In order; each takes (spark, docs, sf_dir), and the next one gets its result as docs.
STAGES = [
    ("quality filter", keep_good_text),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
