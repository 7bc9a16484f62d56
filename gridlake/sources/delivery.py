"""Deliveries of the feeds as CSV files, taken into typed tables without losing or altering a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.config import GRID_TYPES, WEATHER_TYPES
from gridlake.operators.contracts import exact_layout, prefix_layout, require, sanitize_columns, sanitized_name
from gridlake.session import fresh_location
from gridlake.sources.raw import CSV_FORMAT

#: Holds a line that doesn't fit the declared types, as it was delivered.
UNFIT = "_unfit_line"


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A CSV delivery with declared types, names as in the header, and the column UNFIT.

    A header that names a city is a weather feed's and must match it exactly; any other must be a grid feed's, whose
    names may have spaces for underscores. Unknown generation columns are numbers. The rows of each file are checked
    against this header when they are read. Values may hold line breaks, so a file is read by one task; deliveries
    are meant to come in files of moderate size.
    """
    names = spark.read.csv(path, header=True, **CSV_FORMAT).columns
    weather = "city_name" in names
    if weather:
        require(exact_layout(names), f"delivery {path}")
    else:
        require(prefix_layout([sanitized_name(c) for c in names]), f"delivery {path}")
    types = WEATHER_TYPES if weather else GRID_TYPES
    schema = T.StructType([T.StructField(c, T._parse_datatype_string(types.get(sanitized_name(c), "double"))) for c in names])
    return spark.read.csv(path, header=True, schema=schema.add(UNFIT, "string"), enforceSchema=False, mode="PERMISSIVE",
                          columnNameOfCorruptRecord=UNFIT, **CSV_FORMAT)


def ingest_deliveries(spark: SparkSession, deliveries: dict[str, str], store: str) -> dict[str, DataFrame]:
    """Read each feed's CSV files and store them as one typed table per feed; returns the stored tables.

    All headers are checked before anything is stored, and every line is parsed before a table is written. Lines that
    don't fit the declared types are set aside in ``store``/unfit_<name>. Repeated rows are kept.
    """
    read = {name: read_delivery(spark, path) for name, path in deliveries.items()}
    parsed = {}
    for name, rows in read.items():
        location = fresh_location(spark, f"delivery-{name}")
        sanitize_columns(rows).write.parquet(location)
        parsed[name] = spark.read.parquet(location)
    stored = {}
    for name, rows in parsed.items():
        rows.filter(F.col(UNFIT).isNull()).drop(UNFIT).write.parquet(f"{store}/{name}")
        rows.filter(F.col(UNFIT).isNotNull()).select(UNFIT).write.parquet(f"{store}/unfit_{name}")
        stored[name] = spark.read.parquet(f"{store}/{name}")
    return stored


def content_figures(table: DataFrame) -> DataFrame:
    """For each column: rows, non-null values, characters of all texts together, and the total of all numbers.

    Two tables with equal figures have most likely the same content, so the figures show whether a copy lost anything.
    """
    def figures(c: str, kind: str):
        text = kind == "string"
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count(c).alias("non_null"),
                        (F.coalesce(F.sum(F.length(c)), F.lit(0)) if text else F.lit(None)).cast("long").alias("characters"),
                        (F.lit(None) if text else F.sum(F.col(c).cast("double"))).cast("double").alias("total"))

    row = table.agg(*(figures(c, kind).alias(f"_{i}") for i, (c, kind) in enumerate(table.dtypes)))
    return row.select(F.inline(F.array(*row.columns)))
