"""Readers for the raw feeds and the nested city lookup.

Feeds are read with declared types. The file's own column names are checked
against the feed's contract first, so a declared schema never hides a missing
or renamed column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.config import GRID_TYPES, WEATHER_COLUMNS, WEATHER_TYPES
from gridlake.operators.contracts import exact_layout, prefix_layout, require, sanitize_columns


#: CSV as delivered: quotes are doubled within quoted values, which may hold line breaks; an empty field is null.
#: Its stand-in within the reader is a code point that no text may hold, so that quoted empty text stays text.
CSV_FORMAT = {"multiLine": True, "escape": '"', "lineSep": "\n", "nullValue": "\uffff"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as it is, with the types it was written with."""
    return spark.read.parquet(table_path(data_dir, name))


def struct_of(types: dict[str, str], columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T._parse_datatype_string(types[c]), True) for c in columns])


def _typed(df: DataFrame, types: dict[str, str], default: str = "double") -> DataFrame:
    return df.select([F.col(f"`{c}`").cast(types.get(c, default)).alias(c) for c in df.columns])


def read_weather_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw weather feed with its 17 columns checked and typed."""
    if fmt == "csv":
        df = spark.read.csv(path, header=True, schema=struct_of(WEATHER_TYPES, WEATHER_COLUMNS),
                            enforceSchema=False, **CSV_FORMAT)
    else:
        df = spark.read.format(fmt).load(path)
    require(exact_layout(df.columns), f"weather feed {path}")
    return _typed(df, WEATHER_TYPES)


def read_grid_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw grid feed: names sanitized, then checked against the prefix contract and typed.

    Unknown generation columns are read as doubles.
    """
    if fmt == "csv":
        df = spark.read.csv(path, header=True, inferSchema=False, **CSV_FORMAT)
    else:
        df = spark.read.format(fmt).load(path)
    df = sanitize_columns(df)
    require(prefix_layout(df.columns), f"grid feed {path}")
    return _typed(df, GRID_TYPES)


CITY_ATTRS = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("province_population", T.LongType()),
])
CITY_LOOKUP_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("bidding_zone", T.StringType()),
    T.StructField("attrs", CITY_ATTRS),
])


def read_city_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """City lookup as a nested source: name, zone and an attribute struct.

    JSON input may hold either one record per city or one document mapping each
    city name to its attributes.
    """
    if fmt == "json":
        return spark.read.json(path, schema=CITY_LOOKUP_SCHEMA, multiLine=True)
    return spark.read.format(fmt).schema(CITY_LOOKUP_SCHEMA).load(path)


def city_lookup_from_map(doc: DataFrame, map_col: str = "cities") -> DataFrame:
    """Explode a {city: {latitude, longitude, province_population, bidding_zone}} map column."""
    return (doc.select(F.explode(map_col).alias("city_name", "a"))
            .select("city_name", F.col("a.bidding_zone").alias("bidding_zone"),
                    F.struct(F.col("a.latitude"), F.col("a.longitude"),
                             F.col("a.province_population")).alias("attrs")))


class RawFeeds:
    """The five raw tables of a data folder, read lazily and checked on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def weather(self, name: str = "weather_obs") -> DataFrame:
        return read_weather_feed(self.spark, table_path(self.data_dir, name))

    def grid(self, name: str = "grid_hourly") -> DataFrame:
        return read_grid_feed(self.spark, table_path(self.data_dir, name))

    def cities(self) -> DataFrame:
        return read_city_lookup(self.spark, table_path(self.data_dir, "city_ref"))

    def stored(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def keywords_from_document(doc: DataFrame, array_col: str = "renewable_keywords") -> list[str]:
    """A keyword list stored as an array in a lookup document, e.g. the renewable keywords.

    The list is a handful of words, so it is brought to the driver to build
    column expressions from.
    """
    return [r[0] for r in doc.select(F.explode(array_col)).collect()]
