"""Declared schemas and readers for the market-data tables.

Readers always pass an explicit schema, so a file whose columns do not match fails
the job at read time instead of silently changing types downstream. A data folder
holds one Parquet file (or folder) per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_NUMERIC_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

DAILY_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
    ]
)

INTRADAY_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

ANALYST_FLAGS = T.StructType(
    [
        T.StructField("flag_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("flagged_ts", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("lot_size", T.IntegerType()),
        T.StructField("listed_ts", T.TimestampType()),
        T.StructField("delisted_ts", T.TimestampType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "ticks": TICKS,
    "intraday_polls": INTRADAY_POLLS,
    "analyst_flags": ANALYST_FLAGS,
    "symbols": SYMBOLS,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intraday_polls")


def read_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyst_flags")


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbols")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
