"""Ingesting provider daily-bar files into a history table.

Every file's columns and types are checked first: one that differs fails the job
instead of loading nulls. Incomplete rows (a null or NaN anywhere) go to a quarantine
table unchanged; complete rows are merged into the history table keyed by (symbol, ts).
Re-ingesting the same files changes neither table.

A table is a folder of loads, ``load=<n>/bar_year=<year>``. A merge reads and rewrites only
the years that its rows fall into, in one job, and adds a load. Spark writes a load's
``_SUCCESS`` file last, and only loads that have it count, so a merge that fails midway
changes nothing. The table is the newest load of each year. Two merges into one table
at the same time are not supported: the second one to start writing fails.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import utc_year
from spikeguard.operators.cleaning import BAR_KEY, complete_rows, incomplete_rows
from spikeguard.session import reliable
from spikeguard.sources.tables import DAILY_BARS

YEAR = "bar_year"


class SchemaMismatch(ValueError):
    """An input file does not have the declared columns and types."""


def check_schema(spark: SparkSession, paths: list[str], declared: T.StructType = DAILY_BARS) -> None:
    """Raise if any single file under ``paths`` differs from the declared columns and types."""
    want = {f.name: f.dataType for f in declared.fields}
    for path in paths:
        for file in spark.read.schema(declared).parquet(path).inputFiles():
            found = spark.read.parquet(unquote(file)).schema
            if want != {f.name: f.dataType for f in found.fields}:
                raise SchemaMismatch(f"{file}: expected {declared.simpleString()}, found {found.simpleString()}")


def _loads(spark: SparkSession, table_path: str) -> tuple[dict[str, str], int]:
    """The newest complete folder of each year, and the number for the next load."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(base)] if fs.exists(base) else []
    numbered = sorted((int(f.getName()[5:]), f) for f in folders if f.getName().startswith("load="))
    years: dict[str, str] = {}
    for _, folder in numbered:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            inside = [s.getPath() for s in fs.listStatus(folder)]
            years.update({p.getName(): p.toString() for p in inside if p.getName().startswith(YEAR)})
    return years, numbered[-1][0] + 1 if numbered else 0


def read_merged(spark: SparkSession, table_path: str, schema: T.StructType = DAILY_BARS) -> DataFrame:
    """The current rows of a merged table; none before its first merge."""
    years, _ = _loads(spark, table_path)
    return spark.read.schema(schema).parquet(*years.values()) if years else spark.createDataFrame([], schema)


def merge_into(spark: SparkSession, new_rows: DataFrame, table_path: str, key: list[str] | None) -> DataFrame:
    """Merge ``new_rows`` into the table at ``table_path`` by ``key`` and return the table.

    Rows sharing a key are copies, so any one of them is kept; ``key=None``
    compares whole rows. Rows without a ``ts`` have a part of their own.
    """
    year = F.coalesce(utc_year(F.col("ts")), F.lit(0))
    fresh = reliable(new_rows.dropDuplicates(key), "ingest-rows")
    stored, number = _loads(spark, table_path)
    # One short row for each calendar year of the delivery.
    touched = [stored[p] for r in fresh.select(year.alias("y")).distinct().collect() if (p := f"{YEAR}={r['y']}") in stored]
    merged = fresh
    if touched:
        merged = spark.read.schema(new_rows.schema).parquet(*touched).unionByName(fresh).dropDuplicates(key)
    merged.withColumn(YEAR, year).write.partitionBy(YEAR).parquet(f"{table_path.rstrip('/')}/load={number}")
    return read_merged(spark, table_path, new_rows.schema)


def ingest_daily_bars(
    spark: SparkSession, paths: list[str], history_path: str, quarantine_path: str
) -> DataFrame:
    """Load bar files into the history table and the quarantine table; return the history."""
    check_schema(spark, paths)
    raw = spark.read.schema(DAILY_BARS).parquet(*paths)
    merge_into(spark, incomplete_rows(raw), quarantine_path, key=None)
    return merge_into(spark, complete_rows(raw), history_path, key=BAR_KEY)
