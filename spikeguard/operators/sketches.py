"""Price summaries that merge: quartiles of any period without rereading its trades.

Each symbol and UTC date has one row: the number of valid ticks, their lowest and highest
price, and a KLL sketch of the prices. A sketch keeps a few thousand prices however many
there were (all of them for a quiet day), and merging the sketches of several dates gives
one of the same size and accuracy over all their trades.

The table is stored by date. Storing a date again replaces it, so a repeated or corrected
delivery changes only the dates it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import utc_day, utc_midnight
from spikeguard.operators.ticks import valid_ticks

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Size parameter of the sketches: ranks are off by about 0.3% of the trades, and a sketch takes some 25 KB at most.
SKETCH_SIZE = 1_000

SKETCHES = "symbol string, n long, min double, max double, sketch binary, day int"


def sketch_days(ticks: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per symbol and UTC date of the valid ticks, each tick once.

    Every task summarises its own ticks first, so a hot symbol sends one sketch per task.
    """
    return (
        valid_ticks(ticks)
        .groupBy("symbol", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"), F.min("price").alias("min"), F.max("price").alias("max"),
            F.kll_sketch_agg_double("price", F.lit(size)).alias("sketch"),
        )
        .select("symbol", "n", "min", "max", "sketch", "day")
    )


def store_sketches(ticks: DataFrame, table_path: str, size: int = SKETCH_SIZE) -> None:
    """Summarise all dates of ``ticks`` and put them in the table, in place of what it held for these dates.

    ``ticks`` must hold all trades of its dates; other dates are neither read nor written.
    """
    days = sketch_days(ticks, size).repartition("day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)


def read_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SKETCHES).parquet(table_path)


def _quantiles(sketch: Column) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(name) for name, p in QUARTILES.items()]


def period_quartiles(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per symbol, the statistics of all trades from ``first_day`` to ``last_day`` (dates such as 2026-12-01)."""
    epoch = F.lit("1970-01-01").cast("date")
    first, last = (F.datediff(F.lit(d).cast("date"), epoch) for d in (first_day, last_day))
    merged = sketches.where(F.col("day").between(first, last)).groupBy("symbol").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    return merged.select("symbol", "n", "min", *_quantiles(F.col("sketch")), "max")


def trailing_quartiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per symbol and stored date, the statistics of the ``days`` calendar dates that end with it.

    The window holds one row per date, and at most ``days`` sketches are merged for each.
    """
    period = Window.partitionBy("symbol").orderBy("day").rangeBetween(1 - days, 0)
    kept = F.collect_list("sketch").over(period)
    merged = sketches.select(
        "symbol", "day", F.sum("n").over(period).alias("n"), F.min("min").over(period).alias("min"),
        F.max("max").over(period).alias("max"), kept.alias("kept"),
    )
    rest = F.slice("kept", F.lit(2), F.size("kept"))
    sketch = F.reduce(rest, F.get("kept", F.lit(0)), lambda a, b: F.kll_sketch_merge_double(a, b))
    return merged.withColumn("sketch", sketch).select(
        "symbol", utc_midnight(F.col("day")).alias("day"), "n", "min", *_quantiles(F.col("sketch")), "max"
    )
