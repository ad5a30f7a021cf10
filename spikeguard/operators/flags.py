"""Analyst reviews of daily bars: normalising typed symbols, current verdicts,
disagreements, orphan reviews and attaching verdicts to bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small
from spikeguard.operators.cleaning import BAR_KEY


def typed_symbol(symbol: Column) -> Column:
    """A symbol as typed, without white space of any kind around it and in upper case."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def normalize_symbol(flags: DataFrame) -> DataFrame:
    """Typed symbols trimmed of surrounding white space and upper-cased."""
    return flags.withColumn("symbol", typed_symbol(F.col("symbol")))


def latest_flags(flags: DataFrame) -> DataFrame:
    """Per normalised (symbol, ts): the latest review (ties: largest flag_id) and the review count."""
    order = F.struct(F.col("flagged_ts"), F.col("flag_id"))
    row = F.struct("flag", "flag_id", "reviewer", "flagged_ts")
    return (
        normalize_symbol(flags)
        .groupBy(*BAR_KEY)
        .agg(F.max_by(row, order).alias("f"), F.count(F.lit(1)).alias("n_reviews"))
        .select(*BAR_KEY, "f.flag", "f.flag_id", "f.reviewer", "f.flagged_ts", "n_reviews")
    )


def flag_conflicts(flags: DataFrame) -> DataFrame:
    """Bars with at least one anomaly (-1) and at least one normal (1) review."""
    return (
        normalize_symbol(flags)
        .groupBy(*BAR_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("flag") == -1).cast("long").alias("n_anomaly"),
            F.count_if(F.col("flag") == 1).cast("long").alias("n_normal"),
        )
        .where((F.col("n_anomaly") > 0) & (F.col("n_normal") > 0))
    )


def flags_without_bars(flags: DataFrame, daily: DataFrame) -> DataFrame:
    """Reviews whose normalised symbol and date match no stored daily bar."""
    keys = daily.select(*BAR_KEY).dropDuplicates()
    norm = flags.select("flag_id", F.col("symbol").alias("symbol_as_typed"), "ts").withColumn(
        "symbol", typed_symbol(F.col("symbol_as_typed"))
    )
    return norm.join(keys, on=BAR_KEY, how="left_anti").select(
        "flag_id", F.col("symbol_as_typed").alias("symbol"), "ts"
    )


def attach_flags(bars: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join bars with their latest review: adds ``analyst_flag`` and ``flag_id``."""
    latest = latest_flags(flags).select(*BAR_KEY, F.col("flag").alias("analyst_flag"), "flag_id")
    # Reviews are few next to bars: broadcast them (behind a count check) so the
    # bars are not shuffled to meet them.
    return join_small(bars, latest, BAR_KEY, "left")
