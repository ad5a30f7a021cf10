"""Building OHLC bars from trade prints or event values.

Bars are grouped aggregates over a tumbling ``window``: open and close are
``min_by`` / ``max_by`` over an ordering struct (time, then a tie-breaker), high and
low are ``max`` / ``min``. All of them combine map-side, so a symbol that dominates
the feed is still aggregated in parallel before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small
from spikeguard.operators.ticks import valid_ticks

# Provider hourly bars open at minute 30 of each hour (14:30, 15:30, ... UTC).
SESSION_HOUR_OFFSET = "30 minutes"


def tick_bars(ticks: DataFrame, width: str = "60 minutes", start_offset: str = SESSION_HOUR_OFFSET) -> DataFrame:
    """Bars per symbol over valid, deduplicated ticks; windows start at ``start_offset``."""
    valid = valid_ticks(ticks)
    window = F.window("ts", width, width, start_offset)
    return _tick_ohlc(valid, window)


def _tick_ohlc(valid: DataFrame, window: Column, window_name: str = "window_start") -> DataFrame:
    key_open = F.struct(F.col("ts"), F.col("tick_id"))
    p = F.col("price")
    return (
        valid.groupBy("symbol", window.alias("_sg_w"))
        .agg(
            F.min_by(p, key_open).alias("open"),
            F.max(p).alias("high"),
            F.min(p).alias("low"),
            F.max_by(p, key_open).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("volume"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
        .select("symbol", F.col("_sg_w.start").alias(window_name), "open", "high", "low", "close", "volume",
                "n_ticks")
    )


def hourly_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Session-aligned hourly bars: windows [hh:30, hh+1:30) UTC."""
    return tick_bars(ticks, "60 minutes", SESSION_HOUR_OFFSET)


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC date, ``ts`` at 00:00 UTC."""
    valid = valid_ticks(ticks)
    return _tick_ohlc(valid, F.window("ts", "1 day"), window_name="ts")


def trailing_bars(
    ticks: DataFrame, period: str = "1 day", width: str = "60 minutes", start_offset: str = SESSION_HOUR_OFFSET
) -> DataFrame:
    """Bars over the trailing ``period`` before each symbol's latest valid tick.

    Only ticks with ``ts`` in ``(last - period, last]`` are used, as a provider
    returns for a "last day, hourly" request.
    """
    valid = valid_ticks(ticks)
    last = valid.groupBy("symbol").agg(F.max("ts").alias("_sg_last"))
    recent = join_small(valid, last, ["symbol"], "inner").where(
        (F.col("ts") > F.col("_sg_last") - F.expr(f"INTERVAL {period}")) & (F.col("ts") <= F.col("_sg_last"))
    )
    return _tick_ohlc(recent.drop("_sg_last"), F.window("ts", width, width, start_offset))


def value_bars(events: DataFrame, width: str, group: str = "event_type") -> DataFrame:
    """Bars of event values per group over tumbling windows of the stored timestamp.

    Open: earliest ``ts``, ties to the smallest ``event_id`` then value. Close:
    latest ``ts``, ties to the largest ``event_id`` then value. Volume: row count.
    """
    kept = events.where(
        F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )
    order = F.struct(F.col("ts"), F.col("event_id"), F.col("value"))
    v = F.col("value")
    return (
        kept.groupBy(group, F.window("ts", width).alias("_sg_w"))
        .agg(
            F.min_by(v, order).alias("open"),
            F.max(v).alias("high"),
            F.min(v).alias("low"),
            F.max_by(v, order).alias("close"),
            F.count(F.lit(1)).cast("long").alias("volume"),
        )
        .select(group, F.col("_sg_w.start").alias("window_start"), "open", "high", "low", "close", "volume")
    )


def bar_parts(ticks: DataFrame, width: str = "60 minutes", start_offset: str = SESSION_HOUR_OFFSET) -> DataFrame:
    """What ``ticks`` add to the bars of their windows, in a form that ``merge_parts`` can put together."""
    first = F.min_by(F.struct("ts", "tick_id", "price"), F.struct("ts", "tick_id"))
    last = F.max_by(F.struct("ts", "tick_id", "price"), F.struct("ts", "tick_id"))
    return (
        ticks.groupBy("symbol", F.window("ts", width, width, start_offset).alias("w"))
        .agg(
            first.alias("first"), last.alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("volume"), F.count(F.lit(1)).alias("n_ticks"),
        )
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "first", "last", "high",
                "low", "volume", "n_ticks")
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Bars from the parts that separate sets of ticks gave, as if all ticks had come at once."""
    return (
        parts.groupBy("symbol", "window_start")
        .agg(
            F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max("last")["price"].alias("close"), F.sum("volume").alias("volume"), F.sum("n_ticks").alias("n_ticks"),
        )
    )
