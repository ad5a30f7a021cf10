"""Comparing and correcting the provider's bars: dividend adjustment, and daily bars
next to the bars of the same days' trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.operators.cleaning import BAR_KEY, distinct_bars
from spikeguard.sources.tables import BAR_PRICE_COLUMNS


def is_finite(value: Column) -> Column:
    """True for numbers that are neither NaN nor infinite; null for null."""
    return F.abs(value) < float("inf")


def adjust_for_dividends(daily: DataFrame) -> DataFrame:
    """Distinct bars with their prices lowered by all later dividends, and the ``factor`` that did it.

    A dividend takes the share ``dividend / base`` off all earlier prices. Its base is the
    symbol's last finite, positive close before it. Dividends without a base, or not between
    0 and their base, change nothing. Missing prices stay missing; volumes, dividends and
    splits stay as stored.

    Both windows share one shuffle by symbol. A symbol has at most one bar a day, so its
    history fits a task.
    """
    history = Window.partitionBy("symbol")
    before = history.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    # Newest first, so that the product runs on from bar to bar.
    after = history.orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    close, dividend = F.col("close"), F.col("dividends")
    base = F.last(F.when(is_finite(close) & (close > 0), close), ignorenulls=True).over(before)
    kept = F.when((dividend > 0) & (dividend < F.col("_base")), 1 - dividend / F.col("_base"))
    adjusted = (
        distinct_bars(daily)
        .withColumn("_base", base)
        .withColumn("_kept", kept)
        .withColumn("factor", F.coalesce(F.product("_kept").over(after), F.lit(1.0)))
    )
    prices = {name: F.col(name) * F.col("factor") for name in BAR_PRICE_COLUMNS}
    return adjusted.withColumns(prices).select(*daily.columns, "factor")


def reconcile_bars(daily: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """The provider's daily bars next to the bars of the same days' trades.

    One row per symbol and day that either side has, from the first to the last day with
    trades. Differences are in percent of the trade price, null unless both prices are
    finite. ``trade_bars`` is read twice. Without any trade bar there are no rows.
    """
    span = trade_bars.agg(F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last")).first()
    # As constants, the bounds reach the scan of the history and prune it.
    traded = [F.timestamp_micros(F.lit(span[name]).cast("long")) for name in ("first", "last")]
    provider = distinct_bars(daily.where(F.col("ts").between(*traded))).select(
        *BAR_KEY, F.struct(*BAR_PRICE_COLUMNS).alias("provider")
    )
    trades = trade_bars.select(*BAR_KEY, F.struct(*BAR_PRICE_COLUMNS, "n_ticks").alias("trade"))

    def difference(name: str) -> Column:
        ours, theirs = F.col(f"trade.{name}"), F.col(f"provider.{name}")
        return F.when(is_finite(ours) & is_finite(theirs), 100 * (F.try_divide(theirs, ours) - 1))

    status = (
        F.when(F.col("trade").isNull(), "provider_only").when(F.col("provider").isNull(), "trades_only").otherwise("both")
    )
    return provider.join(trades, BAR_KEY, "full").select(
        *BAR_KEY,
        status.alias("status"),
        F.col("provider.open").alias("provider_open"),
        F.col("trade.open").alias("trade_open"),
        *[difference(name).alias(f"{name}_diff_pct") for name in BAR_PRICE_COLUMNS],
        F.coalesce(F.col("trade.n_ticks"), F.lit(0)).cast("long").alias("n_ticks"),
    )
