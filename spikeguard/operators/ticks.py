"""Trade-tick hygiene: deduplication, validation, latest trade and lateness.

A feed re-delivers some ticks; copies share their ``tick_id`` and every value, so
deduplication is a hash-partitioned ``dropDuplicates`` on ``tick_id`` (no hot key:
ids are unique per tick).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small

TICK_KEY = ["tick_id"]

# Validation checks in the order they are applied; a tick gets the first that fails.
CHECKS = ["null_price", "nonfinite_price", "nonpositive_price", "null_size", "nonpositive_size"]


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id``."""
    return ticks.dropDuplicates(TICK_KEY)


def price_is_valid():
    p = F.col("price")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicated ticks with a price that is present, not NaN and positive."""
    return dedupe_ticks(ticks.where(price_is_valid()))


def rejection_reason():
    """The first failing check of a tick, or null when it passes them all."""
    p, s = F.col("price"), F.col("size")
    infinite = (p == F.lit(float("inf"))) | (p == F.lit(float("-inf")))
    return (
        F.when(p.isNull(), F.lit("null_price"))
        .when(F.isnan(p) | infinite, F.lit("nonfinite_price"))
        .when(p <= 0, F.lit("nonpositive_price"))
        .when(s.isNull(), F.lit("null_size"))
        .when(s <= 0, F.lit("nonpositive_size"))
    )


def classify_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicated ticks with a ``reason`` column (null for valid ticks)."""
    return dedupe_ticks(ticks).withColumn("reason", rejection_reason())


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid ticks as stored, quarantined ticks with their reason)."""
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull()).select(
        "tick_id", "symbol", "ts", "price", "size", "reason"
    )
    return valid, quarantined


def latest_tick(ticks: DataFrame) -> DataFrame:
    """Per symbol, the valid tick with the greatest ts (ties: largest tick_id)."""
    order = F.struct(F.col("ts"), F.col("tick_id"))
    row = F.struct("tick_id", "ts", "price", "size")
    return (
        valid_ticks(ticks)
        .groupBy("symbol")
        .agg(F.max_by(row, order).alias("t"))
        .select("symbol", "t.tick_id", "t.ts", "t.price", "t.size")
    )


def _earlier_max_scan(batches):
    """Per partition, sorted by arrival: the greatest ``ts`` among rows that arrived
    strictly earlier in the same partition (ties in arrival time share a value)."""
    import numpy as np
    from pyspark import TaskContext

    none = np.iinfo(np.int64).min
    pid = TaskContext.get().partitionId()
    before_run = none  # max ts of rows before the current arrival run
    run_rx = None  # arrival time of the current run
    run_max = none  # max ts within the current run
    for pdf in batches:
        if pdf.empty:
            continue
        rx = pdf["_sg_rx"].to_numpy()
        ts = pdf["_sg_tx"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], rx[1:] != rx[:-1])))
        continuing = run_rx is not None and rx[0] == run_rx
        maxima = np.maximum.reduceat(ts, starts)
        if continuing:
            first_before = before_run
            maxima[0] = max(maxima[0], run_max)
        else:
            first_before = max(before_run, run_max)
        before = np.maximum(first_before, np.concatenate(([none], np.maximum.accumulate(maxima)[:-1])))
        run_of_row = np.repeat(np.arange(starts.size), np.diff(np.append(starts, rx.size)))
        prior = before[run_of_row]
        before_run, run_rx, run_max = int(before[-1]), int(rx[-1]), int(maxima[-1])
        out = pdf.copy()
        out["_sg_part"] = pid
        out["_sg_inner"] = np.where(prior == none, np.nan, prior.astype(np.float64))
        yield out


def late_ticks(ticks: DataFrame, delay: str = "1 hour", partitions: int | None = None) -> DataFrame:
    """Ticks that fall behind an event-time watermark driven by arrival order.

    A tick's watermark is the greatest ``ts`` among ticks received strictly
    earlier, minus ``delay``; it is late when its ``ts`` is strictly before it.

    The running maximum is a distributed scan: ticks are range-partitioned by
    arrival time (balanced by its quantiles, so a burst is spread), each
    partition is scanned in arrival order, and the maxima of all earlier
    partitions come from a prefix over the small per-partition table.
    """
    from pyspark.sql import types as T

    from spikeguard.session import reliable

    spark = ticks.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    t = dedupe_ticks(ticks).select(
        "tick_id", "symbol", "ts", "received_ts",
        F.unix_micros("received_ts").alias("_sg_rx"), F.unix_micros("ts").alias("_sg_tx"),
    )
    ranged = t.repartitionByRange(n, "_sg_rx").sortWithinPartitions("_sg_rx")
    schema = T.StructType(
        t.schema.fields + [T.StructField("_sg_part", T.IntegerType()), T.StructField("_sg_inner", T.DoubleType())]
    )
    scanned = reliable(ranged.mapInPandas(_earlier_max_scan, schema), "late-ticks-scan")
    parts = scanned.groupBy("_sg_part").agg(F.max("_sg_tx").alias("_sg_pmax"))
    # One row per partition of the scan: its size follows the partition count, not the feed.
    prior_parts = parts.select(
        "_sg_part",
        F.max("_sg_pmax").over(Window.orderBy("_sg_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_sg_prior"),
    )
    joined = join_small(scanned, prior_parts, ["_sg_part"], "inner")
    high = F.greatest(F.col("_sg_inner").cast("long"), F.col("_sg_prior"))
    wm = F.timestamp_micros(high) - F.expr(f"INTERVAL {delay}")
    return (
        joined.withColumn("watermark_ts", wm)
        .where(F.col("ts") < F.col("watermark_ts"))
        .select("tick_id", "symbol", "ts", "received_ts", "watermark_ts")
    )
