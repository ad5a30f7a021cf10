"""Jobs over the intraday feeds: trade ticks, polled bars, the shared event table
and analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import any_missing
from spikeguard.operators import bars as B
from spikeguard.operators import flags as FL
from spikeguard.operators import profile as P
from spikeguard.operators import sketches as S
from spikeguard.operators import ticks as TK
from spikeguard.operators.adjust import reconcile_bars
from spikeguard.session import reliable, work_path
from spikeguard.sources.tables import read_daily_bars, read_events, read_flags, read_polls, read_ticks

TICK_STAT_COLUMNS = ["price", "size"]


def hourly_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-aligned hourly bars (windows from hh:30) of valid ticks per symbol."""
    return B.hourly_bars_from_ticks(read_ticks(spark, data_dir))


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of valid ticks per symbol and UTC date."""
    return B.daily_bars_from_ticks(read_ticks(spark, data_dir))


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider's daily bars against the trades of the same days.

    An odd price that the trades confirm is a real move; one that they don't is an error
    of the provider.
    """
    trade_bars = reliable(daily_bars_from_ticks(spark, data_dir), "trade-bars")
    return reconcile_bars(read_daily_bars(spark, data_dir), trade_bars)


def trailing_day_bars(spark: SparkSession, data_dir: str, period: str = "1 day", width: str = "60 minutes") -> DataFrame:
    """Hourly bars over the day before each symbol's latest trade, as a live fetch returns them."""
    return B.trailing_bars(read_ticks(spark, data_dir), period, width)


def event_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars of event values per event type, on clock hours of the stored time."""
    return B.value_bars(read_events(spark, data_dir), "1 hour")


def event_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of event values per event type, on calendar days of the stored time."""
    return B.value_bars(read_events(spark, data_dir), "1 day")


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tick_id, all columns as stored."""
    return TK.dedupe_ticks(read_ticks(spark, data_dir))


def validate_ticks(spark: SparkSession, data_dir: str, valid_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Write valid ticks to a table and quarantined ones, with their reason, to another.

    Returns the quarantine table.
    """
    classified = TK.classify_ticks(read_ticks(spark, data_dir)).persist()
    valid, quarantined = TK.split_valid(classified)
    valid_path = valid_path or work_path(spark, "valid-ticks")
    quarantine_path = quarantine_path or work_path(spark, "quarantined-ticks")
    valid.write.mode("overwrite").parquet(valid_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()
    return spark.read.parquet(quarantine_path)


def latest_tick_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid trade of each symbol by trade time."""
    return TK.latest_tick(read_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str, delay: str = "1 hour") -> DataFrame:
    """Ticks behind an arrival-order event-time watermark of ``delay``."""
    return TK.late_ticks(read_ticks(spark, data_dir), delay)


def _tick_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.dedupe_ticks(read_ticks(spark, data_dir))


def tick_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of tick price and size per symbol."""
    values = reliable(_tick_values(spark, data_dir).select("symbol", *TICK_STAT_COLUMNS), "tick-values")
    return P.describe(values, TICK_STAT_COLUMNS, ["symbol"], drop_empty=True)


def tick_describe_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As ``tick_describe`` with approximate quartiles (rank error about n / accuracy)."""
    return P.describe(_tick_values(spark, data_dir), TICK_STAT_COLUMNS, ["symbol"], approx=True,
                      accuracy=accuracy, drop_empty=True)


def tick_histogram(spark: SparkSession, data_dir: str, bins: int = P.DEFAULT_BINS) -> DataFrame:
    """Twenty equal-width bins of valid tick prices per symbol, empty bins included."""
    valid = reliable(TK.valid_ticks(read_ticks(spark, data_dir)).select("symbol", "price"), "valid-ticks")
    return P.histogram(valid, ["price"], ["symbol"], bins).drop("column_name")


def tick_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks priced strictly beyond their symbol's 1.5 IQR fences."""
    valid = reliable(
        TK.valid_ticks(read_ticks(spark, data_dir)).select("tick_id", "symbol", "ts", "price"), "valid-ticks"
    )
    out = P.box_outliers(valid, ["price"], ["symbol"], ["tick_id", "ts"])
    return out.select("tick_id", "symbol", "ts", F.col("value").alias("price"), "lo_fence", "hi_fence")


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day of polling: poll count, span, largest gap and broken rows."""
    polls = read_polls(spark, data_dir)
    # Days are UTC calendar days whatever the session time zone (windows align to the epoch).
    day = F.window("polled_ts", "1 day").start.alias("day")
    rows = polls.groupBy("symbol", day).agg(
        F.countDistinct("poll_id").alias("n_polls"),
        F.min("polled_ts").alias("first_polled_ts"),
        F.max("polled_ts").alias("last_polled_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_missing(polls)).cast("long").alias("n_broken"),
    )
    # Gaps between consecutive distinct poll times: one row per poll time per day,
    # so the ordered window sees the poll schedule, not the bar rows.
    times = polls.select("symbol", day, F.unix_micros("polled_ts").alias("_us")).dropDuplicates()
    w = Window.partitionBy("symbol", "day").orderBy("_us")
    gaps = (
        times.withColumn("_gap", (F.col("_us") - F.lag("_us").over(w)) / F.lit(1e6))
        .groupBy("symbol", "day")
        .agg(F.max("_gap").alias("max_gap_seconds"))
    )
    return rows.join(gaps, on=["symbol", "day"], how="left").select(
        "symbol", "day", "n_polls", "first_polled_ts", "last_polled_ts", "max_gap_seconds", "n_rows", "n_broken"
    )


def latest_analyst_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current analyst verdict per reviewed bar, symbols normalised."""
    return FL.latest_flags(read_flags(spark, data_dir))


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed bars with both an anomaly and a normal verdict."""
    return FL.flag_conflicts(read_flags(spark, data_dir))


def flags_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming a symbol and date that has no stored daily bar."""
    return FL.flags_without_bars(read_flags(spark, data_dir), read_daily_bars(spark, data_dir))


def daily_price_sketches(spark: SparkSession, data_dir: str, table_path: str | None = None, days: int = 7) -> DataFrame:
    """Price quartiles of each symbol's trailing week on every date with trades, from stored daily summaries.

    The summaries are written to ``table_path``. ``operators.sketches`` adds later dates to
    such a table without rereading older trades, and gives the quartiles of other periods.
    """
    table_path = table_path or work_path(spark, "price-sketches")
    S.store_sketches(read_ticks(spark, data_dir), table_path)
    return S.trailing_quartiles(S.read_sketches(spark, table_path), days)
