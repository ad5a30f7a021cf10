"""Hourly bars from a stream of ticks: late ticks, copies, restarts and the first moments of a continuous run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spikeguard.operators.bars import hourly_bars_from_ticks
from spikeguard.operators.ticks import valid_ticks
from spikeguard.plans.live import tick_stream_hourly_bars
from spikeguard.sources.tables import TICKS, read_ticks
from spikeguard.streaming import live as L

BAR = ["symbol", "window_start", "open", "high", "low", "close", "volume", "n_ticks"]
DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*BAR).collect())


def test_one_run_gives_the_closed_bars_of_the_batch_job(spark, small_dir, tmp_path):
    out = str(tmp_path / "bars")
    got = tick_stream_hourly_bars(spark, small_dir, out)
    ticks = read_ticks(spark, small_dir)
    latest = valid_ticks(ticks).agg(F.max("ts")).first()[0]
    closed = F.col("window_start") + F.expr("INTERVAL 2 HOURS") <= F.lit(latest)
    assert rows(got) == rows(hourly_bars_from_ticks(ticks).where(closed))
    assert L.read_late_ticks(spark, out).count() == 0


def deliver(spark, folder: str, ticks: list[tuple[int, int, float]]) -> None:
    """Add made-up ticks (id, minute of the day, price) to the feed as one file."""
    made = [(i, "AAAA", DAY + dt.timedelta(minutes=m), DAY, p, 10, None, []) for i, m, p in ticks]
    spark.createDataFrame(made, TICKS).coalesce(1).write.mode("append").parquet(f"{folder}/ticks.parquet")


def test_every_tick_is_in_a_bar_or_late(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "bars")
    nan = float("nan")

    def bars() -> dict:
        got = tick_stream_hourly_bars(spark, feed, out)
        return {int((r["window_start"] - DAY.replace(tzinfo=None)).total_seconds() // 60): tuple(r[c] for c in BAR[2:]) for r in got.collect()}

    deliver(spark, feed, [(1, 870, 10.0), (2, 880, 12.0), (3, 935, 11.0), (4, 940, nan)])
    assert bars() == {}
    # A tick out of order for an open window counts, and so does the first copy of a tick.
    deliver(spark, feed, [(5, 875, 9.0), (2, 880, 12.0), (6, 1000, 20.0)])
    assert bars() == {870: (10.0, 12.0, 9.0, 12.0, 30, 3)}
    # Now the first window is closed.
    deliver(spark, feed, [(7, 871, 99.0), (5, 875, 9.0), (8, 936, 13.0), (9, 1060, 5.0)])
    expected = {870: (10.0, 12.0, 9.0, 12.0, 30, 3), 930: (11.0, 13.0, 11.0, 13.0, 20, 2)}
    assert bars() == expected
    assert [r["tick_id"] for r in L.read_late_ticks(spark, out).collect()] == [7]
    # A restart and copies of late ticks change nothing.
    deliver(spark, feed, [(7, 871, 99.0), (4, 940, nan)])
    assert bars() == expected and bars() == expected
    assert L.read_late_ticks(spark, out).count() == 1


def test_continuous_run_starts_empty(spark, small_dir, tmp_path):
    before = {q.id for q in spark.streams.active}
    try:
        first = tick_stream_hourly_bars(spark, small_dir, str(tmp_path / "bars"), until_caught_up=False)
        assert first.columns == BAR
        first.count()
    finally:
        for query in spark.streams.active:
            if query.id not in before:
                query.processAllAvailable()
                query.stop()
    assert L.read_hourly_bars(spark, str(tmp_path / "bars")).count() > 0
