"""Merging deliveries of daily bars into the history table. All bars here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spikeguard.session import work_path
from spikeguard.sources.ingest import SchemaMismatch, ingest_daily_bars, read_merged
from spikeguard.sources.tables import DAILY_BARS


def bars(spark, *rows):
    full = [(s, dt.datetime(y, 3, 1), price, 2.0, 0.5, 1.5, 100, 0.0, 0.0) for s, y, price in rows]
    return spark.createDataFrame(full, DAILY_BARS)


def delivered(spark, *rows) -> str:
    path = work_path(spark, "delivery")
    bars(spark, *rows).write.parquet(path)
    return path


def stored(df):
    return sorted((r["symbol"], r["ts"].year) for r in df.collect())


def test_a_delivery_adds_to_the_table_and_touches_only_its_years(spark):
    history, quarantine = work_path(spark, "history"), work_path(spark, "quarantine")
    ingest_daily_bars(spark, [delivered(spark, ("AAAA", 2024, 1.0), ("AAAA", 2025, 1.0))], history, quarantine)
    second = delivered(spark, ("AAAA", 2025, 1.0), ("BBBB", 2025, 1.0), ("CCCC", 2025, float("nan")))
    for _ in range(2):
        table = ingest_daily_bars(spark, [second], history, quarantine)
        assert stored(table) == [("AAAA", 2024), ("AAAA", 2025), ("BBBB", 2025)]
        assert stored(read_merged(spark, quarantine)) == [("CCCC", 2025)]
    assert any("load=0/bar_year=2024" in f for f in table.inputFiles())


def test_a_bar_of_new_year_stays_one_in_any_time_zone(spark):
    history, quarantine = work_path(spark, "history"), work_path(spark, "quarantine")
    path = work_path(spark, "delivery")
    midnight = F.timestamp_seconds(F.lit(1_735_689_600)).alias("ts")
    bars(spark, ("AAAA", 2025, 1.0)).withColumn("ts", midnight).write.parquet(path)
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert ingest_daily_bars(spark, [path], history, quarantine).count() == 1
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_merge_that_stopped_midway_changes_nothing(spark):
    history, quarantine = work_path(spark, "history"), work_path(spark, "quarantine")
    first = delivered(spark, ("AAAA", 2025, 1.0))
    ingest_daily_bars(spark, [first], history, quarantine)
    # Half of a load, without the file that completes it.
    half = bars(spark, ("ZZZZ", 2025, 1.0)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{history}/load=1/bar_year=2025")
    assert stored(read_merged(spark, history)) == [("AAAA", 2025)]
    again = ingest_daily_bars(spark, [first, delivered(spark, ("BBBB", 2025, 1.0))], history, quarantine)
    assert stored(again) == [("AAAA", 2025), ("BBBB", 2025)]


def test_one_file_without_a_column_fails_the_whole_folder(spark):
    folder = delivered(spark, ("AAAA", 2025, 1.0))
    bars(spark, ("BBBB", 2025, 1.0)).drop("volume").write.mode("append").parquet(folder)
    history = work_path(spark, "history")
    with pytest.raises(SchemaMismatch):
        ingest_daily_bars(spark, [folder], history, work_path(spark, "quarantine"))
    assert read_merged(spark, history).isEmpty()
