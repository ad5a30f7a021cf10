"""Stored price summaries: quartiles of periods within their rank error, and dates replaced as a whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikeguard.operators import sketches as S
from spikeguard.operators.ticks import valid_ticks
from spikeguard.plans import feeds
from spikeguard.session import work_path
from spikeguard.sources.tables import read_ticks


def rank_error(prices: np.ndarray, value: float, p: float) -> float:
    """How far the ranks that ``value`` holds are from the wanted one, in rows."""
    low, high = np.searchsorted(prices, value, "left"), np.searchsorted(prices, value, "right") - 1
    assert high >= low, "not one of the prices"
    wanted = p * (len(prices) - 1)
    return max(low - wanted, wanted - high, 0.0)


@pytest.mark.parametrize("days", [7, 1])
def test_trailing_quartiles_lie_within_the_allowed_error(spark, mid_dir, days):
    got = feeds.daily_price_sketches(spark, mid_dir, days=days).toPandas()
    ticks = valid_ticks(read_ticks(spark, mid_dir)).select("symbol", "ts", "price").toPandas()
    ticks["day"] = ticks.ts.dt.floor("D")
    assert set(zip(got.symbol, got.day)) == set(zip(ticks.symbol, ticks.day)) and len(got) > 0
    for r in got.itertuples():
        age = (r.day - ticks.day).dt.days
        prices = np.sort(ticks.price[(ticks.symbol == r.symbol) & (age >= 0) & (age < days)].to_numpy())
        assert (r.n, r.min, r.max) == (len(prices), prices[0], prices[-1])
        assert r.min <= r.q25 <= r.q50 <= r.q75 <= r.max
        for name, p in S.QUARTILES.items():
            assert rank_error(prices, getattr(r, name), p) <= 0.01 * r.n + 1


def test_a_busy_day_keeps_a_small_summary(spark):
    ticks = spark.range(0, 400_000, 1, 7).select(
        F.col("id").alias("tick_id"), F.lit("A").alias("symbol"), F.timestamp_seconds(F.lit(86_400)).alias("ts"),
        (1 + F.pmod(F.xxhash64("id"), F.lit(1_000_000))).cast("double").alias("price"),
    )
    row = S.sketch_days(ticks).select("n", F.length("sketch").alias("size"), "day").first()
    assert (row["n"], row["day"]) == (400_000, 1) and row["size"] < 40_000


def test_storing_a_date_again_replaces_it_alone(spark, small_dir):
    ticks = read_ticks(spark, small_dir)
    table = work_path(spark, "sketches")
    S.store_sketches(ticks, table)
    first, last = ticks.select(F.min("ts").cast("date").cast("string"), F.max("ts").cast("date").cast("string")).first()
    stats = ["symbol", "n", "min", "max"]
    before = S.read_sketches(spark, table).select("day", *stats).collect()
    S.store_sketches(ticks.unionByName(ticks).where(F.col("ts").cast("date") == F.lit(last).cast("date")), table)
    assert sorted(S.read_sketches(spark, table).select("day", *stats).collect()) == sorted(before)
    whole = S.period_quartiles(S.read_sketches(spark, table), first, last).select(*stats)
    want = valid_ticks(ticks).groupBy("symbol").agg(F.count("*").alias("n"), F.min("price").alias("min"), F.max("price").alias("max"))
    assert sorted(whole.collect()) == sorted(want.collect())
