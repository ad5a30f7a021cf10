"""Trees that each day's trades update, against a version that counts every cell plainly."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spikeguard.operators.online_trees import tree_starts
from spikeguard.operators.ticks import valid_ticks
from spikeguard.plans import live
from spikeguard.session import work_path
from spikeguard.sources.tables import read_ticks


def plain_density(x: float, reference: list[float], s: float) -> float:
    w = 2 * max(s, 1 - s)
    for depth in range(16):
        cells = 2**depth

        def cell(v: float) -> int:
            return min(max(math.floor((v - (s - w)) / (2 * w) * cells), 0), cells - 1)

        m = sum(cell(v) == cell(x) for v in reference)
        if m <= len(reference) / 10:
            break
    return cells * m / len(reference)


def test_scores_equal_a_plain_version(spark, small_dir):
    got = {r["tick_id"]: r for r in live.online_detection(spark, small_dir).collect()}
    ticks = valid_ticks(read_ticks(spark, small_dir)).collect()
    assert set(got) == {t["tick_id"] for t in ticks} and len(got) == len(ticks)
    prices = defaultdict(lambda: defaultdict(list))
    for t in ticks:
        prices[t["symbol"]][t["ts"].date()].append(t["price"])
    starts = tree_starts(25, 42)
    for t in ticks[::40]:
        days = prices[t["symbol"]]
        earlier = [d for d in sorted(days) if d < t["ts"].date()]
        row = got[t["tick_id"]]
        if not earlier:
            assert row["n_reference"] is None and row["score"] is None
            continue
        unit = 2 * statistics.median(days[min(days)])
        reference = [p / unit for p in days[earlier[-1]]]
        want = sum(plain_density(t["price"] / unit, reference, s) for s in starts) / len(starts)
        assert row["n_reference"] == len(reference) and row["score"] == pytest.approx(want)


def test_arrival_order_and_restarts_change_nothing(spark, small_dir):
    want = live.online_detection(spark, small_dir).withColumn("score", F.round("score", 9))
    source, out = work_path(spark, "late-feed"), work_path(spark, "online")
    ticks = read_ticks(spark, small_dir)
    # The second half comes first, then the first half, then everything again.
    middle = ticks.approxQuantile("tick_id", [0.5], 0.0)[0]
    for part in (ticks.where(F.col("tick_id") > middle), ticks.where(F.col("tick_id") <= middle), ticks):
        part.coalesce(1).write.mode("append").parquet(f"{source}/ticks.parquet")
        got = live.online_detection(spark, source, out)
    got = got.withColumn("score", F.round("score", 9))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
