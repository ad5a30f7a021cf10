"""Rating bars for review: held-out verdicts, and laws on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spikeguard.operators.triage import FEATURES, has_both_kinds, rate_by_fold, review_features
from spikeguard.plans.detection import clean_daily
from spikeguard.plans.evaluation import attach_analyst_flags, rate_new_bars, review_triage
from spikeguard.sources.tables import DAILY_BARS

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def history(spark, n: int = 120):
    """A made-up history in which the open of every sixth bar jumps; these are called anomalies."""
    rows = [
        ("AAAA", START + dt.timedelta(days=i), 150.0 if i % 6 == 5 else 100.0 + i % 3, 101.0, 99.0, 100.0, 1000 + i, 0.0, 0.0)
        for i in range(n)
    ]
    return review_features(spark.createDataFrame(rows, DAILY_BARS))


def rated(df) -> dict:
    return {r["ts"]: r["anomaly_probability"] for r in rate_by_fold(df).collect()}


def test_held_out_verdicts_are_ranked(spark, mid_dir, tmp_path):
    path = str(tmp_path / "classifier")
    rows = review_triage(spark, mid_dir, path)
    got = {(r["symbol"], r["ts"]): r for r in rows.collect()}
    want = {(r["symbol"], r["ts"]): r["analyst_flag"] for r in attach_analyst_flags(spark, mid_dir).collect()}
    assert {k: r["analyst_flag"] for k, r in got.items()} == want
    assert all(0.0 <= r["anomaly_probability"] <= 1.0 for r in got.values())
    bad = [r["anomaly_probability"] for r in got.values() if r["analyst_flag"] == -1]
    good = [r["anomaly_probability"] for r in got.values() if r["analyst_flag"] == 1]
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    assert wins / (len(bad) * len(good)) >= 0.65

    fresh = rate_new_bars(clean_daily(spark, mid_dir), path)
    assert fresh.where(F.col("anomaly_probability").between(0, 1)).count() == len(got)


def test_own_verdict_has_no_effect(spark):
    flag = F.when(F.col("open") == 150.0, -1).otherwise(1)
    bars = history(spark).withColumn("analyst_flag", flag)
    before = rated(bars)
    assert min(p for ts, p in before.items() if (ts - min(before)).days % 6 == 5) > 0.5
    chosen = F.col("ts") == F.lit(START + dt.timedelta(days=65))
    key = [ts for ts in before if (ts - min(before)).days == 65][0]
    for other in (F.lit(1), F.lit(None).cast("int")):
        changed = rated(bars.withColumn("analyst_flag", F.when(chosen, other).otherwise(flag)))
        assert changed[key] == pytest.approx(before[key], abs=1e-12)


@pytest.mark.parametrize("flag", [None, 1, -1])
def test_one_kind_of_verdict_rates_nothing(spark, flag):
    bars = history(spark, 12).withColumn("analyst_flag", F.lit(flag).cast("int"))
    assert not has_both_kinds(bars)
    assert set(rated(bars).values()) == {None}
    assert rated(bars.limit(0)) == {}


def test_features_take_odd_prices_and_look_only_back(spark):
    odd = [("AAAA", START, 0.0, float("inf"), -1.0, 100.0, 0, 0.0, 0.0), ("AAAA", START + dt.timedelta(days=1), 200.0, 1.0, 1.0, 100.0, 5, 0.0, 0.0)]
    first, second = review_features(spark.createDataFrame(odd, DAILY_BARS)).orderBy("ts").collect()
    assert [first[c] for c in FEATURES] == [0.0] * len(FEATURES)
    assert second["open_off_past"] == pytest.approx(0.6931, abs=1e-3) and second["volume_up"] == 0.0
