"""Unusual stretches, price levels, robust distances and joint flags, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from spikeguard.operators import joint, robust, series
from spikeguard.plans import detection, patterns


def plain_profile(values, m):
    z = []
    for i in range(len(values) - m + 1):
        run = np.array(values[i : i + m])
        z.append((run - run.mean()) / run.std() if run.min() < run.max() else np.zeros(m))
    found = []
    for i, a in enumerate(z):
        others = [(math.sqrt(((a - b) ** 2).sum()), j) for j, b in enumerate(z) if abs(i - j) >= m]
        if others:
            least = min(others)[0]
            found.append((i, least, min(j for d, j in others if d <= least * (1 + 1e-9))))
    return found


def days(*values, symbol="A"):
    start = dt.datetime(2020, 1, 1)
    return [(symbol, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]


def test_stretches_equal_brute_force_also_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(series, "STRETCHES_PER_TASK", 37)
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(size=150)).round(2) + 50
    walk[40:60] = 7.0
    walk[100:120] = 7.0
    sine = np.tile(np.sin(np.arange(12)).round(3), 9)
    rows = days(*walk) + days(*sine, symbol="B") + days(1, 2, 3, symbol="C")
    got = series.discords(spark.createDataFrame(rows, "symbol string, ts timestamp, open double"), 8, 3).collect()
    assert {r["symbol"] for r in got} == {"A", "B"}
    for symbol, values in (("A", walk), ("B", sine)):
        left, want = plain_profile(values, 8), []
        while left and len(want) < 3:
            greatest = max(d for _, d, _ in left)
            best = min(x for x in left if x[1] >= greatest * (1 - 1e-9))
            want.append(best)
            left = [x for x in left if abs(x[0] - best[0]) >= 8]
        mine = sorted((r for r in got if r["symbol"] == symbol), key=lambda r: r["rank"])
        place = {ts: i for i, (_, ts, _) in enumerate(days(*values))}
        assert [(place[r["start_ts"]], place[r["match_start_ts"]]) for r in mine] == [(i, j) for i, _, j in want]
        assert [r["distance"] for r in mine] == pytest.approx([d for _, d, _ in want], abs=1e-6)
        assert all(place[r["end_ts"]] - place[r["start_ts"]] == 7 for r in mine)


def plain_division(values, penalty):
    values = np.array(values, dtype=float)
    z = (values - values.mean()) / values.std() if values.min() < values.max() else values * 0
    n, best = len(values), None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [*cuts, n]
            parts = [z[a:b] for a, b in zip([0, *cuts], ends)]
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
            if best is None or cost < best[0] - 1e-9 * best[0]:
                best = cost, ends
    return best[1]


def test_division_equals_trying_all(spark):
    rng = np.random.default_rng(3)
    for trial in range(40):
        values = rng.integers(0, 4, size=int(rng.integers(1, 11))) + 5.0 * (rng.random() < 0.5)
        penalty = [2 * math.log(len(values)), 0.5, 1.0][trial % 3]
        assert series.divide(values, penalty) == plain_division(values, penalty)
        assert series.divide(values * 3.0, penalty) == series.divide(values, penalty)


def test_levels_are_found_and_described(spark, small_dir):
    rows = days(*[10.0] * 40, *[20.0] * 30, *[5.0] * 50) + days(3, symbol="B")
    got = series.regimes(spark.createDataFrame(rows, "symbol string, ts timestamp, open double")).collect()
    got = {(r["symbol"], r["regime"]): (r["n_bars"], r["mean_open"], r["change_pct"]) for r in got}
    assert got == {("A", 1): (40, 10.0, None), ("A", 2): (30, 20.0, 100.0), ("A", 3): (50, 5.0, -75.0), ("B", 1): (1, 3.0, None)}
    stored = patterns.price_regimes(spark, small_dir)
    n = series.finite_series(detection.clean_daily(spark, small_dir)).count()
    assert stored.agg({"n_bars": "sum"}).first()[0] == n


def test_core_is_the_tightest_half_and_ignores_outliers():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(13, 3))
    inside, distance = robust.tightest_half(x, 1)
    halves = [list(c) for c in itertools.combinations(range(13), 8)]
    smallest = min(np.linalg.det(np.cov(x[h].T)) for h in halves)
    assert inside.sum() == 8 and np.linalg.det(np.cov(x[inside].T)) <= 1.01 * smallest
    assert distance[inside].max() <= distance[~inside].min()
    large = rng.normal(size=(400, 3)) * [1.0, 0.1, 5.0]
    large[:100] += 50
    core, near = robust.tightest_half(large, 1)
    large[:100] += 5_000
    again, far = robust.tightest_half(large, 1)
    assert not core[:100].any() and (core == again).all() and np.allclose(near[100:], far[100:])
    assert robust.tightest_half(np.ones((50, 3))) is None and robust.tightest_half(x[:3]) is None
    plane = np.concatenate([rng.normal(size=(60, 3)) * [1, 1, 0], rng.normal(size=(20, 3))])
    assert robust.tightest_half(plane) is None


def test_search_for_the_core_measures_all_rows_twice_per_start(monkeypatch):
    measured = []
    squares = robust._squares
    monkeypatch.setattr(robust, "_squares", lambda *a: measured.append(1) or squares(*a))
    robust.tightest_half(np.random.default_rng(0).normal(size=(400, 3)), starts=100)
    assert len(measured) < 2 * 100 + robust.FINALISTS * 30


def test_robust_distances_of_stored_bars(spark, small_dir):
    got = patterns.robust_distance(spark, small_dir).toPandas()
    assert len(got) and not got[patterns.MOVE_FEATURES].isna().any().any()
    for _, part in got.groupby("symbol"):
        assert part.in_core.sum() == (len(part) + 4) // 2 and part.distance.median() == pytest.approx(1)
        assert ((part.distance > np.percentile(part.distance, 99)) == (part.anomaly_label == -1)).all()


def test_joint_flags_equal_a_plain_count(spark):
    rng = np.random.default_rng(8)
    start = dt.datetime(2020, 1, 1)
    rows = [
        (f"S{s}", start + dt.timedelta(days=d), -1 if rng.random() < 0.1 + 0.2 * (d % 7 == 0) else 1)
        for s in range(23) for d in range(60) if rng.random() < 0.9
    ]
    frame = spark.createDataFrame(rows, "symbol string, ts timestamp, anomaly_label int")
    bars, flags = {}, {}
    for symbol, ts, label in rows:
        bars.setdefault(symbol, set()).add(ts)
        flags.setdefault(symbol, set()).update([ts] if label == -1 else [])
    want = set()
    for a, b in itertools.combinations(sorted(bars), 2):
        common, both = bars[a] & bars[b], flags[a] & flags[b]
        if len(both) >= 3:
            want.add((a, b, len(common), len(flags[a] & common), len(flags[b] & common), len(both)))
    for per_block in (5, 200):
        got = joint.joint_flags(frame, 3, per_block).collect()
        assert {tuple(r)[:6] for r in got} == want and len(got) == len(want)
        assert all(r["lift"] == pytest.approx(r["n_both"] * r["n_days"] / (r["n_a"] * r["n_b"])) for r in got)


def test_joint_anomalies_runs_on_stored_bars(spark, small_dir):
    got = patterns.joint_anomalies(spark, small_dir, min_days=1).collect()
    assert all(r["symbol_a"] < r["symbol_b"] and r["n_both"] <= min(r["n_a"], r["n_b"]) <= r["n_days"] for r in got)
