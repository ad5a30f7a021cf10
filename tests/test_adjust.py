"""Dividend adjustment and the comparison of daily bars with trades, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from spikeguard.operators.adjust import adjust_for_dividends, reconcile_bars
from spikeguard.plans.history import adjusted_history, drop_incomplete_bars
from spikeguard.sources.tables import DAILY_BARS

NAN, INF = float("nan"), float("inf")
TRADE_BARS = "symbol string, ts timestamp, open double, high double, low double, close double, n_ticks long"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def bar(symbol: str, n: int, close: float | None, dividend: float = 0.0, open_: float | None = 100.0) -> tuple:
    return symbol, day(n), open_, 100.0, 100.0, close, 10, dividend, 0.0


def factors(spark, rows: list[tuple]) -> dict:
    out = adjust_for_dividends(spark.createDataFrame(rows, DAILY_BARS)).collect()
    assert len(out) == len(set(rows))
    return {(r["symbol"], r["ts"].day): r["factor"] for r in out}


def test_later_dividends_lower_earlier_prices(spark):
    rows = [bar("AAAA", 2, 100.0), bar("AAAA", 3, 50.0, 10.0), bar("AAAA", 4, 80.0, 5.0), bar("BBBB", 3, 9.0)]
    got = factors(spark, rows + rows)
    assert got[("AAAA", 4)] == 1.0 and got[("BBBB", 3)] == 1.0
    assert got[("AAAA", 3)] == pytest.approx(0.9)
    assert got[("AAAA", 2)] == pytest.approx(0.9 * 0.9)


@pytest.mark.parametrize("close", [None, NAN, INF, 0.0, -1.0])
def test_base_is_the_last_usable_close(spark, close):
    got = factors(spark, [bar("AAAA", 2, 100.0), bar("AAAA", 3, close), bar("AAAA", 4, 1.0, 20.0)])
    assert got[("AAAA", 2)] == pytest.approx(0.8)
    assert got[("AAAA", 3)] == pytest.approx(0.8)


@pytest.mark.parametrize("dividend", [None, NAN, INF, -1.0, 100.0, 101.0])
def test_unusable_dividends_change_nothing(spark, dividend):
    got = factors(spark, [bar("AAAA", 2, 100.0), bar("AAAA", 3, 100.0, dividend)])
    assert set(got.values()) == {1.0}


def test_first_bar_has_no_base_and_missing_prices_stay(spark):
    rows = [bar("AAAA", 2, 100.0, 5.0, None), bar("AAAA", 3, 100.0, 0.0, NAN), bar("AAAA", 4, 100.0, 50.0)]
    out = {r["ts"].day: r for r in adjust_for_dividends(spark.createDataFrame(rows, DAILY_BARS)).collect()}
    assert out[2]["open"] is None and math.isnan(out[3]["open"])
    assert out[2]["high"] == pytest.approx(50.0) and out[2]["factor"] == pytest.approx(0.5)
    assert out[2]["dividends"] == 5.0


def test_detectors_read_the_adjusted_table(spark, small_dir, tmp_path):
    adjusted = adjusted_history(spark, small_dir, str(tmp_path / "adjusted"))
    clean = drop_incomplete_bars(spark, str(tmp_path / "adjusted"))
    assert clean.count() == drop_incomplete_bars(spark, small_dir).dropDuplicates(["symbol", "ts"]).count()
    assert adjusted.where("factor < 1").count() > 0


def test_bars_of_either_side_are_kept(spark):
    daily = spark.createDataFrame(
        [bar("AAAA", 1, 1.0), bar("AAAA", 2, 110.0), bar("AAAA", 2, 110.0), bar("AAAA", 4, NAN, 0.0, None), bar("BBBB", 3, 1.0),
         bar("BBBB", 5, 1.0)], DAILY_BARS,
    )
    trades = [("AAAA", day(2), 80.0, 100.0, 50.0, 100.0, 7), ("AAAA", day(4), 1.0, 1.0, 1.0, 1.0, 2), ("CCCC", day(3), 1.0, 1.0, 1.0, 1.0, 1)]
    out = {(r["symbol"], r["ts"].day): r for r in reconcile_bars(daily, spark.createDataFrame(trades, TRADE_BARS)).collect()}
    assert {k: (r["status"], r["n_ticks"]) for k, r in out.items()} == {
        ("AAAA", 2): ("both", 7), ("AAAA", 4): ("both", 2), ("BBBB", 3): ("provider_only", 0), ("CCCC", 3): ("trades_only", 1),
    }
    both = out[("AAAA", 2)]
    assert [both[f"{c}_diff_pct"] for c in ("open", "high", "low", "close")] == pytest.approx([25.0, 0.0, 100.0, 10.0])
    assert out[("AAAA", 4)]["open_diff_pct"] is None and out[("AAAA", 4)]["close_diff_pct"] is None


def test_without_trades_there_is_nothing_to_compare(spark):
    daily = spark.createDataFrame([bar("AAAA", 1, 1.0)], DAILY_BARS)
    assert reconcile_bars(daily, spark.createDataFrame([], TRADE_BARS)).count() == 0
    assert adjust_for_dividends(daily.limit(0)).count() == 0
