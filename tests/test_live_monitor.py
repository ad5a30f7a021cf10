"""The live loop on saved forests, and the drift of live scores from the history."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from spikeguard.operators.cleaning import complete_rows
from spikeguard.plans import detection, live
from spikeguard.session import work_path
from spikeguard.sources.tables import read_polls

COLUMNS = ["poll_id", "ts", "raw_score", "norm_score", "anomaly_label"]


@pytest.fixture(scope="module")
def forests(spark, small_dir):
    path = work_path(spark, "forests")
    detection.detect_daily_anomalies(spark, small_dir, model_path=path)
    return path


def test_monitor_scores_the_last_bar_of_each_poll(spark, small_dir, forests):
    got = live.live_monitor(spark, small_dir, forests).toPandas().set_index("poll_id").sort_index()
    polls = read_polls(spark, small_dir).toPandas()
    last = polls.loc[polls.groupby("poll_id").ts.idxmax()].dropna().set_index("poll_id").sort_index()
    assert len(got) and (got.index == last.index).all()
    assert (got.ts == last.ts).all() and (got.open == last.open).all()


def test_monitor_uses_saved_forests_and_restarts_cleanly(spark, small_dir, forests):
    out = work_path(spark, "scores")
    live.start_live_monitor(spark, small_dir, forests, out, until_caught_up=True, every_bar=True)
    first = live.read_live_scores(spark, out, every_bar=True).select(*COLUMNS).orderBy("poll_id", "ts").collect()
    assert len(first) == complete_rows(read_polls(spark, small_dir)).count()
    live.start_live_monitor(spark, small_dir, forests, out, until_caught_up=True, every_bar=True)
    assert live.read_live_scores(spark, out, every_bar=True).select(*COLUMNS).orderBy("poll_id", "ts").collect() == first
    with pytest.raises(AnalysisException):
        live.start_live_monitor(spark, small_dir, work_path(spark, "nothing"), out, until_caught_up=True)


def test_polls_split_over_files_give_one_row_each(spark, small_dir, forests):
    polls = read_polls(spark, small_dir)
    want = live.live_monitor(spark, small_dir, forests)
    source, out = work_path(spark, "split-polls"), work_path(spark, "scores")
    # Earlier bars come in the first file for even polls and in the second for odd ones.
    last = F.row_number().over(Window.partitionBy("poll_id").orderBy(F.desc("ts"))) == 1
    first_part = (last == (F.col("poll_id") % 2 == 1)).alias("first_part")
    parts = polls.select("*", first_part).persist()
    for part in (True, False):
        rows = parts.where(F.col("first_part") == part).drop("first_part")
        rows.coalesce(1).write.mode("append").parquet(f"{source}/intraday_polls.parquet")
        live.start_live_monitor(spark, source, forests, out, until_caught_up=True)
    # A second stream that reads everything again repeats no poll.
    live.start_live_monitor(spark, source, forests, out, f"{out}/_other", until_caught_up=True)
    got = live.read_live_scores(spark, out)
    assert got.count() == want.count() > 0 and got.select(*COLUMNS).exceptAll(want.select(*COLUMNS)).isEmpty()


def test_drift_counts_each_live_bar_once(spark, small_dir):
    drift = live.live_vs_history_drift(spark, small_dir).toPandas()
    bars = complete_rows(read_polls(spark, small_dir)).select("symbol", "ts").distinct().toPandas()
    want = bars.groupby(["symbol", bars.ts.dt.floor("D")]).size()
    got = drift.set_index(["symbol", "day"]).n_bars
    assert got.sort_index().to_dict() == want.sort_index().to_dict()
    assert (drift.groupby("symbol").train_min.nunique() == 1).all()
    assert ((drift.live_min <= drift.live_mean + 1e-12) & (drift.live_mean <= drift.live_max + 1e-12)).all()
    outside = (drift.live_min < drift.train_min) | (drift.live_max > drift.train_max)
    assert ((drift.n_outside > 0) == outside).all()
