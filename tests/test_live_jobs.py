"""Live jobs agree with each other and with the tables they read, and tree samples are whole."""

from __future__ import annotations

import pytest

from spikeguard.plans import detection, live
from spikeguard.sources.tables import read_polls

SCORES = ["open", "mean_path", "raw_score", "anomaly_label"]


@pytest.fixture(scope="module")
def every_bar(spark, small_dir):
    """Each polled bar's scores, by poll and bar."""
    return live.live_bar_scoring(spark, small_dir).toPandas().set_index(["poll_id", "ts"]).sort_index()


def test_latest_bar_score_is_the_last_bar_of_its_poll(spark, small_dir, every_bar):
    got = live.latest_bar_score(spark, small_dir).toPandas().set_index(["poll_id", "ts"]).sort_index()
    polls = read_polls(spark, small_dir).toPandas()
    last = polls.loc[polls.groupby("poll_id").ts.idxmax()].dropna().set_index(["poll_id", "ts"]).sort_index()
    assert len(got) and got.index.equals(last.index)
    assert got[SCORES].equals(every_bar.loc[got.index, SCORES])


def test_live_scored_latest_keeps_the_newest_complete_version(spark, small_dir, every_bar):
    got = live.live_scored_latest(spark, small_dir).toPandas().set_index(["symbol", "ts"]).sort_index()
    newest = every_bar.reset_index().sort_values(["polled_ts", "poll_id"]).groupby(["symbol", "ts"]).tail(1)
    newest = newest.set_index(["symbol", "ts"]).sort_index()
    assert got.index.equals(newest.index)
    columns = ["polled_ts", "norm_score", *SCORES]
    assert got[columns].equals(newest[columns])


def test_live_with_history_holds_both_parts(spark, small_dir, every_bar):
    got = live.live_with_history(spark, small_dir).toPandas()
    watched = set(read_polls(spark, small_dir).toPandas().symbol)
    bars = detection.clean_daily(spark, small_dir).toPandas()
    bars = bars[bars.symbol.isin(watched)].sort_values(["symbol", "ts"])
    history = got[got.tag == "history"].sort_values(["symbol", "ts"])
    assert history[["symbol", "ts", "open"]].to_numpy().tolist() == bars[["symbol", "ts", "open"]].to_numpy().tolist()
    assert history.polled_ts.isna().all() and history.anomaly_label.isin([-1, 1]).all()

    order = ["symbol", "polled_ts", "ts"]
    polled = got[got.tag != "history"].sort_values(order)
    want = every_bar.reset_index().sort_values(order)
    assert polled[[*order, "anomaly_label"]].to_numpy().tolist() == want[[*order, "anomaly_label"]].to_numpy().tolist()
    assert ((polled.tag == "anomaly") == (polled.anomaly_label == -1)).all()


def test_every_tree_has_its_own_distinct_bars(spark, small_dir):
    got = detection.tree_subsamples(spark, small_dir, trees=7, subsample=100).toPandas()
    bars = detection.clean_daily(spark, small_dir).toPandas()
    n_bars = bars.groupby("symbol").size()
    sizes = got.groupby(["symbol", "tree_id"]).ts.agg(["size", "nunique"])
    assert len(sizes) == 7 * len(n_bars)
    for (symbol, _), row in sizes.iterrows():
        assert row["size"] == row["nunique"] == min(100, n_bars[symbol])
    assert got.merge(bars, on=["symbol", "ts"]).shape[0] == len(got)
