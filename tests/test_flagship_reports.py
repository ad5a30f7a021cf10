"""Reports built on the daily-bar scores."""

from __future__ import annotations

from spikeguard.plans import detection, feeds


def test_score_distribution_counts_every_bar_once(spark, small_dir):
    bins = detection.score_distribution(spark, small_dir).toPandas()
    scored = detection.detect_daily_anomalies(spark, small_dir).toPandas()
    assert (bins.groupby("symbol")["bin"].apply(list).map(sorted).map(tuple) == tuple(range(20))).all()
    assert bins.groupby("symbol")["count"].sum().to_dict() == scored.groupby("symbol").size().to_dict()
    assert bins[bins["bin"] >= 10]["count"].sum() == (scored["anomaly_label"] == -1).sum()


def test_flagged_bar_reviews_hold_the_latest_verdicts(spark, mid_dir):
    got = detection.flagged_bar_reviews(spark, mid_dir).toPandas()
    flagged = detection.flagged_bars(spark, mid_dir).toPandas()
    latest = feeds.latest_analyst_flag(spark, mid_dir).toPandas()
    want = flagged.merge(latest, on=["symbol", "ts"])
    assert len(got) == len(want) > 0 and sorted(got["flag_id"]) == sorted(want["flag_id"])
    assert (got["norm_score"] >= 0.5).all()
