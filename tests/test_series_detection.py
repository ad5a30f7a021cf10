"""Detection on bars, ticks and vectors: every valid row is scored, and outliers score high."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikeguard.plans import detection, feeds, live
from spikeguard.session import work_path
from spikeguard.sources.tables import read_table


def check_scores(scored, groups: list[str]) -> None:
    """The scores follow from the path lengths, the bounds are each group's own, and labels follow the scores."""
    assert np.allclose(scored.raw_score, 2.0 ** -scored.mean_path)
    raw = scored.groupby(groups).raw_score if groups else scored.assign(_all=0).groupby("_all").raw_score
    low, spread = raw.transform("min"), raw.transform("max") - raw.transform("min")
    want = np.where(spread > 0, (scored.raw_score - low) / spread.where(spread > 0, 1), 0)
    assert np.allclose(scored.norm_score, want)
    assert (scored.anomaly_label == np.where(scored.norm_score >= 0.5, -1, 1)).all()


def far_rows_score_higher(scored, column: str, groups: list[str]) -> bool:
    rank = scored.groupby(groups)[column].rank(pct=True)
    far = (rank <= 0.01) | (rank >= 0.99)
    return scored[far].norm_score.mean() > 2 * scored[~far].norm_score.mean()


def test_four_prices_all_count(spark, small_dir):
    scored = detection.multi_feature_detection(spark, small_dir).toPandas()
    clean = detection.clean_daily(spark, small_dir).select("symbol", "ts").toPandas()
    assert set(zip(scored.symbol, scored.ts)) == set(zip(clean.symbol, clean.ts)) and len(scored) == len(clean)
    check_scores(scored, ["symbol"])
    for price in ("open", "high", "low", "close"):
        assert far_rows_score_higher(scored, price, ["symbol"]), price


@pytest.mark.parametrize("job,source,key,value", [
    (detection.hourly_bar_anomalies, feeds.hourly_bars_from_ticks, ["symbol", "window_start"], "open"),
    (detection.tick_price_anomalies, feeds.dedupe_ticks, ["tick_id"], "price"),
])
def test_feed_rows_are_scored_by_symbol(spark, small_dir, job, source, key, value):
    scored = job(spark, small_dir).toPandas()
    rows = source(spark, small_dir).where(F.col(value) > 0).where(~F.isnan(value)).toPandas()
    want, got = rows.set_index(key)[value].sort_index(), scored.set_index(key)[value].sort_index()
    assert got.index.is_unique and got.equals(want)
    check_scores(scored, ["symbol"])
    assert far_rows_score_higher(scored, value, ["symbol"])


def test_vectors_are_scored_together(spark, small_dir):
    scored = detection.embedding_anomalies(spark, small_dir).toPandas()
    stored = read_table(spark, small_dir, "embeddings").where("embedding is not null").select("vec_id").toPandas()
    assert sorted(scored.vec_id) == sorted(stored.vec_id)
    check_scores(scored, [])


def test_alerts_are_the_high_live_scores(spark, small_dir):
    # Made-up glitches: every tenth poll quotes five times the price.
    folder = work_path(spark, "glitches")
    read_table(spark, small_dir, "daily_bars").write.parquet(f"{folder}/daily_bars.parquet")
    polls = read_table(spark, small_dir, "intraday_polls")
    glitch = F.when(F.col("poll_id") % 10 == 0, F.col("open") * 5).otherwise(F.col("open"))
    polls.withColumn("open", glitch).coalesce(1).write.parquet(f"{folder}/intraday_polls.parquet")
    scored = live.live_bar_scoring(spark, folder).toPandas()
    alerts = live.live_anomaly_alerts(spark, folder).toPandas()
    high = scored[scored.norm_score >= 0.5]
    assert 0 < len(high) < len(scored) and (high.poll_id % 10 == 0).any()
    assert sorted(zip(alerts.poll_id, alerts.ts)) == sorted(zip(high.poll_id, high.ts))


def test_stream_scores_are_normalised_within_their_batch(spark, small_dir):
    scored = live.stream_batch_normalized_scores(spark, small_dir).toPandas()
    every = live.live_bar_scoring(spark, small_dir).toPandas()
    assert sorted(zip(scored.poll_id, scored.ts)) == sorted(zip(every.poll_id, every.ts))
    check_scores(scored, ["batch_id", "symbol"])
