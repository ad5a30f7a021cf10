"""Physical-plan checks: scoring does not shuffle its input, no job funnels all
rows through one partition, and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from spikeguard.operators import profile as P
from spikeguard.operators.forest import fit_forest, score_paths
from spikeguard.operators.scoring import normalize_and_label, score_rows
from spikeguard.operators.ticks import valid_ticks
from spikeguard.plans import detection, feeds, history
from spikeguard.session import work_path
from spikeguard.sources.tables import BAR_PRICE_COLUMNS, read_ticks


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored_bars(spark, small_dir):
    path = work_path(spark, "plan-bars")
    detection.clean_daily(spark, small_dir).select("symbol", "ts", "open").write.parquet(path)
    return spark.read.parquet(path)


def test_broadcast_scoring_keeps_input_partitions(stored_bars):
    model = fit_forest(stored_bars, detection.flagship_spec(trees=10, subsample=64))
    plan = plan_of(score_paths(stored_bars, model, strategy="broadcast"))
    assert "MapInPandas" in plan
    assert "Exchange" not in plan


def test_normalisation_broadcasts_the_bounds(stored_bars):
    model = fit_forest(stored_bars, detection.flagship_spec(trees=10, subsample=64))
    scored = score_rows(stored_bars, model, strategy="broadcast")
    plan = plan_of(normalize_and_label(scored, ["symbol"], "batch"))
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("build", [
    lambda s, d: P.describe(history.read_daily_bars(s, d), BAR_PRICE_COLUMNS, ["symbol"]),
    lambda s, d: history.price_histogram(s, d),
    lambda s, d: history.box_stats(s, d),
    lambda s, d: history.price_correlation(s, d),
    lambda s, d: history.pca_projection(s, d),
    lambda s, d: feeds.hourly_bars_from_ticks(s, d),
    lambda s, d: feeds.tick_describe(s, d),
    lambda s, d: feeds.poll_coverage(s, d),
    lambda s, d: feeds.latest_analyst_flag(s, d),
    lambda s, d: detection.top_anomalies(s, d),
])
def test_no_single_partition_exchange(spark, small_dir, build):
    assert "SinglePartition" not in plan_of(build(spark, small_dir))


def test_filters_reach_the_scan(spark, small_dir):
    clean = plan_of(detection.clean_daily(spark, small_dir))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(ts), IsNotNull(open)" in clean
    ticks = plan_of(valid_ticks(read_ticks(spark, small_dir)).select("symbol", "price"))
    assert "GreaterThan(price,0.0)" in ticks
    assert "ReadSchema: struct<tick_id:bigint,symbol:string,price:double>" in ticks
