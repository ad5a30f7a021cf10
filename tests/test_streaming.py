"""Streams agree with the batch computation, and a restart from the checkpoint
neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from spikeguard.operators.cleaning import complete_rows
from spikeguard.operators.ticks import dedupe_ticks
from spikeguard.plans.live import live_forests
from spikeguard.sources.tables import read_polls, read_ticks
from spikeguard.streaming import live as L


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sorted(df, cols):
    return df.select(*cols).orderBy(*cols).collect()


def test_live_scoring_equals_batch_and_restarts_cleanly(spark, small_dir):
    model = live_forests(spark, small_dir)
    out, ck = _fresh() + "/out", _fresh() + "/ck"
    L.start_live_scoring(L.poll_stream(spark, small_dir), model, out, ck, until_caught_up=True)
    first = spark.read.parquet(out).select(*L.LIVE_COLUMNS)
    batch = L.score_live(read_polls(spark, small_dir), model).select(*L.LIVE_COLUMNS)
    keys = ["poll_id", "ts", "mean_path", "norm_score", "anomaly_label"]
    assert _sorted(first, keys) == _sorted(batch, keys)
    assert first.count() == complete_rows(read_polls(spark, small_dir)).count()
    # Restarting on the same checkpoint processes nothing new and repeats nothing.
    L.start_live_scoring(L.poll_stream(spark, small_dir), model, out, ck, until_caught_up=True)
    assert spark.read.parquet(out).count() == first.count()


def test_tick_dedup_stream_emits_each_tick_once(spark, small_dir):
    out, ck = _fresh() + "/out", _fresh() + "/ck"
    L.start_tick_dedup(L.tick_stream(spark, small_dir), out, ck, until_caught_up=True)
    got = spark.read.parquet(out)
    want = dedupe_ticks(read_ticks(spark, small_dir))
    assert got.count() == want.count() == got.select("tick_id").distinct().count()
    L.start_tick_dedup(L.tick_stream(spark, small_dir), out, ck, until_caught_up=True)
    assert spark.read.parquet(out).count() == want.count()


def test_upserted_bars_keep_the_newest_version(spark, small_dir):
    table, ck = _fresh() + "/bars", _fresh() + "/ck"
    L.start_upsert(L.poll_stream(spark, small_dir), table, ck, L.latest_bar_rows, until_caught_up=True)
    schema = complete_rows(read_polls(spark, small_dir)).select(*L.BAR_TABLE_COLUMNS).schema
    got = L.read_snapshot(spark, table, schema)
    want = L.newest_per_bar(L.latest_bar_rows(read_polls(spark, small_dir)))
    cols = ["symbol", "ts", "poll_id", "close"]
    assert _sorted(got, cols) == _sorted(want, cols)
    # An older poll seen later never replaces a newer one.
    newest = want.groupBy("symbol", "ts").agg(F.max("polled_ts").alias("m"))
    joined = got.join(newest, ["symbol", "ts"])
    assert joined.where(F.col("polled_ts") != F.col("m")).count() == 0


def test_upsert_restart_changes_nothing(spark, small_dir):
    table, ck = _fresh() + "/bars", _fresh() + "/ck"
    L.start_upsert(L.poll_stream(spark, small_dir), table, ck, L.latest_bar_rows, until_caught_up=True)
    schema = complete_rows(read_polls(spark, small_dir)).select(*L.BAR_TABLE_COLUMNS).schema
    cols = ["symbol", "ts", "poll_id", "close"]
    first = _sorted(L.read_snapshot(spark, table, schema), cols)
    L.start_upsert(L.poll_stream(spark, small_dir), table, ck, L.latest_bar_rows, until_caught_up=True)
    assert _sorted(L.read_snapshot(spark, table, schema), cols) == first


def test_ticks_that_arrive_half_a_feed_late_are_kept_once(spark, small_dir):
    source, out = _fresh(), _fresh() + "/ticks"
    valid, refused = _fresh() + "/valid", _fresh() + "/refused"
    ticks = read_ticks(spark, small_dir)
    middle = ticks.approxQuantile("tick_id", [0.5], 0.0)[0]
    for part in (ticks.where(F.col("tick_id") > middle), ticks.where(F.col("tick_id") <= middle), ticks):
        part.coalesce(1).write.mode("append").parquet(f"{source}/ticks.parquet")
        stream = L.tick_stream(spark, source)
        L.start_tick_dedup(stream, out, f"{out}/_checkpoint", until_caught_up=True)
        L.start_tick_quarantine(stream, valid, refused, f"{refused}/_checkpoint", until_caught_up=True)
    want = dedupe_ticks(ticks).count()
    assert spark.read.parquet(out).count() == want == spark.read.parquet(out).select("tick_id").distinct().count()
    assert spark.read.parquet(valid).count() + spark.read.parquet(refused).count() == want


def test_second_stream_adds_to_the_table_and_forests_cover_all_symbols(spark, small_dir):
    model_path, out = _fresh() + "/model", _fresh() + "/scores"
    model = live_forests(spark, small_dir, model_path)
    bars = spark.read.parquet(f"{small_dir}/daily_bars.parquet")
    assert model.bounds.count() == bars.select("symbol").distinct().count()
    for n in (1, 2):
        again = live_forests(spark, small_dir, model_path)
        L.start_live_scoring(L.poll_stream(spark, small_dir), again, out, _fresh() + "/ck", until_caught_up=True)
        got = L.read_batches(spark, out, L.LIVE_SCHEMA)
        assert got.count() == n * complete_rows(read_polls(spark, small_dir)).count()
    assert got.distinct().count() * 2 == got.count()


def test_new_checkpoint_on_an_existing_bar_table(spark, small_dir):
    table = _fresh() + "/bars"
    for _ in range(2):
        L.start_upsert(L.poll_stream(spark, small_dir), table, _fresh() + "/ck", L.latest_bar_rows, until_caught_up=True)
    want = L.newest_per_bar(L.latest_bar_rows(read_polls(spark, small_dir)))
    assert L.read_snapshot(spark, table, want.schema).exceptAll(want).isEmpty()
    assert L.read_snapshot(spark, table, want.schema).count() == want.count()


def test_output_reads_as_empty_before_the_first_batch(spark):
    assert L.read_batches(spark, _fresh() + "/none", L.LIVE_SCHEMA).count() == 0
