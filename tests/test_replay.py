"""Recorded polls as a live feed."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from spikeguard.plans import detection, live
from spikeguard.session import work_path
from spikeguard.sources.replay import PollReplayReader, record_deliveries, replay_stream
from spikeguard.sources.tables import read_polls


def test_every_stored_row_comes_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        polls, got = read_polls(spark, folder), live.poll_replay_source(spark, folder)
        assert got.schema.simpleString() == polls.schema.simpleString()
        assert got.count() == polls.count() and got.exceptAll(polls).isEmpty()


def test_deliveries_follow_the_recording_and_keep_polls_whole(spark, small_dir):
    path = work_path(spark, "recording")
    record_deliveries(read_polls(spark, small_dir).repartition(5), path)
    reader = PollReplayReader({"path": path, "wait": "false"})
    last, seen, before = reader.latestOffset()["delivered"], set(), 0
    for n in range(0, last, max(1, last // 20)):
        upto = min(last, n + max(1, last // 20))
        parts = reader.partitions({"delivered": n}, {"delivered": upto})
        rows = [r for p in parts for b in reader.read(p) for r in b.to_pylist()]
        ids, times = {r["poll_id"] for r in rows}, [r["polled_ts"].timestamp() for r in rows]
        assert not ids & seen and min(times) >= before
        seen, before = seen | ids, max(times)
    assert len(seen) == read_polls(spark, small_dir).select("poll_id").distinct().count()


def test_waiting_releases_one_delivery_after_another_and_resumes(spark, small_dir):
    path, out = work_path(spark, "recording"), work_path(spark, "replayed")
    record_deliveries(read_polls(spark, small_dir), path)
    spaced = PollReplayReader({"path": path, "interval": "1000"})
    assert spaced.latestOffset() == {"delivered": 1}
    spaced.files[0]["stored"] -= 5_000
    assert spaced.latestOffset() == {"delivered": 6}

    def drain(wait: bool) -> int:
        stream = replay_stream(spark, path, interval=1.0, wait=wait)
        writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}/_ck")
        writer.trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out).count()

    first = drain(wait=True)
    time.sleep(1.5)
    assert 0 < first < drain(wait=True) < drain(wait=False) == drain(wait=False) == read_polls(spark, small_dir).count()


def test_the_monitor_runs_on_a_replay(spark, small_dir):
    forests, recording, out = (work_path(spark, n) for n in ("forests", "recording", "scores"))
    detection.detect_daily_anomalies(spark, small_dir, model_path=forests, trees=10)
    record_deliveries(read_polls(spark, small_dir), recording)
    polls = replay_stream(spark, recording, wait=False)
    live.start_live_monitor(spark, small_dir, forests, out, until_caught_up=True, polls=polls)
    want = live.live_monitor(spark, small_dir, forests).select("poll_id", "ts", F.round("raw_score", 12))
    got = live.read_live_scores(spark, out).select("poll_id", "ts", F.round("raw_score", 12))
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
