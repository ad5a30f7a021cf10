"""Structured Streaming jobs over polled bars and the trade-tick feed.

Sinks are restart-safe. Append-only outputs use the Parquet file sink, which is
exactly-once with its checkpoint. Outputs computed per micro-batch use
``foreachBatch`` and write each batch to its own folder, named for the stream's
checkpoint and the batch number: a batch replayed after a failure replaces its
earlier attempt, and another stream into the same table adds to it. Upserted
tables keep per-day snapshot versions (``day=<date>/version=<n>``): a batch
rewrites only the days it touches, each derived from that day's newest version and
the batch, so merging a batch again changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikeguard.operators.bars import SESSION_HOUR_OFFSET, bar_parts, merge_parts
from spikeguard.operators.cleaning import complete_rows, incomplete_rows
from spikeguard.operators.forest import ForestModel
from spikeguard.operators.online_trees import price_masses
from spikeguard.operators.scoring import apply_bounds, label, normalize_and_label, score_rows
from spikeguard.operators.ticks import classify_ticks, dedupe_ticks, price_is_valid, split_valid
from spikeguard.session import reliable
from spikeguard.sources.tables import INTRADAY_POLLS, TICKS

POLL_KEY = ["symbol", "ts"]
LIVE_THRESHOLD = 0.5


def read_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """A file stream over ``<table>*.parquet`` in a data folder, with the declared schema."""
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "intraday_polls", INTRADAY_POLLS)


def tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "ticks", TICKS)


def run(writer, trigger_interval: str, until_caught_up: bool) -> StreamingQuery:
    """Start a stream writer: drain what is available and stop, or run on an interval."""
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger_interval).start()


def batch_name(checkpoint_path: str, batch_id: int) -> str:
    """A name that a batch keeps when it is replayed and shares with no batch of another stream."""
    return f"{hashlib.md5(checkpoint_path.rstrip('/').encode()).hexdigest()[:12]}-{batch_id}"


def write_batch(df: DataFrame, path: str, name: str) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={name}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that a stream has written so far; none before its first batch."""
    _, folder, fs = _fs(spark, path)
    fs.mkdirs(folder)
    names = [field.split(" ")[0] for field in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).select(*names)


def score_live(batch: DataFrame, model: ForestModel, threshold: float = LIVE_THRESHOLD) -> DataFrame:
    """Score complete polled rows against frozen forests.

    ``norm_score`` uses the training bounds (not clamped); the label compares the
    raw score with ``threshold``, as the live path has always done.
    """
    complete = complete_rows(batch)
    scored = score_rows(complete, model)
    normed = apply_bounds(scored, model.bounds, ["symbol"])
    return normed.withColumn("anomaly_label", label(F.col("raw_score"), threshold))


LIVE_COLUMNS = ["poll_id", "polled_ts", "symbol", "ts", "open", "mean_path", "raw_score", "norm_score",
                "anomaly_label"]
ALERT_COLUMNS = ["poll_id", "polled_ts", "symbol", "ts", "open", "norm_score"]
LIVE_SCHEMA = (
    "poll_id long, polled_ts timestamp, symbol string, ts timestamp, open double, mean_path double, "
    "raw_score double, norm_score double, anomaly_label int"
)
ALERT_SCHEMA = "poll_id long, polled_ts timestamp, symbol string, ts timestamp, open double, norm_score double"


def last_bar_per_poll(polls: DataFrame) -> DataFrame:
    """The latest bar that each poll returned, complete or not."""
    row = F.struct(*[F.col(c) for c in polls.columns])
    return polls.groupBy("poll_id").agg(F.max_by(row, F.col("ts")).alias("r")).select("r.*")


def read_last_bars(spark: SparkSession, path: str) -> DataFrame:
    """One row per poll from a table written without ``every_bar``: its last bar, if that is complete.

    The choice is made on reading, so it holds however the bars of a poll were delivered
    and whatever was read again after a restart, and no state is kept for open polls.
    """
    return last_bar_per_poll(read_batches(spark, path, LIVE_SCHEMA)).where(F.col("raw_score").isNotNull())


def start_live_scoring(
    polls: DataFrame, model: ForestModel, output_path: str, checkpoint_path: str,
    alerts_path: str | None = None, trigger_interval: str = "60 seconds", until_caught_up: bool = False,
    every_bar: bool = True,
) -> StreamingQuery:
    """Score each micro-batch of polled bars and append the labelled rows.

    Without ``every_bar`` only the last bar of each poll is scored. A micro-batch may hold
    a part of a poll, so it writes the last bar it has, incomplete ones without scores, and
    ``read_last_bars`` finds the last one of the whole poll. One table takes one of the two.

    With ``alerts_path``, rows whose training-normalised score reaches 0.5 are
    also written there as each micro-batch completes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if every_bar:
            scored = score_live(batch, model).select(*LIVE_COLUMNS).persist()
        else:
            last = last_bar_per_poll(batch)
            unscored = incomplete_rows(last).select("poll_id", "polled_ts", "symbol", "ts", "open")
            scored = score_live(last, model).select(*LIVE_COLUMNS)
            scored = scored.unionByName(unscored, allowMissingColumns=True).persist()
        name = batch_name(checkpoint_path, batch_id)
        write_batch(scored, output_path, name)
        if alerts_path is not None:
            alerts = scored.where(F.col("norm_score") >= F.lit(LIVE_THRESHOLD)).select(*ALERT_COLUMNS)
            write_batch(alerts, alerts_path, name)
        scored.unpersist()

    writer = polls.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


def start_batch_normalized_scoring(
    polls: DataFrame, model: ForestModel, output_path: str, checkpoint_path: str,
    trigger_interval: str = "60 seconds", until_caught_up: bool = False,
) -> StreamingQuery:
    """Score each micro-batch and normalise within it, per symbol."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = reliable(score_rows(complete_rows(batch), model), "batch-scores")
        out = normalize_and_label(scored, ["symbol"], "batch").withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(out.select(*LIVE_COLUMNS, "batch_id"), output_path, batch_name(checkpoint_path, batch_id))

    writer = polls.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


def newest_per_bar(df: DataFrame) -> DataFrame:
    """Per (symbol, ts), the row with the greatest polled_ts (ties: largest poll_id)."""
    order = F.struct(F.col("polled_ts"), F.col("poll_id"))
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*POLL_KEY).agg(F.max_by(row, order).alias("r")).select("r.*")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a complete Parquet table is stored at ``path``."""
    _, done, fs = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(done)


def _latest_versions(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """Per day folder of an upserted table, the number and path of its newest complete version."""
    jvm, base, fs = _fs(spark, path)
    if not fs.exists(base):
        return {}
    latest: dict[str, tuple[int, str]] = {}
    for day_status in fs.listStatus(base):
        day = day_status.getPath().getName()
        if not day.startswith("day="):
            continue
        for status in fs.listStatus(day_status.getPath()):
            name = status.getPath().getName()
            if not name.startswith("version="):
                continue
            v = int(name.split("=", 1)[1])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done and (day not in latest or v > latest[day][0]):
                latest[day] = (v, status.getPath().toString())
    return latest


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current state of an upserted table: each day's newest complete version."""
    paths = sorted(p for _, p in _latest_versions(spark, path).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def start_upsert(
    stream: DataFrame, table_path: str, checkpoint_path: str, prepare: Callable[[DataFrame], DataFrame],
    trigger_interval: str = "60 seconds", until_caught_up: bool = False,
) -> StreamingQuery:
    """Keep, per (symbol, ts), the newest version of each bar in a table of daily snapshots.

    ``prepare`` turns a micro-batch into candidate rows (with ``polled_ts`` and
    ``poll_id``); an older poll processed later never replaces a newer one. The
    table is stored as ``day=<UTC day number>/version=<n>`` folders: a batch rewrites
    only the trading days it touches, each from that day's previous complete
    version, so its cost follows the batch, not the table. Versions count on from what
    is stored, whichever stream wrote it, and merging a batch twice changes nothing.
    """
    base = table_path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Day folders are numbered by UTC day since the epoch, whatever the session time zone.
        epoch_day = F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("long")
        fresh = newest_per_bar(prepare(batch)).withColumn("_sg_day", epoch_day).persist()
        # The days one micro-batch touches are few (its time span), so they are listed on the driver.
        days = [r[0] for r in fresh.select("_sg_day").distinct().collect()]
        previous = _latest_versions(spark, base)
        for day in days:
            rows = fresh.where(F.col("_sg_day") == day).drop("_sg_day")
            key = f"day={day}"
            version, stored = previous.get(key, (-1, None))
            if stored is not None:
                rows = spark.read.schema(rows.schema).parquet(stored).unionByName(rows)
            newest_per_bar(rows).write.mode("overwrite").parquet(f"{base}/{key}/version={version + 1}")
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


BAR_TABLE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "poll_id", "polled_ts"]


def latest_bar_rows(batch: DataFrame) -> DataFrame:
    return complete_rows(batch).select(*BAR_TABLE_COLUMNS)


def scored_bar_rows(model: ForestModel) -> Callable[[DataFrame], DataFrame]:
    def prepare(batch: DataFrame) -> DataFrame:
        newest = newest_per_bar(complete_rows(batch))
        return score_live(newest, model).select(
            "symbol", "ts", "open", "polled_ts", "poll_id", "mean_path", "raw_score", "norm_score", "anomaly_label"
        )

    return prepare


def _trading_day() -> Column:
    """UTC day number of the trade; copies of a tick share it."""
    return F.coalesce(F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("long"), F.lit(-1))


def new_ticks(batch: DataFrame, tables: list[str], name: str) -> DataFrame:
    """The ticks of a batch, once each, that ``tables`` don't hold yet.

    Only the trading days that the batch touches are looked up, so no state grows and
    no tick is ever too late. What an earlier attempt at this batch wrote doesn't count.
    """
    spark = batch.sparkSession
    fresh = dedupe_ticks(batch).withColumn("day", _trading_day())
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    for table in tables:
        jvm, _, fs = _fs(spark, table)
        folders = [f"{table.rstrip('/')}/day={d}" for d in days]
        stored = [f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f))]
        if stored:
            known = spark.read.schema("tick_id long, batch string").option("basePath", table).parquet(*stored)
            fresh = fresh.join(known.where(F.col("batch") != name).select("tick_id"), "tick_id", "left_anti")
    return fresh


def write_days(df: DataFrame, path: str, name: str) -> None:
    """Append a batch under its trading days; a replayed batch replaces what it wrote."""
    named = df.withColumn("batch", F.lit(name))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path)


def start_tick_dedup(
    ticks: DataFrame, output_path: str, checkpoint_path: str, trigger_interval: str = "60 seconds",
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Append each tick once to a Parquet table, however late a copy or the tick itself arrives."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint_path, batch_id)
        write_days(new_ticks(batch, [output_path], name), output_path, name)

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


def start_tick_quarantine(
    ticks: DataFrame, valid_path: str, quarantine_path: str, checkpoint_path: str,
    trigger_interval: str = "60 seconds", until_caught_up: bool = False,
) -> StreamingQuery:
    """Validate each tick once, per micro-batch, into a valid table and a quarantine table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint_path, batch_id)
        fresh = new_ticks(batch, [valid_path, quarantine_path], name)
        classified = classify_ticks(fresh).persist()
        valid, quarantined = split_valid(classified)
        write_days(valid.withColumn("day", _trading_day()), valid_path, name)
        write_days(quarantined.withColumn("day", _trading_day()), quarantine_path, name)
        classified.unpersist()

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


def start_online_trees(
    ticks: DataFrame, ticks_path: str, masses_path: str, checkpoint_path: str, trigger_interval: str = "60 seconds",
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Keep each valid tick once, and add the new ones to the masses of the online trees.

    A replayed batch replaces what it wrote to both tables, and a tick that an earlier batch
    stored is not counted again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint_path, batch_id)
        fresh = reliable(new_ticks(batch.where(price_is_valid()), [ticks_path], name), "new-ticks")
        # The masses come first: ticks that are stored are known to be counted.
        write_days(price_masses(fresh), masses_path, name)
        write_days(fresh.select("tick_id", "symbol", "ts", "price", "day"), ticks_path, name)

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


TICK_PART = "struct<ts:timestamp,tick_id:bigint,price:double>"
BAR_PARTS = (
    f"symbol string, window_start timestamp, window_end timestamp, first {TICK_PART}, last {TICK_PART}, high double, "
    "low double, volume long, n_ticks long"
)
LATE_TICKS = "tick_id long, symbol string, ts timestamp, received_ts timestamp, price double, size long"


def start_tick_hourly_bars(
    ticks: DataFrame, output_path: str, checkpoint_path: str, lateness: str = "1 hour",
    trigger_interval: str = "60 seconds", until_caught_up: bool = False,
) -> StreamingQuery:
    """Session-aligned hourly bars of valid ticks; a bar is final once its window closes.

    A window closes when the latest trade is ``lateness`` past its end. Ticks that come for a
    closed window don't change its bar; they go to a table of late ticks, so every valid tick
    is in a bar or there. Each batch writes what its ticks add to their bars, and
    ``read_hourly_bars`` puts the parts together.
    """
    base = output_path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, batch_name(checkpoint_path, batch_id)
        fresh = reliable(new_ticks(batch.where(price_is_valid()), [f"{base}/counted", f"{base}/late"], name), "new-ticks")
        latest = None
        if batch_id > 0:
            before = spark.read.schema("latest timestamp").parquet(f"{base}/progress/batch={batch_name(checkpoint_path, batch_id - 1)}")
            latest = before.select(F.unix_micros("latest")).first()[0]
        # The clock as it stood before this batch; unknown before the first trade, when nothing is late.
        closed_by = F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"INTERVAL {lateness}")
        window_end = F.window("ts", "60 minutes", "60 minutes", SESSION_HOUR_OFFSET).end
        placed = fresh.withColumn("window_end", window_end)
        is_late = F.coalesce(F.col("window_end") <= closed_by, F.lit(False))
        on_time, late = placed.where(~is_late).drop("window_end"), placed.where(is_late)
        write_batch(bar_parts(on_time), f"{base}/parts", name)
        write_days(late.select("tick_id", "symbol", "ts", "received_ts", "price", "size", "day"), f"{base}/late", name)
        clock = F.greatest(F.max("ts"), F.timestamp_micros(F.lit(latest).cast("long")))
        write_batch(fresh.agg(clock.alias("latest")), f"{base}/progress", name)
        # Last, so that ticks stored here are known to be in a bar.
        write_days(on_time.select("tick_id", "day"), f"{base}/counted", name)

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return run(writer, trigger_interval, until_caught_up)


def read_hourly_bars(spark: SparkSession, output_path: str, lateness: str = "1 hour") -> DataFrame:
    """The bars of all windows that have closed so far."""
    parts = read_batches(spark, f"{output_path.rstrip('/')}/parts", BAR_PARTS)
    # One row: the latest trade.
    clock = parts.agg(F.max("last.ts").alias("latest"))
    closed = parts.join(F.broadcast(clock), F.col("window_end") <= F.col("latest") - F.expr(f"INTERVAL {lateness}"))
    return merge_parts(closed)


def read_late_ticks(spark: SparkSession, output_path: str) -> DataFrame:
    """Valid ticks that came after the bar of their window was final."""
    return read_batches(spark, f"{output_path.rstrip('/')}/late", LATE_TICKS)
