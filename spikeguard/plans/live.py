"""Live jobs: polled intraday bars scored against frozen daily forests, and the
tick feed as a stream.

Each job fits what it needs before its stream starts, runs the stream and returns
its output table. By default the stream drains the available input and stops
(``until_caught_up=True``); with ``until_caught_up=False`` it keeps running on
``trigger_interval`` (60 seconds by default) and the returned DataFrame reads
whatever has been written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spikeguard.functions.columns import join_small
from spikeguard.operators.as_of import last_before_day
from spikeguard.operators.cleaning import BAR_KEY, complete_rows
from spikeguard.operators.forest import ForestModel
from spikeguard.operators.online_trees import score_ticks
from spikeguard.operators.scoring import detect, label, score_rows
from spikeguard.plans.detection import (
    FLAGSHIP_SUBSAMPLE,
    FLAGSHIP_TREES,
    SEED,
    clean_daily,
    detect_daily_anomalies,
    flagship_spec,
    load_forests,
    save_forests,
    staged_daily,
)
from spikeguard.session import work_path
from spikeguard.sources.replay import DELIVERY_SECONDS, record_deliveries, replay_stream
from spikeguard.sources.tables import INTRADAY_POLLS, TICKS, read_polls
from spikeguard.streaming import live as L

LIVE_TRIGGER = "60 seconds"
POLL_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INTRADAY_POLLS.fields)
TICK_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKS.fields)


def live_forests(
    spark: SparkSession, data_dir: str, model_path: str | None = None, trees: int = FLAGSHIP_TREES,
    subsample: int = FLAGSHIP_SUBSAMPLE, seed: int = SEED,
) -> ForestModel:
    """Flagship forests of every symbol with daily bars, with their training bounds.

    A symbol that is first polled after the fit has its forest already. With
    ``model_path`` the forests are read from there if they are stored, else fitted
    and stored, so a restart scores with the same forests whatever the history is by then.
    """
    spec = flagship_spec(trees, subsample, seed)
    if model_path is not None and L.is_written(spark, f"{model_path}/nodes"):
        return load_forests(spark, model_path, spec)
    model, _ = detect(staged_daily(spark, data_dir, "open"), spec)
    if model_path is not None:
        save_forests(model, model_path)
    return model


def live_bar_scoring(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True, alerts_path: str | None = None, model_path: str | None = None,
) -> DataFrame:
    """Stream polled bars; score each complete row with its symbol's frozen forest; append.

    The forests are kept at ``model_path``, by default beside the scores.
    """
    output_path = output_path or work_path(spark, "live-scores")
    model = live_forests(spark, data_dir, model_path or f"{output_path}/_model")
    checkpoint_path = checkpoint_path or f"{output_path}/_checkpoint"
    L.start_live_scoring(L.poll_stream(spark, data_dir), model, output_path, checkpoint_path, alerts_path,
                         trigger_interval, until_caught_up)
    return L.read_batches(spark, output_path, L.LIVE_SCHEMA)


def start_live_monitor(
    spark: SparkSession, data_dir: str, model_path: str, output_path: str, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = False, every_bar: bool = False,
    polls: DataFrame | None = None,
) -> StreamingQuery:
    """Score polled bars with the forests that ``detect_daily_anomalies`` saved, until the stream is stopped.

    Nothing is fitted; without forests at ``model_path`` the job fails. By default
    only the last bar of each poll is scored. The returned query can be awaited or
    stopped, and a restart with the same checkpoint goes on where it ended. Read
    the results with ``read_live_scores``. ``polls`` takes another feed than the folder's
    files, such as a replay of past days.
    """
    model = load_forests(spark, model_path, flagship_spec())
    return L.start_live_scoring(
        L.poll_stream(spark, data_dir) if polls is None else polls, model, output_path, checkpoint_path or f"{output_path}/_checkpoint",
        trigger_interval=trigger_interval, until_caught_up=until_caught_up, every_bar=every_bar,
    )


def read_live_scores(spark: SparkSession, output_path: str, every_bar: bool = False) -> DataFrame:
    """What live monitors have written to a folder so far: one row per poll, or all with ``every_bar``."""
    return L.read_batches(spark, output_path, L.LIVE_SCHEMA) if every_bar else L.read_last_bars(spark, output_path)


def live_monitor(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The last bar of every stored poll, scored by saved forests.

    Without ``model_path`` the daily detection runs first and saves them.
    """
    if model_path is None:
        model_path = work_path(spark, "daily-forests")
        detect_daily_anomalies(spark, data_dir, model_path=model_path)
    output_path = work_path(spark, "live-monitor")
    start_live_monitor(spark, data_dir, model_path, output_path, until_caught_up=True)
    return read_live_scores(spark, output_path)


def live_anomaly_alerts(
    spark: SparkSession, data_dir: str, alerts_path: str | None = None, trigger_interval: str = LIVE_TRIGGER,
    until_caught_up: bool = True,
) -> DataFrame:
    """Live rows whose training-normalised score reaches 0.5, appended as batches complete."""
    alerts_path = alerts_path or work_path(spark, "live-alerts")
    live_bar_scoring(spark, data_dir, f"{alerts_path}/_scores", alerts_path=alerts_path,
                     trigger_interval=trigger_interval, until_caught_up=until_caught_up)
    return L.read_batches(spark, alerts_path, L.ALERT_SCHEMA)


def live_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored history and scored live polls of the watched symbols as one tagged series."""
    watched = read_polls(spark, data_dir).select("symbol").distinct()
    bars = clean_daily(spark, data_dir).select(*BAR_KEY, "open").join(watched, on="symbol", how="left_semi")
    model, history = detect(bars, flagship_spec(FLAGSHIP_TREES, FLAGSHIP_SUBSAMPLE, SEED))
    output_path = work_path(spark, "live-scores")
    L.start_live_scoring(L.poll_stream(spark, data_dir), model, output_path, f"{output_path}/_checkpoint",
                         until_caught_up=True)
    live = L.read_batches(spark, output_path, L.LIVE_SCHEMA)
    hist = history.select(
        F.lit("history").alias("tag"), "symbol", "ts", F.lit(None).cast("timestamp").alias("polled_ts"), "open",
        "anomaly_label",
    )
    tagged = live.select(
        F.when(F.col("anomaly_label") == -1, F.lit("anomaly")).otherwise(F.lit("normal")).alias("tag"),
        "symbol", "ts", "polled_ts", "open", "anomaly_label",
    )
    return hist.unionByName(tagged)


def latest_bar_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll, the last bar it returned (chosen before cleaning), scored if complete."""
    model = live_forests(spark, data_dir)
    polls = read_polls(spark, data_dir)
    scored = score_rows(complete_rows(L.last_bar_per_poll(polls)), model)
    return scored.withColumn("anomaly_label", label(F.col("raw_score"), L.LIVE_THRESHOLD)).select(
        "poll_id", "polled_ts", "symbol", "ts", "open", "mean_path", "raw_score", "anomaly_label"
    )


def as_of_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled bar with the last clean daily bar before its day, and the change since that bar's close in percent.

    The daily bar of the same date never counts: its close is not known while the day runs.
    """
    polls = read_polls(spark, data_dir).select("poll_id", "polled_ts", "symbol", "ts", "close")
    known = {"prev_ts": F.col("ts"), "prev_close": F.col("close")}
    matched = last_before_day(polls, clean_daily(spark, data_dir), ["symbol"], known)
    now, before = F.col("close"), F.col("prev_close")
    comparable = (F.abs(now) < float("inf")) & (F.abs(before) < float("inf")) & (before != 0)
    return matched.withColumn("change_pct", F.when(comparable, 100 * (F.try_divide(now, before) - 1)))


def stream_batch_normalized_scores(spark: SparkSession, data_dir: str, until_caught_up: bool = True) -> DataFrame:
    """Each micro-batch of polled bars scored and normalised within the batch per symbol."""
    model = live_forests(spark, data_dir)
    output_path = work_path(spark, "batch-normalized")
    L.start_batch_normalized_scoring(L.poll_stream(spark, data_dir), model, output_path,
                                     f"{output_path}/_checkpoint", until_caught_up=until_caught_up)
    return L.read_batches(spark, output_path, f"{L.LIVE_SCHEMA}, batch_id long")


BAR_TABLE = T.StructType([f for f in INTRADAY_POLLS.fields if f.name in L.BAR_TABLE_COLUMNS])


def live_poll_latest_bars(
    spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """Upsert each polled bar's newest complete version into a bar table keyed by (symbol, ts)."""
    table_path = table_path or work_path(spark, "live-bars")
    checkpoint_path = checkpoint_path or f"{table_path}/_checkpoint"
    L.start_upsert(L.poll_stream(spark, data_dir), table_path, checkpoint_path, L.latest_bar_rows,
                   trigger_interval, until_caught_up)
    schema = T.StructType([BAR_TABLE[c] for c in L.BAR_TABLE_COLUMNS])
    return L.read_snapshot(spark, table_path, schema)


SCORED_LATEST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("polled_ts", T.TimestampType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("mean_path", T.DoubleType()),
        T.StructField("raw_score", T.DoubleType()),
        T.StructField("norm_score", T.DoubleType()),
        T.StructField("anomaly_label", T.IntegerType()),
    ]
)


def live_scored_latest(
    spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """A table of each live bar's newest version, scored by its symbol's frozen forest."""
    table_path = table_path or work_path(spark, "live-scored-bars")
    model = live_forests(spark, data_dir, f"{table_path}/_model")
    checkpoint_path = checkpoint_path or f"{table_path}/_checkpoint"
    L.start_upsert(L.poll_stream(spark, data_dir), table_path, checkpoint_path, L.scored_bar_rows(model),
                   trigger_interval, until_caught_up)
    return L.read_snapshot(spark, table_path, SCORED_LATEST).drop("poll_id")


def live_vs_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched symbol and day, how the live scores lie against the scores of the daily history.

    Many live bars outside the training bounds tell that a frozen forest needs refitting.
    Each live bar counts once, in its newest complete version.
    """
    table_path = work_path(spark, "live-scored-bars")
    latest = live_scored_latest(spark, data_dir, table_path)
    bounds = load_forests(spark, f"{table_path}/_model", flagship_spec()).bounds
    # UTC days, whatever the session time zone.
    day = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(86400)) * F.lit(86400))
    raw, norm = F.col("raw_score"), F.col("norm_score")
    return (
        join_small(latest, bounds, ["symbol"])
        .groupBy("symbol", day.alias("day"), F.col("min_raw").alias("train_min"), F.col("max_raw").alias("train_max"))
        .agg(
            F.count(F.lit(1)).alias("n_bars"), F.min(raw).alias("live_min"), F.avg(raw).alias("live_mean"),
            F.max(raw).alias("live_max"),
            F.count_if((raw < F.col("min_raw")) | (raw > F.col("max_raw"))).cast("long").alias("n_outside"),
            F.avg(norm).alias("mean_norm_score"), F.count_if(norm >= 0.5).cast("long").alias("n_high"),
        )
        .select("symbol", "day", "n_bars", "train_min", "train_max", "live_min", "live_mean", "live_max", "n_outside",
                "mean_norm_score", "n_high")
    )


def tick_dedup_stream(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """The tick feed as a stream, each tick appended once despite re-delivery."""
    output_path = output_path or work_path(spark, "ticks-once")
    checkpoint_path = checkpoint_path or f"{output_path}/_checkpoint"
    L.start_tick_dedup(L.tick_stream(spark, data_dir), output_path, checkpoint_path, trigger_interval, until_caught_up)
    return L.read_batches(spark, output_path, TICK_COLUMNS)


def tick_stream_quarantine(
    spark: SparkSession, data_dir: str, valid_path: str | None = None, quarantine_path: str | None = None,
    checkpoint_path: str | None = None, trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """Validate the tick stream: valid ticks to a table, the rest to a quarantine sink.

    Returns the quarantined ticks.
    """
    valid_path = valid_path or work_path(spark, "stream-valid-ticks")
    quarantine_path = quarantine_path or work_path(spark, "stream-quarantine")
    checkpoint_path = checkpoint_path or f"{quarantine_path}/_checkpoint"
    L.start_tick_quarantine(L.tick_stream(spark, data_dir), valid_path, quarantine_path, checkpoint_path,
                            trigger_interval, until_caught_up)
    return L.read_batches(
        spark, quarantine_path, "tick_id long, symbol string, ts timestamp, price double, size long, reason string"
    )


ONLINE_TICKS = "tick_id long, symbol string, ts timestamp, price double"
PRICE_MASSES = "symbol string, price double, n long, day int"


def online_detection(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """Trade prices from a stream, scored by trees that each day's trades update.

    The stream keeps the ticks and the trees' masses below ``output_path``. A low score is
    unusual. Scores follow from what is stored when the result is read, so they don't
    depend on the order in which ticks arrived.
    """
    output_path = output_path or work_path(spark, "online-trees")
    ticks_path, masses_path = f"{output_path}/ticks", f"{output_path}/masses"
    L.start_online_trees(L.tick_stream(spark, data_dir), ticks_path, masses_path,
                         checkpoint_path or f"{output_path}/_checkpoint", trigger_interval, until_caught_up)
    ticks = L.read_batches(spark, ticks_path, ONLINE_TICKS)
    return score_ticks(ticks, L.read_batches(spark, masses_path, PRICE_MASSES))


def poll_replay_source(
    spark: SparkSession, data_dir: str, recording_path: str | None = None, output_path: str | None = None,
    interval: float = DELIVERY_SECONDS, wait: bool = False,
) -> DataFrame:
    """Replay the stored polls as a live feed into a table, in the order in which they were fetched.

    ``replay_stream`` gives the same feed to any live job. The recording is made once; with
    its path and the output's, a replay goes on where it stopped.
    """
    recording_path = recording_path or work_path(spark, "poll-recording")
    output_path = output_path or work_path(spark, "replayed-polls")
    if not L.is_written(spark, f"{recording_path}/files"):
        record_deliveries(read_polls(spark, data_dir), recording_path)
    polls = replay_stream(spark, recording_path, interval, wait)
    writer = polls.writeStream.format("parquet").option("checkpointLocation", f"{output_path}/_checkpoint")
    L.run(writer.option("path", output_path), f"{interval} seconds", until_caught_up=not wait)
    return L.read_batches(spark, output_path, POLL_COLUMNS)


def tick_stream_hourly_bars(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None,
    trigger_interval: str = LIVE_TRIGGER, until_caught_up: bool = True,
) -> DataFrame:
    """Hourly bars from the tick stream, each final once its window closes.

    Ticks that come later are kept beside the bars; ``read_late_ticks`` gives them.
    """
    output_path = output_path or work_path(spark, "stream-hourly-bars")
    checkpoint_path = checkpoint_path or f"{output_path}/_checkpoint"
    L.start_tick_hourly_bars(L.tick_stream(spark, data_dir), output_path, checkpoint_path,
                             trigger_interval=trigger_interval, until_caught_up=until_caught_up)
    return L.read_hourly_bars(spark, output_path)
