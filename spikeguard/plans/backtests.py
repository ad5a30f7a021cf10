"""Jobs that judge detectors: a backtest without look-ahead, a detector of unusual
daily moves, and a comparison of all detectors with the analysts' reviews."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small, utc_year
from spikeguard.ml.detector import IsolationForestDetector
from spikeguard.operators.cleaning import BAR_KEY
from spikeguard.operators.evaluate import contamination_baseline
from spikeguard.operators.flags import attach_flags
from spikeguard.operators.forest import ForestSpec, raw_score
from spikeguard.operators.group_forests import fit_and_score
from spikeguard.operators.reasons import explain_rows
from spikeguard.operators.scoring import detect, label
from spikeguard.plans.detection import FLAGSHIP_SUBSAMPLE, FLAGSHIP_TREES, SEED, flagship_spec, staged_daily
from spikeguard.session import reliable, work_path
from spikeguard.sources.tables import BAR_PRICE_COLUMNS, read_flags


def walk_forward_detection(
    spark: SparkSession, data_dir: str, trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Score each year's clean bars with a forest fitted on the symbol's earlier years only.

    Normalised scores use the bounds of the training bars and can lie outside 0 to 1.
    A symbol's first year has nothing to train on and gives no rows. Later years never
    change the scores of a year: its forest draws from its own training bars alone.

    The bounds need each bar's score under the forest of every later year of its symbol, so
    the work grows with the bars times the years of history. What is stored doesn't: each
    forest lives only in the task that fits it, and only the year's own bars leave that task.
    """
    bars = staged_daily(spark, data_dir, "open").withColumn("own_year", utc_year(F.col("ts")))
    years = bars.groupBy("symbol").agg(F.sort_array(F.collect_set("own_year")).alias("years"))
    used_in = F.filter("years", lambda y: (y >= F.col("own_year")) & (y > F.get("years", F.lit(0))))
    placed = (
        join_small(bars, years, ["symbol"])
        .select(*BAR_KEY, "open", "own_year", F.explode(used_in).alias("year"))
        .select(*BAR_KEY, "open", "year", (F.col("own_year") < F.col("year")).alias("is_training"))
    )
    spec = ForestSpec(
        features=("open",), by=("symbol", "year"), key=("ts",), trees=trees, subsample=subsample, seed=seed
    )
    scored = reliable(fit_and_score(placed, spec, training="is_training"), "yearly-scores")
    # The longest path gives the smallest score.
    low, high, raw = (raw_score(F.col(c)) for c in ("longest_path", "shortest_path", "mean_path"))
    norm = F.when(high > low, (raw - low) / (high - low)).otherwise(F.lit(0.0))
    return scored.select(*BAR_KEY, "open", "n_train", raw.alias("raw_score"), norm.alias("norm_score")).withColumn(
        "anomaly_label", label(F.col("norm_score"))
    )


MOVE_FEATURES = ["gap", "move", "day_range"]


def daily_moves(bars: DataFrame) -> DataFrame:
    """Relative price features of clean bars; null where a price is missing, zero or infinite.

    ``gap`` is the open against the previous close, ``move`` the close against the open and
    ``day_range`` the spread of the day against the open. A symbol has at most one bar a
    day, so the window over its history stays small.
    """
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts"))
    features = {
        "gap": F.try_divide(F.col("open"), previous) - 1,
        "move": F.try_divide(F.col("close"), F.col("open")) - 1,
        "day_range": F.try_divide(F.col("high") - F.col("low"), F.col("open")),
    }
    moves = bars.select(*BAR_KEY, *[value.alias(name) for name, value in features.items()])
    finite = {n: F.when(~F.isnan(n) & (F.abs(n) < float("inf")), F.col(n)) for n in MOVE_FEATURES}
    return moves.withColumns(finite)


def score_moves(bars: DataFrame, model_path: str) -> DataFrame:
    """Fit one detector for all symbols on the moves of ``bars``, save the pipeline, and score with the saved one."""
    moves = reliable(daily_moves(bars), "daily-moves")
    assemble = VectorAssembler(inputCols=MOVE_FEATURES, outputCol="features", handleInvalid="keep")
    detector = IsolationForestDetector(featuresCols=["features"], groupCols=[], keyCols=BAR_KEY)
    Pipeline(stages=[assemble, detector]).fit(moves).write().overwrite().save(model_path)
    return PipelineModel.load(model_path).transform(moves).select(
        *BAR_KEY, *MOVE_FEATURES, "raw_score", "norm_score", "anomaly_label"
    )


def daily_move_anomalies(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Bars whose relative moves are unusual, whatever the price level.

    One forest learns from the bars of all symbols. A bar without one of the features,
    such as a symbol's first, stays in the result with null scores and label. The fitted
    pipeline is saved to ``model_path``.
    """
    bars = staged_daily(spark, data_dir, *BAR_PRICE_COLUMNS)
    return score_moves(bars, model_path or work_path(spark, "move-detector"))


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each relative feature did to isolate the bars that ``daily_move_anomalies`` flags.

    Three rows per flagged bar. ``bits`` is what the splits on the feature tell about the
    bar, averaged over all trees, ``usual_bits`` the same for the bars labelled normal.
    """
    model_path = work_path(spark, "move-detector")
    scored = daily_move_anomalies(spark, data_dir, model_path).where(F.col("anomaly_label").isNotNull())
    forest = PipelineModel.load(model_path).stages[-1].forest
    forest = replace(forest, spec=replace(forest.spec, features=tuple(MOVE_FEATURES)))
    explained = reliable(explain_rows(scored.select(*BAR_KEY, *MOVE_FEATURES, "anomaly_label"), forest), "move-reasons")
    bits = {name: F.get("bits", F.lit(i)) for i, name in enumerate(MOVE_FEATURES)}
    usual = explained.where(F.col("anomaly_label") == 1).agg(*[F.avg(b).alias(f"usual_{n}") for n, b in bits.items()])
    total = sum(bits.values(), F.lit(0.0))
    reasons = F.array(*[
        F.struct(
            F.lit(n).alias("feature"), F.col(n).alias("value"), b.alias("bits"), F.col(f"usual_{n}").alias("usual_bits"),
            F.try_divide(100 * b, total).alias("share_pct"),
        )
        for n, b in bits.items()
    ])
    # ``usual`` is a single row.
    flagged = explained.where(F.col("anomaly_label") == -1).join(F.broadcast(usual))
    return flagged.select(*BAR_KEY, F.explode(reasons).alias("r")).select(*BAR_KEY, "r.*")


def review_counts(labelled: DataFrame, flags: DataFrame, detector: str) -> DataFrame:
    """One row: how the ``anomaly_label`` of reviewed bars compares with the analysts' verdicts."""
    reviewed = attach_flags(labelled, flags).where(F.col("analyst_flag").isNotNull())
    flagged, confirmed = F.coalesce(F.col("anomaly_label") == -1, F.lit(False)), F.col("analyst_flag") == -1
    counts = reviewed.agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.count_if(confirmed).alias("n_anomalies"),
        F.count_if(flagged & confirmed).alias("n_hits"),
        F.count_if(flagged & ~confirmed).alias("n_false_alarms"),
    )
    hits = F.lit(100.0) * F.col("n_hits")
    return counts.select(
        F.lit(detector).alias("detector"),
        "*",
        F.try_divide(hits, F.col("n_hits") + F.col("n_false_alarms")).alias("precision_pct"),
        F.try_divide(hits, F.col("n_anomalies")).alias("recall_pct"),
    )


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each detector, the confirmed anomalies it finds among reviewed bars and its false alarms.

    All detectors are fitted on the same clean bars, which are read once.
    """
    bars = staged_daily(spark, data_dir, *BAR_PRICE_COLUMNS)
    baseline = contamination_baseline(bars.select(*BAR_KEY, "open"), ["open"], ["symbol"], ["ts"])
    labelled = {
        "flagship": detect(bars.select(*BAR_KEY, "open"), flagship_spec(), keep_forest=False)[1],
        "four_prices": detect(bars, flagship_spec(features=tuple(BAR_PRICE_COLUMNS)), keep_forest=False)[1],
        "baseline": baseline.withColumnRenamed("baseline_label", "anomaly_label"),
        "daily_moves": score_moves(bars, work_path(spark, "move-detector")),
    }
    flags = read_flags(spark, data_dir)
    rows = [review_counts(df.select(*BAR_KEY, "anomaly_label"), flags, name) for name, df in labelled.items()]
    return reduce(DataFrame.unionByName, rows)
