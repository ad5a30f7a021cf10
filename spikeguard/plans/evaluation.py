"""Evaluation jobs: the contamination baseline, agreement reports, the holdout
evaluation, the hyperparameter sweep, and fitting / reusing a saved detector."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeguard.ml.detector import IsolationForestDetector, IsolationForestDetectorModel
from spikeguard.operators.cleaning import BAR_KEY
from spikeguard.operators.evaluate import (
    SWEEP_SUBSAMPLES,
    SWEEP_TREES,
    agreement,
    best_cell,
    confusion,
    contamination_baseline as baseline_labels,
    holdout_part,
    sweep_agreement,
)
from spikeguard.operators.flags import attach_flags
from spikeguard.operators.scoring import normalize_and_label, score_rows
from spikeguard.operators.triage import fit_verdicts, has_both_kinds, rate_by_fold, review_features
from spikeguard.plans.detection import FLAGSHIP_SUBSAMPLE, FLAGSHIP_TREES, SEED, clean_daily, flagship_scores, flagship_spec, staged_daily
from spikeguard.session import reliable, work_path
from spikeguard.sources.tables import read_flags

REPORT_COLUMNS = ["n_rows", "equal_count", "unequal_count", "equal_pct", "unequal_pct"]


def contamination_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, a standard forest's scores and its top-1% labels on clean daily opens."""
    bars = staged_daily(spark, data_dir, "open")
    return baseline_labels(bars, ["open"], ["symbol"], ["ts"]).select(*BAR_KEY, "open", "score", "baseline_label")


def _labels_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = flagship_scores(spark, data_dir)
    labels = reliable(scored.select(*BAR_KEY, "open", "anomaly_label"), "labelled-bars")
    return baseline_labels(labels, ["open"], ["symbol"], ["ts"])


def baseline_agreement(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per symbol: how often the flagship's labels equal the baseline's (agreement, not accuracy)."""
    report = agreement(_labels_with_baseline(spark, data_dir), ["symbol"], "anomaly_label", "baseline_label")
    output_path = output_path or work_path(spark, "baseline-agreement")
    report.select("symbol", *REPORT_COLUMNS).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Each clean bar assigned to 'train' (about ``fraction``) or 'test', reproducibly."""
    bars = clean_daily(spark, data_dir)
    return bars.select(*BAR_KEY, holdout_part([F.col("symbol"), F.col("ts")], fraction, seed).alias("part"))


def holdout_evaluation(
    spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = SEED, output_path: str | None = None
) -> DataFrame:
    """Fit the detector on the train part, score each part separately, and report
    agreement with the baseline (fitted on all bars) per symbol and part."""
    base = baseline_labels(staged_daily(spark, data_dir, "open"), ["open"], ["symbol"], ["ts"])
    labelled = base.select(
        *BAR_KEY, "open", "baseline_label", holdout_part([F.col("symbol"), F.col("ts")], fraction, seed).alias("part")
    )
    detector = IsolationForestDetector(numTrees=FLAGSHIP_TREES, subsampleSize=FLAGSHIP_SUBSAMPLE, seed=seed)
    pipeline_model = Pipeline(stages=[detector]).fit(labelled.where(F.col("part") == "train"))
    # Each part is normalised within itself, as transforming it alone would; both
    # parts are scored by the fitted forest in one pass.
    forest = pipeline_model.stages[0].forest
    scored = reliable(score_rows(labelled, forest))
    both = normalize_and_label(scored, ["symbol", "part"], "batch")
    report = agreement(both, ["symbol", "part"], "anomaly_label", "baseline_label")
    output_path = output_path or work_path(spark, "holdout-evaluation")
    report.select("symbol", "part", *REPORT_COLUMNS).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def parameter_sweep(
    spark: SparkSession, data_dir: str, tree_counts: tuple[int, ...] = SWEEP_TREES,
    subsamples: tuple[int, ...] = SWEEP_SUBSAMPLES, output_path: str | None = None,
) -> DataFrame:
    """Agreement with the baseline for every (trees, subsample) cell, per symbol.

    The baseline is fitted once per symbol; the detector grows one forest per
    subsample size and reads smaller tree counts off its prefixes.
    """
    bars = staged_daily(spark, data_dir, "open")
    labelled = baseline_labels(bars, ["open"], ["symbol"], ["ts"]).select(*BAR_KEY, "open", "baseline_label")
    report = sweep_agreement(labelled, "baseline_label", flagship_spec(), tree_counts, subsamples).select(
        "symbol", "trees", "subsample", *REPORT_COLUMNS
    )
    output_path = output_path or work_path(spark, "parameter-sweep")
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def sweep_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the sweep cell that agrees most with the baseline."""
    return best_cell(parameter_sweep(spark, data_dir), ["symbol"])


def fit_and_save_detector(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the detector with its defaults (200 trees of 512 bars) per symbol and save it.

    Returns the saved node table.
    """
    bars = staged_daily(spark, data_dir, "open")
    model = IsolationForestDetector().fit(bars)
    model_path = model_path or work_path(spark, "detector")
    model.write().overwrite().save(model_path)
    saved = IsolationForestDetectorModel.load(model_path)
    return saved.nodes.select("symbol", "tree_id", "node_id", "depth", "kind", "n_rows", "split")


# The first instant of the default scoring batch, in UTC.
DEFAULT_BATCH_START = "2026-12-01T00:00:00Z"


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None,
    start: str | dt.datetime = DEFAULT_BATCH_START, output_path: str | None = None,
) -> DataFrame:
    """Score a batch of recent clean daily bars with a saved detector, normalising
    within the batch per symbol, and write the scored batch.

    Without ``model_path`` a detector is fitted and saved first. Loading fails
    when no model exists at the path. Symbols without a saved forest give no rows.
    """
    if model_path is None:
        model_path = work_path(spark, "detector")
        fit_and_save_detector(spark, data_dir, model_path)
    model = IsolationForestDetectorModel.load(model_path)
    start_ts = F.lit(start).cast("timestamp") if isinstance(start, str) else F.lit(start)
    batch = clean_daily(spark, data_dir).select(*BAR_KEY, "open").where(F.col("ts") >= start_ts)
    scored = model.copy({model.normalization: "batch"}).transform(batch)
    out = scored.select(*BAR_KEY, "open", "mean_path", "raw_score", "norm_score", "anomaly_label")
    output_path = output_path or work_path(spark, "scored-batch")
    out.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(out.schema).parquet(output_path)


def _reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = flagship_scores(spark, data_dir)
    flagged = attach_flags(scored, read_flags(spark, data_dir))
    return flagged.where(F.col("analyst_flag").isNotNull())


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: reviewed clean bars whose detector label equals the analyst's flag."""
    return agreement(_reviewed(spark, data_dir), ["symbol"], "anomaly_label", "analyst_flag").select(
        "symbol", *REPORT_COLUMNS
    )


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: reviewed clean bars counted by (detector label, analyst flag)."""
    return confusion(_reviewed(spark, data_dir), ["symbol"], "anomaly_label", "analyst_flag",
                     "detector_label", "analyst_flag")


def attach_analyst_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the latest analyst review of it (null when unreviewed)."""
    bars = clean_daily(spark, data_dir).select(*BAR_KEY, "open")
    return attach_flags(bars, read_flags(spark, data_dir)).select(*BAR_KEY, "open", "analyst_flag", "flag_id")


def review_triage(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every clean bar with how likely an analyst is to call it an anomaly, to pick the next reviews.

    No bar is rated by a model that saw its own verdict. The classifier of all verdicts is
    saved to ``model_path``, for ``rate_new_bars``; without verdicts of both kinds there is none.
    """
    featured = review_features(clean_daily(spark, data_dir))
    reviewed = reliable(attach_flags(featured, read_flags(spark, data_dir)), "reviewed-bars")
    if has_both_kinds(reviewed):
        fit_verdicts(reviewed).write().overwrite().save(model_path or work_path(spark, "review-classifier"))
    return rate_by_fold(reviewed).select(*BAR_KEY, "open", "analyst_flag", "anomaly_probability")


def rate_new_bars(bars: DataFrame, model_path: str) -> DataFrame:
    """Clean bars rated by the classifier that ``review_triage`` saved; earlier bars of their symbols should be among them."""
    rated = PipelineModel.load(model_path).transform(review_features(bars))
    return rated.select(*bars.columns, vector_to_array("probability")[1].alias("anomaly_probability"))
