"""Turning path lengths into scores, normalised scores and labels.

Normalisation needs each group's min and max raw score. They come from a small
``groupBy().agg(min, max)`` joined back on the group columns - never from an
unpartitioned window, and never by collecting scores.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import GROUP_ALL, ForestModel, ForestSpec, fit_forest, raw_score, sample_sizes, score_paths
from spikeguard.operators.group_forests import fit_and_score
from spikeguard.session import reliable

_ONE_GROUP = "_sg_one"

NORMALIZE_MODES = ("batch", "train", "none")


def label(score: Column, threshold: float = 0.5) -> Column:
    """-1 (anomaly) when ``score >= threshold``, 1 otherwise; null and NaN stay null."""
    return (
        F.when(score.isNull() | F.isnan(score), F.lit(None).cast("int"))
        .when(score >= F.lit(threshold), F.lit(-1))
        .otherwise(F.lit(1))
        .cast("int")
    )


def score_bounds(scored: DataFrame, by: list[str], score_col: str = "raw_score") -> DataFrame:
    """Per group: the smallest and largest score (``min_raw``, ``max_raw``)."""
    keys = by if by else [_ONE_GROUP]
    src = scored if by else scored.withColumn(_ONE_GROUP, F.lit(0))
    return src.groupBy(*keys).agg(F.min(score_col).alias("min_raw"), F.max(score_col).alias("max_raw"))


def apply_bounds(scored: DataFrame, bounds: DataFrame, by: list[str], score_col: str = "raw_score") -> DataFrame:
    """Add ``norm_score = (s - min) / (max - min)``, or 0 when max equals min. Not clamped.

    Rows without a score, such as those of a group that has no bounds, get null.
    """
    keys = by if by else [_ONE_GROUP]
    src = scored if by else scored.withColumn(_ONE_GROUP, F.lit(0))
    s = F.col(score_col)
    spread = F.col("max_raw") - F.col("min_raw")
    norm = F.when(s.isNull(), F.lit(None)).when(spread > 0, (s - F.col("min_raw")) / spread).otherwise(F.lit(0.0))
    out = join_small(src, bounds.select(*keys, "min_raw", "max_raw"), keys, "left").withColumn(
        "norm_score", norm
    )
    out = out.drop("min_raw", "max_raw")
    return out if by else out.drop(_ONE_GROUP)


def score_rows(df: DataFrame, model: ForestModel, strategy: str = "auto", n_rows: int | None = None) -> DataFrame:
    """Append ``mean_path`` and ``raw_score`` to each row that has a forest for its group.

    ``n_rows`` is the input's row count when known (it lets small inputs use every core).
    """
    spec = model.spec
    if spec.variant == K.STANDARD:
        g = spec.group_cols
        out = score_paths(df, model, strategy=strategy, keep_group_placeholder=True, n_rows=n_rows)
        out = (
            join_small(out, sample_sizes(model), g, "inner")
            .withColumn("raw_score", raw_score(F.col("mean_path"), K.STANDARD, F.col("sample_size")))
            .drop("sample_size")
        )
        return out if spec.by else out.drop(GROUP_ALL)
    return score_paths(df, model, strategy=strategy, n_rows=n_rows).withColumn(
        "raw_score", raw_score(F.col("mean_path"))
    )


def fit_and_score_rows(df: DataFrame, spec: ForestSpec) -> DataFrame:
    """``score_rows`` of ``df`` under forests fitted on these same rows, which are not kept."""
    by = list(spec.by) or [_ONE_GROUP]
    rows = df if spec.by else df.withColumn(_ONE_GROUP, F.lit(0))
    out = fit_and_score(rows, replace(spec, by=tuple(by)))
    score = raw_score(F.col("mean_path"))
    if spec.variant == K.STANDARD:
        sizes = rows.groupBy(*by).agg(F.least(F.count(F.lit(1)), F.lit(spec.subsample)).alias("sample_size"))
        out = join_small(out, sizes, by)
        score = raw_score(F.col("mean_path"), K.STANDARD, F.col("sample_size"))
    return out.withColumn("raw_score", score).select(*df.columns, "mean_path", "raw_score")


def normalize_and_label(
    scored: DataFrame,
    by: list[str],
    mode: str = "batch",
    bounds: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``norm_score`` and ``anomaly_label``.

    ``batch``: bounds from the scored rows themselves, per group.
    ``train``: the model's training bounds (``bounds``), not clamped.
    ``none``: no normalisation; the label compares the raw score with the threshold.
    """
    if mode not in NORMALIZE_MODES:
        raise ValueError(f"unknown normalisation {mode!r}")
    if mode == "none":
        return scored.withColumn("anomaly_label", label(F.col("raw_score"), threshold))
    if mode == "batch":
        bounds = score_bounds(scored, by)
    elif bounds is None:
        raise ValueError("normalising with training bounds needs the bounds")
    out = apply_bounds(scored, bounds, by)
    return out.withColumn("anomaly_label", label(F.col("norm_score"), threshold))


def detect(
    df: DataFrame, spec: ForestSpec, strategy: str = "auto", keep_forest: bool = True
) -> tuple[ForestModel | None, DataFrame]:
    """Fit per-group forests on ``df``, score the same rows, normalise per group and label.

    The raw scores are checkpointed once because both the bounds and the final
    rows read them. The model's ``bounds`` are set to the training bounds. Without
    ``keep_forest`` there is no model, and the forests are never stored.
    """
    model = fit_forest(df, spec) if keep_forest else None
    scored = reliable(score_rows(df, model, strategy, n_rows=model.n_rows) if model else fit_and_score_rows(df, spec))
    by = list(spec.by)
    bounds = score_bounds(scored, by)
    if model:
        model.bounds = bounds
    return model, normalize_and_label(scored, by, "batch", bounds)
