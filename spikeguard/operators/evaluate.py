"""Comparing detectors: the contamination baseline, agreement reports, holdout
splits and hyperparameter sweeps.

Agreement is not accuracy: the baseline flags about 1% of rows, so a detector that
labels everything normal agrees about 99% of the time. Reports therefore give the
raw counts next to the percentages.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small, uniform
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import ForestSpec, raw_score
from spikeguard.operators.group_forests import fit_and_score
from spikeguard.operators.quantiles import exact_quantiles
from spikeguard.operators.scoring import fit_and_score_rows, label
from spikeguard.session import reliable

CONTAMINATION = 0.01
BASELINE_TREES = 100
BASELINE_SUBSAMPLE = 256
# The baseline forest draws from its own seed, independent of the detector's.
BASELINE_SEED = 7

SWEEP_TREES = (50, 100, 150, 200)
SWEEP_SUBSAMPLES = (256, 512, 1024)


def contamination_baseline(
    df: DataFrame, features: list[str], by: list[str], key: list[str],
    contamination: float = CONTAMINATION, trees: int = BASELINE_TREES, subsample: int = BASELINE_SUBSAMPLE,
    seed: int = BASELINE_SEED,
) -> DataFrame:
    """Standard isolation forest scores and labels flagging the top ``contamination`` share.

    Adds ``score`` (``2^(-E[h] / c(psi'))``) and ``baseline_label``: -1 when the
    score is strictly above the group's ``1 - contamination`` quantile (linear
    interpolation), else 1.
    """
    spec = ForestSpec(features=tuple(features), by=tuple(by), key=tuple(key), trees=trees,
                      subsample=subsample, variant=K.STANDARD, seed=seed)
    scored = reliable(fit_and_score_rows(df, spec).drop("mean_path").withColumnRenamed("raw_score", "score"))
    keys = list(by) if by else None
    src = scored if keys else scored.withColumn("_sg_one", F.lit(0))
    keys = keys or ["_sg_one"]
    cut = exact_quantiles(src, keys, "score", [1.0 - contamination]).select(*keys, F.col("q0").alias("_sg_cut"))
    out = join_small(src, cut, keys, "left").withColumn(
        "baseline_label", F.when(F.col("score") > F.col("_sg_cut"), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    ).drop("_sg_cut")
    return out if by else out.drop("_sg_one")


def agreement(df: DataFrame, by: list[str], a: str, b: str) -> DataFrame:
    """Per group: rows, rows whose labels ``a`` and ``b`` are equal, the rest, and percentages.

    A missing label on either side counts as unequal.
    """
    equal = F.coalesce(F.col(a) == F.col(b), F.lit(False))
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(equal).cast("long").alias("equal_count")
    )
    return with_percentages(out)


def with_percentages(counts: DataFrame) -> DataFrame:
    """Counts of rows and of equal labels, with the rest and both percentages."""
    pct = F.lit(100.0) * F.col("equal_count") / F.col("n_rows")
    return (
        counts.withColumn("unequal_count", F.col("n_rows") - F.col("equal_count"))
        .withColumn("equal_pct", pct)
        .withColumn("unequal_pct", F.lit(100.0) - F.col("equal_pct"))
    )


def confusion(df: DataFrame, by: list[str], a: str, b: str, a_name: str, b_name: str) -> DataFrame:
    """Per group: the count of rows for each occurring combination of two labels."""
    return df.groupBy(*by, F.col(a).alias(a_name), F.col(b).alias(b_name)).agg(F.count(F.lit(1)).alias("n"))


def holdout_part(key: list[Column], fraction: float = 0.8, seed: int = 42) -> Column:
    """'train' with probability ``fraction``, else 'test', from a hash of the row key.

    The assignment depends only on the key and the seed, never on row order or
    partitioning, so it is the same on every run and every cluster.
    """
    u = uniform(F.lit(seed), F.lit("holdout"), *key)
    return F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))


def sweep_agreement(
    df: DataFrame, other: str, spec: ForestSpec, tree_counts: tuple[int, ...], subsamples: tuple[int, ...]
) -> DataFrame:
    """Per group and (trees, subsample) cell, how often the detector's label equals the column ``other``.

    One forest of ``max(tree_counts)`` trees is grown per subsample size. Tree ``t``
    depends only on the seed, the group and ``t``, so the forest of ``T`` trees is
    the first ``T`` trees of the larger one. All scores of a row stay beside it as
    columns; only the counts per group are turned into one row per cell.
    """
    by = list(spec.by)
    scored, cells = df, {}
    for psi in subsamples:
        scored = fit_and_score(scored, replace(spec, trees=max(tree_counts), subsample=psi), tuple(tree_counts))
        for trees in tree_counts:
            cells[trees, psi] = f"_sg_s{len(cells)}"
            scored = scored.withColumn(cells[trees, psi], raw_score(F.col(f"mean_path_{trees}")))
        scored = scored.drop(*[f"mean_path_{t}" for t in tree_counts])
    # The features were only needed to score.
    scored = reliable(scored.select(*by, other, *cells.values()), "sweep-scores")
    bounds = scored.groupBy(*by).agg(
        *[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(f"{c}_range") for c in cells.values()]
    )
    bounded = join_small(scored, bounds, by, "inner")

    def equal(name: str) -> Column:
        lo, hi = F.col(f"{name}_range.lo"), F.col(f"{name}_range.hi")
        norm = F.when(hi > lo, (F.col(name) - lo) / (hi - lo)).otherwise(F.lit(0.0))
        return F.coalesce(label(norm) == F.col(other), F.lit(False))

    counts = bounded.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(equal(c)).cast("long").alias(c) for c in cells.values()]
    )
    rows = F.array(*[
        F.struct(F.lit(trees).alias("trees"), F.lit(psi).alias("subsample"), F.col(c).alias("equal_count"))
        for (trees, psi), c in cells.items()
    ])
    return with_percentages(counts.select(*by, "n_rows", F.explode(rows).alias("c")).select(*by, "n_rows", "c.*"))


def best_cell(sweep: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the cell with the highest ``equal_pct``; ties to fewer trees, then smaller subsample."""
    w = Window.partitionBy(*by).orderBy(F.col("equal_pct").desc(), F.col("trees").asc(), F.col("subsample").asc())
    return (
        sweep.withColumn("_sg_rank", F.row_number().over(w))
        .where(F.col("_sg_rank") == 1)
        .select(*by, "trees", "subsample", "equal_pct")
    )
