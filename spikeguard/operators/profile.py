"""Profiling statistics of numeric columns, per group, as DataFrame operators.

These are the tables behind the usual exploratory charts of a price history
(summary table, histograms, box plots, correlation heatmap, pair plot, PCA scatter).
Every statistic is a grouped aggregate with map-side partial aggregation, so a hot
symbol never lands whole in one task; per-row work (binning, fences, z-scores,
projections) joins a small per-group statistics table back onto the rows.

Quantiles are interpolated linearly at 0-based position ``p (n - 1)`` of the sorted
values and computed exactly without gathering a group in one task
(``exact_quantiles``); ``approx=True`` uses ``percentile_approx`` instead.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import join_groups, join_small, nan_to_null
from spikeguard.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
DEFAULT_BINS = 20
WHISKER_IQR = 1.5

_ONE = "_sg_one"


def _keys(by: list[str]) -> list[str]:
    return list(by) if by else [_ONE]


def _with_key(df: DataFrame, by: list[str]) -> DataFrame:
    return df if by else df.withColumn(_ONE, F.lit(0))


def _finish(df: DataFrame, by: list[str]) -> DataFrame:
    return df if by else df.drop(_ONE)


def _value(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def describe(
    df: DataFrame, columns: list[str], by: list[str] | None = None, approx: bool = False,
    accuracy: int = 10_000, drop_empty: bool = False,
) -> DataFrame:
    """Per group and column: n, mean, sample std, min, q25, q50, q75 and max.

    Null and NaN values are skipped. One pass computes every column's moments;
    quartiles are exact (``exact_quantiles``) unless ``approx`` asks for
    ``percentile_approx`` at the given accuracy.
    """
    by = list(by or [])
    keys = _keys(by)
    src = _with_key(df, by)
    stats = []
    for c in columns:
        v = _value(c)
        fields = [
            F.lit(c).alias("column_name"),
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ]
        if approx:
            fields.append(F.percentile_approx(v, QUARTILES, accuracy).cast("array<double>").alias("q"))
        stats.append(F.struct(*fields).alias(c))
    wide = src.groupBy(*keys).agg(*stats)
    long = wide.select(*keys, F.explode(F.array(*[F.col(c) for c in columns])).alias("s"))
    moments = long.select(
        *keys,
        F.col("s.column_name").alias("column_name"),
        F.col("s.n").cast("long").alias("n"),
        F.col("s.mean").alias("mean"),
        F.col("s.std").alias("std"),
        F.col("s.min").alias("min"),
        F.col("s.max").alias("max"),
        *([F.col("s.q")[i].alias(f"q{i}") for i in range(3)] if approx else []),
    )
    if not approx:
        quartiles = exact_quantiles(long_values(src, columns, keys), keys + ["column_name"], "value", QUARTILES)
        moments = join_groups(moments, quartiles.drop("n"), keys + ["column_name"], "left")
    out = moments.select(
        *keys, "column_name", "n", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )
    if drop_empty:
        out = out.where(F.col("n") > 0)
    return _finish(out, by)


def long_values(df: DataFrame, columns: list[str], ids: list[str]) -> DataFrame:
    """One row per (row, column) with a value that is neither null nor NaN."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    long = casted.unpivot(ids, columns, "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _bin_bounds(values: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Per group and column: lo, hi (widened by 0.5 each way when equal) and width."""
    raw = values.groupBy(*keys, "column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    lo = F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    return raw.select(*keys, "column_name", lo.alias("lo"), hi.alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )


def _bin_of(value: Column, lo: Column, w: Column, bins: int) -> Column:
    """``floor((x - lo) / w)``, the maximum in the last bin; null for a missing value
    (``least`` alone would skip the null and answer the last bin)."""
    return F.when(value.isNotNull(), F.least(F.floor((value - lo) / w), F.lit(bins - 1))).cast("int")


def histogram(
    df: DataFrame, columns: list[str], by: list[str] | None = None, bins: int = DEFAULT_BINS,
    ids: list[str] | None = None,
) -> DataFrame:
    """Equal-width bins over each column's range, one row per bin (empty bins included)."""
    by = list(by or [])
    keys = _keys(by)
    values = long_values(_with_key(df, by), columns, keys + list(ids or []))
    bounds = _bin_bounds(values, keys, bins)
    kc = keys + ["column_name"]
    binned = join_small(values, bounds, kc).withColumn("bin", _bin_of(F.col("value"), F.col("lo"), F.col("w"), bins))
    counts = binned.groupBy(*kc, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*kc, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_groups(grid, counts, kc + ["bin"], "left").select(
        *kc,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return _finish(out, by)


def box_fences(values: DataFrame, keys: list[str], whisker: float = WHISKER_IQR) -> DataFrame:
    """Per group and column: n, exact quartiles, IQR and the fences at ``whisker`` IQR."""
    q = exact_quantiles(values, keys + ["column_name"], "value", QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    return (
        q.select(*keys, "column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3"))
        .withColumn("iqr", iqr)
        .withColumn("lo_fence", F.col("q1") - F.lit(whisker) * F.col("iqr"))
        .withColumn("hi_fence", F.col("q3") + F.lit(whisker) * F.col("iqr"))
    )


def box_stats(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Box-plot statistics: quartiles, fences, whiskers and the outlier count."""
    by = list(by or [])
    keys = _keys(by)
    values = long_values(_with_key(df, by), columns, keys)
    fences = box_fences(values, keys)
    kc = keys + ["column_name"]
    v = F.col("value")
    inside_lo = F.when(v >= F.col("lo_fence"), v)
    inside_hi = F.when(v <= F.col("hi_fence"), v)
    outlier = (v < F.col("lo_fence")) | (v > F.col("hi_fence"))
    whiskers = join_small(values, fences.select(*kc, "lo_fence", "hi_fence"), kc).groupBy(*kc).agg(
        F.min(inside_lo).alias("whisker_lo"),
        F.max(inside_hi).alias("whisker_hi"),
        F.count_if(outlier).cast("long").alias("n_outliers"),
    )
    out = join_groups(fences, whiskers, kc).select(
        *kc, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "lo_fence", "hi_fence",
        "whisker_lo", "whisker_hi", "n_outliers",
    )
    return _finish(out, by)


def box_outliers(df: DataFrame, columns: list[str], by: list[str] | None, ids: list[str]) -> DataFrame:
    """Rows whose value lies strictly outside the fences of its group and column."""
    by = list(by or [])
    keys = _keys(by)
    values = long_values(_with_key(df, by), columns, keys + [i for i in ids if i not in keys])
    fences = box_fences(values, keys)
    kc = keys + ["column_name"]
    out = join_small(values, fences.select(*kc, "lo_fence", "hi_fence"), kc).where(
        (F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))
    )
    return _finish(out, by)


def correlation_matrix(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair, the diagonal included.

    Null when either column is constant or there are fewer than two rows; the
    diagonal is exactly 1 otherwise. One aggregation pass computes every pair.
    """
    by = list(by or [])
    keys = _keys(by)
    src = _with_key(df, by).select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.stddev_pop(c).alias(f"sd__{c}") for c in columns]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs += [F.covar_pop(a, b).alias(f"cov__{a}__{b}") for a, b in pairs]
    wide = src.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("_n"))
    entries = []
    for a in columns:
        for b in columns:
            sd_a, sd_b = F.col(f"sd__{a}"), F.col(f"sd__{b}")
            defined = (F.col("_n") >= 2) & (sd_a > 0) & (sd_b > 0)
            if a == b:
                value = F.when(defined, F.lit(1.0))
            else:
                cov = F.col(f"cov__{a}__{b}") if (a, b) in pairs else F.col(f"cov__{b}__{a}")
                value = F.when(defined, cov / (sd_a * sd_b))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
    out = wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.col_a", "e.col_b", "e.corr")
    return _finish(out, by)


def pair_density(
    df: DataFrame, columns: list[str], by: list[str] | None = None, bins: int = DEFAULT_BINS,
    ids: list[str] | None = None,
) -> DataFrame:
    """Joint binned counts of every ordered pair of distinct columns.

    Each column is binned as in ``histogram``; a row counts for a pair when both
    of its values are present.
    """
    by = list(by or [])
    keys = _keys(by)
    src = _with_key(df, by)
    values = long_values(src, columns, keys + list(ids or []))
    bounds = _bin_bounds(values, keys, bins)
    wide_bounds = bounds.groupBy(*keys).pivot("column_name", columns).agg(
        F.first("lo").alias("lo"), F.first("w").alias("w")
    )
    rows = join_small(src.select(*keys, *[_value(c).alias(c) for c in columns]), wide_bounds, keys, "inner")
    binned = rows.select(
        *keys, *[_bin_of(F.col(c), F.col(f"{c}_lo"), F.col(f"{c}_w"), bins).alias(c) for c in columns]
    )
    cells = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for a in columns for b in columns if a != b
    ]
    exploded = binned.select(*keys, F.explode(F.array(*cells)).alias("c")).where(
        F.col("c.bin_a").isNotNull() & F.col("c.bin_b").isNotNull()
    )
    out = exploded.groupBy(*keys, "c.col_a", "c.col_b", "c.bin_a", "c.bin_b").agg(F.count(F.lit(1)).alias("count"))
    return _finish(out, by)


def standardize(df: DataFrame, columns: list[str], by: list[str] | None = None, prefix: str = "z_") -> DataFrame:
    """``(x - mean) / sd`` per group with the population sd; 0 when sd is 0."""
    by = list(by or [])
    keys = _keys(by)
    src = _with_key(df, by)
    stats = src.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in columns]
    )
    joined = join_small(src, stats, keys, "inner")
    zs = [
        F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
        .otherwise(F.lit(0.0))
        .alias(f"{prefix}{c}")
        for c in columns
    ]
    out = joined.select(*[c for c in src.columns if c not in columns], *zs)
    return _finish(out, by)


def _principal_axes(columns: list[str], k: int):
    d = len(columns)

    def axes(pdf: pd.DataFrame) -> pd.DataFrame:
        cov = np.zeros((d, d))
        for i, a in enumerate(columns):
            for j, b in enumerate(columns):
                cov[i, j] = pdf[f"cov__{a}__{b}"].iloc[0]
        values, vectors = np.linalg.eigh(cov)
        order = np.argsort(-values, kind="stable")
        out = pdf[[c for c in pdf.columns if not c.startswith("cov__")]].copy()
        for rank in range(k):
            v = vectors[:, order[rank]]
            lead = int(np.argmax(np.abs(v)))
            if v[lead] < 0:
                v = -v
            out[f"axis{rank + 1}"] = [list(map(float, v))]
        return out

    return axes


def pca_project(df: DataFrame, columns: list[str], by: list[str] | None = None, k: int = 2) -> DataFrame:
    """Project rows onto the first ``k`` principal axes of ``columns`` within each group.

    The axes are unit eigenvectors of the group's covariance matrix, largest
    eigenvalue first, each signed so that its largest-magnitude loading is
    positive. Only the small per-group covariance table goes through Python;
    the projection itself is a join and a dot product. Groups of fewer than two
    rows give no rows.
    """
    by = list(by or [])
    keys = _keys(by)
    src = _with_key(df, by)
    covs = [F.covar_pop(a, b).alias(f"cov__{a}__{b}") for a in columns for b in columns]
    cov = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *covs).where(F.col("_n") >= 2)
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields + [T.StructField("_n", T.LongType())]
        + [T.StructField(f"axis{r + 1}", T.ArrayType(T.DoubleType())) for r in range(k)]
    )
    axes = cov.groupBy(*keys).applyInPandas(_principal_axes(columns, k), schema)
    joined = join_small(src, axes.drop("_n"), keys, "inner")
    pcs = [
        reduce(lambda a, b: a + b, [F.col(c) * F.col(f"axis{r + 1}")[i] for i, c in enumerate(columns)]).alias(f"pc{r + 1}")
        for r in range(k)
    ]
    out = joined.select(*[c for c in src.columns if c not in columns], *pcs)
    return _finish(out, by)
