"""Fitting a forest and scoring rows with it in the same task, for jobs that keep the scores only.

A forest holds far more nodes than a small group has rows. Where nobody needs the nodes, the
group's rows are sent to one task, which draws the samples, grows the trees and walks them:
only rows are shuffled, and no node is ever stored. Samples, trees and paths are those of
``fit_forest`` and ``score_paths``, which groups too large for one task still go through.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import join_groups, join_small
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import (
    GROUP_ALL,
    WALK_ROWS,
    ForestSpec,
    fit_forest,
    group_hash,
    mean_lengths,
    row_hash,
    score_paths,
    with_model_columns,
)
from spikeguard.session import reliable

# Rows of a group that one task takes; a larger group is spread over many.
GROUP_ROWS = 50_000
# Rows of all groups that a task works through, one group after the other.
TASK_ROWS = 500_000

RANGE_COLUMNS = ["n_train", "shortest_path", "longest_path"]


def _mean_paths(
    x: np.ndarray, learn: np.ndarray, draws: np.ndarray, group: int, spec: ForestSpec, prefixes: tuple[int, ...] = ()
) -> np.ndarray:
    """Mean path length of every row of a group, under the forest fitted on the rows marked in ``learn``."""
    known, draws = x[learn], draws[learn]
    # One finite feature is sorted once, for all trees.
    ordered = x.shape[1] == 1 and bool(np.isfinite(x.max() - x.min()))
    if ordered:
        order = np.argsort(known[:, 0])
        known, draws = known[order], draws[order]
    size = min(spec.subsample, len(known))
    height = K.height_limit(size)
    picked = np.tile(np.arange(size), (spec.trees, 1))
    if size < len(known):
        for tree in range(spec.trees):
            picked[tree] = np.argpartition(K.sample_draws(draws, tree), size - 1)[:size]
        picked.sort(axis=1)
    u_feature, u_split = map(np.array, zip(*[K.tree_draws(spec.seed, group, t, height) for t in range(spec.trees)]))
    if ordered:
        steps = K.path_steps(K.grow_ordered(known[:, 0], picked, u_split, height, spec.variant), spec.variant)
    else:
        tree_of_row, limits = np.repeat(np.arange(spec.trees), size), np.full(spec.trees, height)
        nodes = K.grow_trees(known[picked.ravel()], tree_of_row, u_feature, u_split, limits, spec.variant)
        forest = K.flatten(*nodes.T, spec.variant)
    out = np.empty((len(x), max(1, len(prefixes))))
    for start in range(0, len(x), WALK_ROWS):
        part = x[start : start + WALK_ROWS]
        h = K.stepped_lengths(part[:, 0], steps) if ordered else K.path_lengths(part, forest)
        out[start : start + WALK_ROWS] = mean_lengths(h, prefixes)
    return out


def _path_columns(prefixes: tuple[int, ...]) -> list[str]:
    return [f"mean_path_{t}" for t in prefixes] or ["mean_path"]


def _within_tasks(
    rows: DataFrame, spec: ForestSpec, prefixes: tuple[int, ...], training: str | None, partitions: int
) -> DataFrame:
    g, fcols, paths = spec.group_cols, spec.feature_cols, _path_columns(prefixes)
    kept = [f for f in rows.schema.fields if f.name != training]
    schema = T.StructType(kept + [T.StructField(name, T.DoubleType()) for name in paths])
    if training:
        for name, kind in zip(RANGE_COLUMNS, (T.LongType(), T.DoubleType(), T.DoubleType())):
            schema = schema.add(name, kind)
    names = schema.names

    def score(part: pd.DataFrame) -> pd.DataFrame:
        x = part[fcols].to_numpy(dtype=np.float64)
        learn = part[training].to_numpy(dtype=bool) if training else np.ones(len(x), dtype=bool)
        if not learn.any() or (training and learn.all()):
            return part.head(0).reindex(columns=names)
        means = _mean_paths(x, learn, part["_sg_draw"].to_numpy(), int(part["_sg_gh"].iloc[0]), spec, prefixes)
        if training:
            part = part[~learn].assign(
                n_train=int(learn.sum()), shortest_path=means[learn].min(), longest_path=means[learn].max()
            )
            means = means[~learn]
        return part.assign(**{name: means[:, i] for i, name in enumerate(paths)})[names]

    # The work lies in the trees, not in the bytes, so the number of tasks is not left to byte counts.
    return (
        with_model_columns(rows, spec)
        .select("*", F.xxhash64(row_hash(spec)).alias("_sg_draw"), group_hash(spec).alias("_sg_gh"))
        .repartition(partitions, *g)
        .groupBy(*g)
        .applyInPandas(score, schema)
    )


def _across_tasks(rows: DataFrame, spec: ForestSpec, prefixes: tuple[int, ...], training: str | None) -> DataFrame:
    if not training:
        return score_paths(rows, fit_forest(rows, spec), prefixes=prefixes).drop(*spec.feature_cols)
    scored = reliable(score_paths(rows, fit_forest(rows.where(training), spec)), "scored-rows")
    path = F.col("mean_path")
    ranges = scored.where(training).groupBy(*spec.by).agg(
        *[value.alias(name) for name, value in zip(RANGE_COLUMNS, (F.count(F.lit(1)), F.min(path), F.max(path)))]
    )
    return join_small(scored.where(~F.col(training)), ranges, list(spec.by)).drop(training)


def fit_and_score(
    df: DataFrame, spec: ForestSpec, prefixes: tuple[int, ...] = (), training: str | None = None
) -> DataFrame:
    """Append ``mean_path`` under a forest fitted on the row's own group, without keeping the forest.

    With ``prefixes``, append ``mean_path_<t>`` instead, the mean over the first ``t`` trees.

    ``training`` names a boolean column. Forests are then fitted on the rows where it is true
    and the others are returned, with the number of their group's training rows (``n_train``)
    and the range of these rows' mean paths (``shortest_path``, ``longest_path``). A group
    without training rows gives none.
    """
    if training and prefixes:
        raise ValueError("ranges of training rows are for whole forests, not for prefixes")
    g = spec.group_cols
    rows, grouped = (df if spec.by else df.withColumn(GROUP_ALL, F.lit(0))), replace(spec, by=tuple(g))
    sizes = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("_sg_rows"))
    n = sizes.agg(
        F.count(F.lit(1)).alias("groups"), F.sum("_sg_rows").alias("rows"), F.max("_sg_rows").alias("most")
    ).first()
    tasks = max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-(n["rows"] or 0) // TASK_ROWS))
    partitions = max(1, min(n["groups"], tasks))
    if (n["most"] or 0) <= GROUP_ROWS:
        out = _within_tasks(rows, grouped, prefixes, training, partitions)
    else:
        # There are few of them, since each has many rows.
        large = reliable(sizes.where(F.col("_sg_rows") > GROUP_ROWS).select(*g), "large-groups")
        small = join_groups(rows, large, g, "left_anti", broadcast=True)
        spread = _across_tasks(join_groups(rows, large, g, "left_semi", broadcast=True), grouped, prefixes, training)
        out = _within_tasks(small, grouped, prefixes, training, partitions).unionByName(spread)
    return out if spec.by else out.drop(GROUP_ALL)
