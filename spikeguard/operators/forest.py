"""Isolation Forest training and scoring as DataFrame operators.

Training, per group (for example per symbol):

1. Count the group's rows ``n`` and set ``psi' = min(psi, n)``.
2. Draw every tree's sample: tree ``t`` takes the ``psi'`` rows with the smallest
   hash draw ``u(hash(seed, group, key), t)``, which makes every subset of that size
   equally likely, independently across trees and groups, and independent of row
   order and partitioning. Rows whose draw is far above the ``psi'``-th smallest
   are dropped in the same narrow stage that computes the draws, so only about
   ``psi'`` candidates per tree are shuffled. A tree that ends up with fewer
   candidates than ``psi'`` (a vanishingly rare event) is redrawn over all rows of
   its group, so the sample stays exact.
3. Grow each tree in ``groupBy(group, tree_id).applyInPandas``; a task never sees
   more than ``psi`` rows.
4. Checkpoint the node table, which is the model.

Scoring walks every tree for every row in vectorised NumPy:

* ``broadcast``: when the dense forest arrays fit a checked byte budget, they are
  broadcast once and rows are scored with ``mapInPandas`` in their own partitions
  (no shuffle of the input).
* ``cogroup``: otherwise rows are salted by a hash of their key into
  ``ceil(n_group / rows_per_task)`` slices, the group's forest is packed into one row
  of arrays and sent to each slice, and ``cogroup().applyInPandas`` scores one slice
  against one forest. A hot group is spread over many tasks and no task holds more
  than one forest.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import join_groups, join_small, uniform
from spikeguard.operators import isolation_kernels as K
from spikeguard.session import reliable

GROUP_ALL = "_sg_all"
FEATURE_PREFIX = "_sg_f"

NODE_FIELDS = [
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
]

# Expected candidates per tree above psi': psi' + _MARGIN_SD * sqrt(psi') + _MARGIN_ABS.
# Falling short needs a binomial draw about ten standard deviations below its mean.
_MARGIN_SD = 10.0
_MARGIN_ABS = 32.0

# Inputs of at most this many row-tree walks (known row counts only) are spread
# over every core before scoring.
SPREAD_LIMIT_WALKS = 500_000_000

# Rows that walk the trees together; the working arrays hold this many rows times the trees.
WALK_ROWS = 10_000

# Trees grown per Python call; a call sees at most TREES_PER_TASK * psi rows.
TREES_PER_TASK = 10

# Per-group size tables up to this many groups (a few tens of MB) are broadcast.
MAX_BROADCAST_GROUPS = 2_000_000


@dataclass(frozen=True)
class ForestSpec:
    """What a forest is trained on and how.

    ``features`` names numeric columns, or a single array column together with
    ``dim`` (each element is one feature). ``by`` are the group columns: one forest
    per group. ``key`` are columns that identify a row within its group; they seed
    the sampling draws and must be unique within the group for an exact draw.
    """

    features: tuple[str, ...]
    by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    trees: int = 100
    subsample: int = 512
    variant: str = K.RAW
    seed: int = 42
    dim: int | None = None
    broadcast_limit_bytes: int = 128 << 20
    rows_per_task: int = 200_000

    def __post_init__(self):
        if self.variant not in K.VARIANTS:
            raise ValueError(f"unknown variant {self.variant!r}")
        if self.trees < 1 or self.subsample < 1:
            raise ValueError("trees and subsample must be positive")

    @property
    def group_cols(self) -> list[str]:
        return list(self.by) if self.by else [GROUP_ALL]

    @property
    def n_features(self) -> int:
        return self.dim if self.dim is not None else len(self.features)

    @property
    def feature_cols(self) -> list[str]:
        return [f"{FEATURE_PREFIX}{i}" for i in range(self.n_features)]


def _feature_exprs(spec: ForestSpec) -> list[Column]:
    if spec.dim is not None:
        (array_col,) = spec.features
        return [F.col(array_col)[i].cast("double").alias(f"{FEATURE_PREFIX}{i}") for i in range(spec.dim)]
    return [F.col(c).cast("double").alias(f"{FEATURE_PREFIX}{i}") for i, c in enumerate(spec.features)]


def with_model_columns(df: DataFrame, spec: ForestSpec) -> DataFrame:
    """Add the group placeholder (for an ungrouped forest) and the feature columns."""
    out = df
    if not spec.by:
        out = out.withColumn(GROUP_ALL, F.lit(0))
    return out.select("*", *_feature_exprs(spec))


def group_hash(spec: ForestSpec) -> Column:
    return F.xxhash64(*[F.col(c) for c in spec.group_cols])


def row_hash(spec: ForestSpec) -> Column:
    """The row's own hash of seed, group and key; each tree's draw hashes only that long and the tree id."""
    return F.xxhash64(F.lit(spec.seed), F.lit("sample"), *[F.col(c) for c in [*spec.group_cols, *spec.key]])


def group_sizes(rows: DataFrame, spec: ForestSpec) -> DataFrame:
    """Per group: row count, effective sample size and the candidate threshold."""
    g = spec.group_cols
    psi = float(spec.subsample)
    n = F.col("_sg_n").cast("double")
    psi_eff = F.least(F.lit(psi), n)
    expected = psi_eff + F.lit(_MARGIN_SD) * F.sqrt(psi_eff) + F.lit(_MARGIN_ABS)
    return (
        rows.groupBy(*g)
        .agg(F.count(F.lit(1)).alias("_sg_n"))
        .select(
            *g,
            "_sg_n",
            psi_eff.cast("int").alias("_sg_psi"),
            F.least(F.lit(1.0), expected / n).alias("_sg_tau"),
        )
    )


def _small_groups(sizes: DataFrame, n_groups: int | None = None) -> bool:
    """Whether a per-group table is checked to be small enough to broadcast."""
    n_groups = sizes.count() if n_groups is None else n_groups
    return n_groups <= MAX_BROADCAST_GROUPS


def _candidates(
    rows: DataFrame, sizes: DataFrame, spec: ForestSpec, exhaustive: bool, n_groups: int | None = None
) -> DataFrame:
    """Explode rows into (row, tree) candidates whose draw is below the group threshold.

    ``explode`` and the hash run inside whole-stage code generation, and the filter
    follows in the same stage, so the ``rows x trees`` draws are never stored.
    """
    g = spec.group_cols
    joined = join_groups(
        rows, sizes.select(*g, "_sg_psi", "_sg_tau"), g, "inner", broadcast=_small_groups(sizes, n_groups)
    )
    exploded = joined.select(
        *g, *spec.key, *spec.feature_cols, "_sg_psi", "_sg_tau", row_hash(spec).alias("_sg_rh"),
        F.explode(F.sequence(F.lit(0), F.lit(spec.trees - 1))).alias("tree_id"),
    ).withColumn("u", uniform(F.col("_sg_rh"), F.col("tree_id"))).drop("_sg_rh")
    if not exhaustive:
        exploded = exploded.where(F.col("u") < F.col("_sg_tau"))
    block = (F.col("tree_id") / F.lit(TREES_PER_TASK)).cast("int")
    return exploded.drop("_sg_tau").withColumn("_sg_block", block)


def _growth_partitions(spark: SparkSession, n_groups: int, trees: int) -> int:
    """Partitions for the (group, tree block) shuffle of sampling and growth.

    The rows are few but the per-row work (a sort, then Python tree growth) is
    heavy, so the count is set from the number of tree blocks and the cluster's
    parallelism rather than left to byte-based coalescing.
    """
    blocks = n_groups * -(-trees // TREES_PER_TASK)
    return max(1, min(blocks, 4 * spark.sparkContext.defaultParallelism))


def _top_per_tree(cands: DataFrame, spec: ForestSpec, partitions: int | None = None) -> DataFrame:
    """The psi' candidates with the smallest draws per (group, tree).

    Candidates are hash-partitioned on (group, tree block) once; the window and
    the tree growth that follows both reuse that partitioning.
    """
    g = spec.group_cols
    if partitions is not None:
        cands = cands.repartition(partitions, *[F.col(c) for c in g], F.col("_sg_block"))
    w = Window.partitionBy(*g, "_sg_block", "tree_id").orderBy("u", *spec.key)
    return (
        cands.withColumn("_sg_rank", F.row_number().over(w))
        .where(F.col("_sg_rank") <= F.col("_sg_psi"))
        .drop("_sg_rank")
    )


def draw_samples(
    rows: DataFrame, spec: ForestSpec, sizes: DataFrame | None = None, n_groups: int | None = None
) -> DataFrame:
    """The per-tree samples: one row per (group, tree_id, sampled row).

    ``rows`` must already carry the model columns (see ``with_model_columns``).
    Columns: group columns, key columns, feature columns, ``_sg_psi``, ``tree_id``, ``u``.
    """
    sizes = sizes if sizes is not None else group_sizes(rows, spec)
    n_groups = sizes.count() if n_groups is None else n_groups
    parts = _growth_partitions(rows.sparkSession, n_groups, spec.trees)
    return _top_per_tree(_candidates(rows, sizes, spec, exhaustive=False, n_groups=n_groups), spec, parts)


def _short_groups(samples_or_roots: DataFrame, sizes: DataFrame, spec: ForestSpec, count_col: str) -> DataFrame:
    """Groups where some tree drew fewer than psi' rows (or a tree is missing)."""
    g = spec.group_cols
    per_group = samples_or_roots.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_sg_trees"), F.min(count_col).alias("_sg_least")
    )
    return (
        join_groups(sizes, per_group, g, "left")
        .where(
            F.col("_sg_trees").isNull()
            | (F.col("_sg_trees") < spec.trees)
            | (F.col("_sg_least") < F.col("_sg_psi"))
        )
        .select(*g)
    )


def exact_samples(rows: DataFrame, spec: ForestSpec) -> DataFrame:
    """``draw_samples`` with the exactness check applied: short groups are redrawn."""
    g = spec.group_cols
    sizes = group_sizes(rows, spec).persist(StorageLevel.MEMORY_AND_DISK)
    samples = draw_samples(rows, spec, sizes).persist(StorageLevel.MEMORY_AND_DISK)
    per_tree = samples.groupBy(*g, "tree_id").agg(F.count(F.lit(1)).alias("_sg_k"))
    short = _short_groups(per_tree, sizes, spec, "_sg_k")
    if short.isEmpty():
        return samples
    redrawn = _top_per_tree(
        _candidates(join_groups(rows, short, g, "left_semi"), sizes, spec, exhaustive=True), spec
    )
    return join_groups(samples, short, g, "left_anti").unionByName(redrawn)


# ---------------------------------------------------------------------------- growth


def _node_schema(spec: ForestSpec, group_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, group_types[c]) for c in spec.group_cols] + NODE_FIELDS)


def _grow_fn(spec: ForestSpec, select: bool):
    g = spec.group_cols
    fcols = spec.feature_cols
    seed = spec.seed
    variant = spec.variant
    order_cols = ["tree_id", "u", *spec.key]
    out_cols = g + ["tree_id", "node_id", "depth", "kind", "n_rows", "feature", "split"]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        gh = int(pdf["_sg_gh"].iloc[0])
        if select:
            # Candidates arrive unordered: each tree keeps its psi' smallest draws
            # (ties by key), which is exactly the sample the window would pick.
            psi = int(pdf["_sg_psi"].iloc[0])
            pdf = pdf.sort_values(order_cols, kind="stable").groupby("tree_id", sort=False).head(psi)
        x_all = pdf[fcols].to_numpy(dtype=np.float64)
        tree_ids, tree_of_row, sizes = np.unique(pdf["tree_id"].to_numpy(), return_inverse=True, return_counts=True)
        limits = np.array([K.height_limit(m) for m in sizes])
        slots = 1 << (int(limits.max()) + 1)
        u_feature = np.zeros((tree_ids.size, slots))
        u_split = np.zeros((tree_ids.size, slots))
        for i, (tree_id, limit) in enumerate(zip(tree_ids, limits)):
            uf, us = K.tree_draws(seed, gh, int(tree_id), int(limit))
            u_feature[i, : uf.size] = uf
            u_split[i, : us.size] = us
        arr = K.grow_trees(x_all, tree_of_row, u_feature, u_split, limits, variant)
        arr[:, 0] = tree_ids[arr[:, 0].astype(np.int64)]
        out = pd.DataFrame(
            {
                "tree_id": arr[:, 0].astype(np.int32),
                "node_id": arr[:, 1].astype(np.int64),
                "depth": arr[:, 2].astype(np.int32),
                "kind": pd.Series(arr[:, 3].astype(np.int8)).map(K.KIND_NAMES),
                "n_rows": arr[:, 4].astype(np.int32),
                "feature": pd.array(np.where(arr[:, 5] >= 0, arr[:, 5], np.nan)).astype("Int32"),
                "split": arr[:, 6],
            }
        )
        for c in g:
            out[c] = pdf[c].iloc[0]
        return out[out_cols]

    return grow


def grow_forest(samples: DataFrame, spec: ForestSpec, select: bool = False) -> DataFrame:
    """Grow one tree per (group, tree_id) on the executors, ten trees per Python call.

    With ``select``, ``samples`` are unranked candidates (with ``u`` and
    ``_sg_psi``) and each call keeps every tree's psi' smallest draws itself.
    """
    types = {f.name: f.dataType for f in samples.schema.fields}
    schema = _node_schema(spec, types)
    cols = [*spec.group_cols, "tree_id", *spec.feature_cols, "_sg_block"]
    if select:
        cols += ["u", "_sg_psi", *[k for k in spec.key if k not in cols]]
    return (
        samples.select(*cols, group_hash(spec).alias("_sg_gh"))
        .groupBy(*spec.group_cols, "_sg_block")
        .applyInPandas(_grow_fn(spec, select), schema)
    )


def _grown_from_candidates(cands: DataFrame, spec: ForestSpec, partitions: int) -> DataFrame:
    g = [F.col(c) for c in spec.group_cols]
    return grow_forest(cands.repartition(partitions, *g, F.col("_sg_block")), spec, select=True)


@dataclass
class ForestModel:
    """A fitted forest: the node table (one row per tree node) and its spec.

    ``bounds`` optionally holds, per group, the min and max raw score of the
    training rows (``min_raw``, ``max_raw``), used to normalise new batches.
    """

    spec: ForestSpec
    nodes: DataFrame
    bounds: DataFrame | None = None
    n_groups: int | None = None
    n_rows: int | None = None
    n_nodes: int | None = None
    _flat: dict | None = field(default=None, repr=False)
    _broadcast: object | None = field(default=None, repr=False)

    @property
    def sparkSession(self) -> SparkSession:
        return self.nodes.sparkSession

    def public_nodes(self) -> DataFrame:
        """The node table with the user's group columns (no internal placeholder)."""
        return self.nodes.drop(GROUP_ALL) if not self.spec.by else self.nodes

    def forest_bytes(self) -> int:
        """Exact size of the compact forest arrays of all groups (node count times bytes per node)."""
        if self.n_nodes is None:
            self.n_nodes = self.nodes.count()
        return int(self.n_nodes) * K.NODE_BYTES

    def broadcast_forests(self):
        """One broadcast of the dense arrays, reused by every scoring call (and stream batch).

        Only plain arrays are broadcast: broadcast values are unpickled on
        executors without this package.
        """
        if self._broadcast is None:
            payload = {key: _plain(f) for key, f in self.flat_forests().items()}
            self._broadcast = self.nodes.sparkSession.sparkContext.broadcast(payload)
        return self._broadcast

    def flat_forests(self) -> dict:
        """Dense arrays per group key, collected once (only under the byte budget)."""
        if self._flat is None:
            g = self.spec.group_cols
            pdf = self.nodes.toArrow().to_pandas()
            flat = {}
            for key, part in pdf.groupby(g, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                flat[_norm_key(key)] = _flatten_pdf(part, self.spec.variant)
            self._flat = flat
        return self._flat


def _norm_key(key: tuple) -> tuple:
    return tuple(None if (isinstance(k, float) and math.isnan(k)) or k is pd.NA else k for k in key)


def _plain(f: K.FlatForest) -> tuple:
    return f.left, f.feature, f.split, f.terminal, f.roots, f.max_depth


def _flatten_pdf(part: pd.DataFrame, variant: str) -> K.FlatForest:
    kinds = part["kind"].map(K.KIND_CODES).to_numpy()
    feature = part["feature"].astype("float64").to_numpy()
    return K.flatten(
        part["tree_id"].to_numpy(),
        part["node_id"].to_numpy(),
        part["depth"].to_numpy(),
        kinds,
        part["n_rows"].to_numpy(),
        feature,
        part["split"].astype("float64").to_numpy(),
        variant,
    )


def fit_forest(df: DataFrame, spec: ForestSpec) -> ForestModel:
    """Train one forest per group of ``df`` and return the checkpointed model.

    ``df`` must hold the group, key and feature columns, with no missing feature
    value; rows are used as given (callers deduplicate first where they need to).
    """
    rows = with_model_columns(df, spec).select(*spec.group_cols, *spec.key, *spec.feature_cols)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = group_sizes(rows, spec).persist(StorageLevel.MEMORY_AND_DISK)
    totals = sizes.agg(F.count(F.lit(1)).alias("groups"), F.sum("_sg_n").alias("rows")).first()
    n_groups, n_rows = int(totals["groups"]), int(totals["rows"] or 0)
    parts = _growth_partitions(rows.sparkSession, n_groups, spec.trees)
    cands = _candidates(rows, sizes, spec, exhaustive=False, n_groups=n_groups)
    nodes = reliable(_grown_from_candidates(cands, spec, parts))
    roots = nodes.where(F.col("node_id") == 1)
    short = _short_groups(roots, sizes, spec, "n_rows")
    if not short.isEmpty():
        g = spec.group_cols
        everything = _candidates(join_groups(rows, short, g, "left_semi"), sizes, spec, exhaustive=True,
                                 n_groups=n_groups)
        nodes = reliable(
            join_groups(nodes, short, g, "left_anti").unionByName(_grown_from_candidates(everything, spec, parts))
        )
    rows.unpersist()
    sizes.unpersist()
    return ForestModel(spec, nodes, n_groups=n_groups, n_rows=n_rows)


# --------------------------------------------------------------------------- scoring


def mean_lengths(h: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """Per row of ``h`` (rows x trees), the mean over all trees, or over the first ``t`` for each ``t`` of ``prefixes``."""
    if prefixes:
        return np.cumsum(h, axis=1)[:, np.array(prefixes) - 1] / np.array(prefixes)
    return h.mean(axis=1)[:, None]


def _mean_paths(x: np.ndarray, forest: K.FlatForest, prefixes: tuple[int, ...]) -> np.ndarray:
    """Mean path length of each row over all trees, or over the first ``t`` for each ``t`` of ``prefixes``."""
    out = np.empty((len(x), max(1, len(prefixes))))
    for start in range(0, len(x), WALK_ROWS):
        out[start : start + WALK_ROWS] = mean_lengths(K.path_lengths(x[start : start + WALK_ROWS], forest), prefixes)
    return out


def _score_batch(
    pdf: pd.DataFrame, spec: ForestSpec, flat: dict, per_tree: bool, prefixes: tuple[int, ...] = ()
) -> pd.DataFrame | None:
    g = spec.group_cols
    fcols = spec.feature_cols
    outs = []
    for key, part in pdf.groupby(g, sort=False, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        forest = flat.get(_norm_key(key))
        if forest is None:
            continue
        x = part[fcols].to_numpy(dtype=np.float64)
        base = part.drop(columns=fcols)
        if per_tree:
            h = K.path_lengths(x, forest)
            n, t = h.shape
            base = base.loc[base.index.repeat(t)].reset_index(drop=True)
            base["tree_id"] = np.tile(np.arange(t, dtype=np.int32), n)
            base["h"] = h.ravel()
        else:
            names = [f"mean_path_{t}" for t in prefixes] or ["mean_path"]
            base[names] = _mean_paths(x, forest, prefixes)
        outs.append(base)
    if not outs:
        return None
    return pd.concat(outs, ignore_index=True)


def _score_schema(df: DataFrame, spec: ForestSpec, per_tree: bool, prefixes: tuple[int, ...] = ()) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in set(spec.feature_cols)]
    if per_tree:
        extra = [T.StructField("tree_id", T.IntegerType()), T.StructField("h", T.DoubleType())]
    elif prefixes:
        extra = [T.StructField(f"mean_path_{t}", T.DoubleType()) for t in prefixes]
    else:
        extra = [T.StructField("mean_path", T.DoubleType())]
    return T.StructType(fields + extra)


def _empty_like(schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema.fields})


def _score_broadcast(rows: DataFrame, model: ForestModel, per_tree: bool, prefixes: tuple[int, ...] = ()) -> DataFrame:
    spec = model.spec
    schema = _score_schema(rows, spec, per_tree, prefixes)
    bc = model.broadcast_forests()
    names = schema.names

    def score(batches):
        flat = {key: K.FlatForest(*arrays) for key, arrays in bc.value.items()}
        for pdf in batches:
            out = _score_batch(pdf, spec, flat, per_tree, prefixes)
            if out is not None and len(out):
                yield out[names]

    return rows.mapInPandas(score, schema)


def _packed_forests(model: ForestModel) -> DataFrame:
    """One row per group with the arrays of its forest, so that each is laid out once."""
    g = model.spec.group_cols
    variant = model.spec.variant

    def pack(nodes: pd.DataFrame) -> pd.DataFrame:
        packed = nodes[g].head(1).copy()
        packed["_sg_forest"] = [pickle.dumps(_plain(_flatten_pdf(nodes, variant)))]
        return packed

    schema = T.StructType([model.nodes.schema[c] for c in g] + [T.StructField("_sg_forest", T.BinaryType())])
    return model.nodes.groupBy(*g).applyInPandas(pack, schema)


def _score_cogroup(rows: DataFrame, model: ForestModel, per_tree: bool, prefixes: tuple[int, ...] = ()) -> DataFrame:
    spec = model.spec
    g = spec.group_cols
    schema = _score_schema(rows, spec, per_tree, prefixes)
    names = schema.names
    # With one output row per tree, a slice holds fewer rows, so its result stays as small.
    per_task = float(max(1, spec.rows_per_task // spec.trees) if per_tree else spec.rows_per_task)
    slices = (
        rows.groupBy(*g)
        .agg(F.count(F.lit(1)).alias("_sg_rows"))
        .select(*g, F.greatest(F.lit(1), F.ceil(F.col("_sg_rows") / per_task)).cast("int").alias("_sg_slices"))
    )
    content = F.xxhash64(*[F.col(c) for c in rows.columns if c not in spec.feature_cols])
    salted_rows = join_small(rows, slices, g, "inner").withColumn(
        "_sg_salt", F.pmod(content, F.col("_sg_slices")).cast("int")
    ).drop("_sg_slices")
    salted_forests = join_groups(_packed_forests(model), slices, g, "inner").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_sg_slices") - 1)).alias("_sg_salt")
    ).drop("_sg_slices")

    def score(pdf: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or packed.empty:
            return _empty_like(schema)
        forest = K.FlatForest(*pickle.loads(packed["_sg_forest"].iloc[0]))
        key = tuple(pdf[c].iloc[0] for c in g)
        out = _score_batch(pdf.drop(columns=["_sg_salt"]), spec, {_norm_key(key): forest}, per_tree, prefixes)
        return out[names] if out is not None else _empty_like(schema)

    return (
        salted_rows.groupBy(*g, "_sg_salt")
        .cogroup(salted_forests.groupBy(*g, "_sg_salt"))
        .applyInPandas(score, schema)
    )


def score_paths(
    df: DataFrame,
    model: ForestModel,
    per_tree: bool = False,
    strategy: str = "auto",
    keep_group_placeholder: bool = False,
    prefixes: tuple[int, ...] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Append ``mean_path`` (or ``tree_id`` and ``h`` per tree) to every row of ``df``.

    ``n_rows``, when the caller knows it, lets a small input be spread over all
    cores before the walk.

    With ``prefixes``, append ``mean_path_<t>`` instead: the mean over the first
    ``t`` trees, for each ``t`` (a forest of ``t`` trees is a prefix of this one).

    Rows whose group has no forest are dropped. ``strategy`` is ``broadcast``,
    ``cogroup`` or ``auto`` (broadcast when the forest fits the byte budget).
    """
    spec = model.spec
    rows = with_model_columns(df, spec)
    if n_rows is not None and n_rows * spec.trees <= SPREAD_LIMIT_WALKS:
        # A small input is few bytes but many tree walks per row; byte-based
        # partition coalescing would leave it on one core. Spreading it costs a
        # shuffle of a bounded number of rows.
        rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    if strategy == "auto":
        strategy = "broadcast" if model.forest_bytes() <= spec.broadcast_limit_bytes else "cogroup"
    if strategy == "broadcast":
        out = _score_broadcast(rows, model, per_tree, prefixes)
    elif strategy == "cogroup":
        out = _score_cogroup(rows, model, per_tree, prefixes)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return out.drop(GROUP_ALL) if not (spec.by or keep_group_placeholder) else out


def raw_score(mean_path: Column, variant: str = K.RAW, sample_size: Column | None = None) -> Column:
    """``2^-E[h]`` for the detector, ``2^(-E[h] / c(psi'))`` for the standard forest."""
    if variant == K.STANDARD:
        from spikeguard.functions.columns import euler_leaf_correction

        m = sample_size.cast("double")
        c = F.when(m == 2, F.lit(1.0)).otherwise(euler_leaf_correction(m, K.EULER_GAMMA))
        # A one-row sample has c(1) = 0: its score is undefined and left null.
        return F.pow(F.lit(2.0), F.try_divide(-mean_path, c))
    return F.pow(F.lit(2.0), -mean_path)


def sample_sizes(model: ForestModel) -> DataFrame:
    """Per group, the sample size of its trees (the root's row count)."""
    g = model.spec.group_cols
    return model.nodes.where(F.col("node_id") == 1).groupBy(*g).agg(F.max("n_rows").alias("sample_size"))
