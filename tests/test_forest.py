"""Isolation Forest: golden cases worked out by hand, a brute-force recursive tree,
the sampling law, prefix forests, both scoring strategies and the ML stage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.ml.detector import IsolationForestDetector, IsolationForestDetectorModel
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import ForestModel, ForestSpec, exact_samples, fit_forest, score_paths, with_model_columns
from spikeguard.operators.scoring import normalize_and_label, score_rows

# Leaf corrections of the detector, c(n) = 2 (ln(n - 1) + 0.5772156649) - 2 (n - 1) / n.
GOLDEN_C = {2: 0.1544313298, 3: 1.2073923576, 4: 1.8516559071, 256: 10.2447709201, 512: 11.6310767602,
            1024: 13.0173739867}


@pytest.mark.parametrize("n,expected", sorted(GOLDEN_C.items()))
def test_leaf_correction(n, expected):
    assert K.leaf_correction(n) == pytest.approx(expected, abs=1e-9)
    assert K.leaf_corrections(np.array([n]))[0] == pytest.approx(expected, abs=1e-9)


def test_standard_leaf_correction():
    assert K.leaf_correction(1, K.STANDARD) == 0.0
    assert K.leaf_correction(2, K.STANDARD) == 1.0
    assert K.leaf_correction(256, K.STANDARD) == pytest.approx(2 * (math.log(255) + np.euler_gamma) - 2 * 255 / 256)


def two_tree_nodes():
    """Sample [1, 2, 3, 10]: tree 0 splits at 6.0 then 1.5; tree 1 at 2.5, then 1.5 and 7.0."""
    # (tree_id, node_id, depth, kind, n_rows, feature, split)
    return [
        (0, 1, 0, "split", 4, 0, 6.0), (0, 2, 1, "split", 3, 0, 1.5), (0, 3, 1, "leaf", 1, None, None),
        (0, 4, 2, "leaf", 1, None, None), (0, 5, 2, "leaf", 2, None, None),
        (1, 1, 0, "split", 4, 0, 2.5), (1, 2, 1, "split", 2, 0, 1.5), (1, 3, 1, "split", 2, 0, 7.0),
        (1, 4, 2, "leaf", 1, None, None), (1, 5, 2, "leaf", 1, None, None),
        (1, 6, 2, "leaf", 1, None, None), (1, 7, 2, "leaf", 1, None, None),
    ]


def test_two_tree_golden_kernel():
    rows = two_tree_nodes()
    cols = list(zip(*rows))
    kinds = np.array([K.KIND_CODES[k] for k in cols[3]])
    feat = np.array([np.nan if f is None else f for f in cols[5]], dtype=float)
    split = np.array([np.nan if s is None else s for s in cols[6]], dtype=float)
    forest = K.flatten(cols[0], cols[1], cols[2], kinds, cols[4], feat, split)
    h = K.path_lengths(np.array([[1.0], [2.0], [3.0], [10.0], [6.0]]), forest)
    assert h.mean(axis=1)[:4] == pytest.approx([2.0, 2.077216, 2.077216, 1.5], abs=1e-6)
    # A value equal to a split goes right.
    assert h[4, 0] == 1.0


def _two_tree_model(spark):
    schema = T.StructType(
        [T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.LongType()),
         T.StructField("depth", T.IntegerType()), T.StructField("kind", T.StringType()),
         T.StructField("n_rows", T.IntegerType()), T.StructField("feature", T.IntegerType()),
         T.StructField("split", T.DoubleType())]
    )
    nodes = spark.createDataFrame(two_tree_nodes(), schema).withColumn("_sg_all", F.lit(0))
    return ForestModel(ForestSpec(features=("x",), trees=2, subsample=4), nodes, n_groups=1)


@pytest.mark.parametrize("strategy", ["broadcast", "cogroup"])
def test_two_tree_golden_spark(spark, strategy):
    model = _two_tree_model(spark)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([1, 2, 3, 10])], "id long, x double")
    scored = score_rows(df, model, strategy)
    out = {r["x"]: r for r in normalize_and_label(scored, [], "batch").collect()}
    assert out[1.0]["raw_score"] == pytest.approx(0.25, abs=1e-6)
    assert out[2.0]["raw_score"] == pytest.approx(0.236971, abs=1e-6)
    assert out[10.0]["raw_score"] == pytest.approx(0.353553, abs=1e-6)
    assert out[1.0]["norm_score"] == pytest.approx(0.111755, abs=1e-6)
    assert [out[x]["anomaly_label"] for x in (1.0, 2.0, 3.0, 10.0)] == [1, 1, 1, -1]
    none = {r["x"]: r["anomaly_label"] for r in normalize_and_label(scored, [], "none").collect()}
    assert set(none.values()) == {1}
    # Normalising within a batch of [1, 2] flags 1 as the anomaly of that batch.
    pair = score_rows(df.where(F.col("x") <= 2), model, strategy)
    labels = {r["x"]: r["anomaly_label"] for r in normalize_and_label(pair, [], "batch").collect()}
    assert labels == {1.0: -1, 2.0: 1}


def test_constant_sample_keeps_splitting():
    x = np.full((4, 1), 5.0)
    ua, uv = K.tree_draws(42, 0, 0, K.height_limit(4))
    nodes = K.grow_tree(x, ua, uv)
    forest = K.flatten(np.zeros(len(nodes), int), *nodes.T)
    h = K.path_lengths(np.array([[5.0], [6.0], [4.0]]), forest)[:, 0]
    assert h == pytest.approx([3.8516559071, 3.8516559071, 1.0], abs=1e-9)


def test_single_row_is_a_leaf():
    nodes = K.grow_tree(np.array([[3.0]]), *K.tree_draws(1, 2, 3, 0))
    assert nodes.shape == (1, 6)
    assert list(nodes[0, :5]) == [1, 0, K.KIND_LEAF, 1, -1] and math.isnan(nodes[0, 5])


def recursive_tree(x, ua, uv, node_id, depth, limit, out, variant):
    """Brute force: the textbook recursive construction, using the same draws."""
    m = len(x)
    if m == 0:
        out[node_id] = ("empty", depth, 0, None, None)
        return
    if m == 1 or depth >= limit:
        out[node_id] = ("leaf", depth, m, None, None)
        return
    d = x.shape[1]
    if variant == K.STANDARD:
        varying = [j for j in range(d) if x[:, j].max() > x[:, j].min()]
        if not varying:
            out[node_id] = ("leaf", depth, m, None, None)
            return
        a = varying[min(int(ua[node_id] * len(varying)), len(varying) - 1)]
    else:
        a = min(int(ua[node_id] * d), d - 1)
    lo, hi = x[:, a].min(), x[:, a].max()
    s = lo + (hi - lo) * uv[node_id]
    out[node_id] = ("split", depth, m, a, s)
    recursive_tree(x[x[:, a] < s], ua, uv, 2 * node_id, depth + 1, limit, out, variant)
    recursive_tree(x[x[:, a] >= s], ua, uv, 2 * node_id + 1, depth + 1, limit, out, variant)


def recursive_path(x, tree, node_id=1, variant=K.RAW):
    kind, depth, m, a, s = tree[node_id]
    if kind == "split":
        return recursive_path(x, tree, 2 * node_id + (x[a] >= s), variant)
    return depth + (K.leaf_correction(m, variant) if kind == "leaf" else 0.0)


@pytest.mark.parametrize("variant", [K.RAW, K.STANDARD])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grower_and_walker_match_brute_force(variant, seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(300, 3)) * 3, 1)  # rounded so that ties and equal values occur
    x[:20] = 1.0
    ua, uv = K.tree_draws(seed, 7, 0, K.height_limit(len(x)))
    nodes = K.grow_tree(x, ua, uv, variant)
    expected = {}
    recursive_tree(x, ua, uv, 1, 0, K.height_limit(len(x)), expected, variant)
    got = {int(n[0]): (K.KIND_NAMES[int(n[2])], int(n[1]), int(n[3]), None if n[4] < 0 else int(n[4]),
                       None if math.isnan(n[5]) else n[5])
           for n in nodes}
    assert got == expected
    forest = K.flatten(np.zeros(len(nodes), int), *nodes.T, variant=variant)
    probes = np.vstack([x[:50], rng.normal(size=(50, 3)) * 5])
    walked = K.path_lengths(probes, forest)[:, 0]
    brute = [recursive_path(p, expected, variant=variant) for p in probes]
    assert walked == pytest.approx(brute, abs=1e-12)


def _grouped_rows(spark):
    rows = []
    for g, n in (("AAA", 3000), ("BBB", 40), ("CCC", 1)):
        rng = np.random.default_rng(len(g) + n)
        for i in range(n):
            rows.append((g, i, float(rng.normal(100, 5))))
    rows.append(("DDD", 0, 1.0))
    rows.append(("DDD", 1, 1.0))  # two equal values
    return spark.createDataFrame(rows, "g string, k long, x double")


def test_samples_are_exact_and_uniform(spark):
    df = _grouped_rows(spark)
    spec = ForestSpec(features=("x",), by=("g",), key=("k",), trees=60, subsample=64, seed=5)
    samples = exact_samples(with_model_columns(df, spec), spec).select("g", "tree_id", "k").toPandas()
    sizes = {"AAA": 3000, "BBB": 40, "CCC": 1, "DDD": 2}
    per_tree = samples.groupby(["g", "tree_id"]).k.agg(["count", "nunique"])
    for (g, _), row in per_tree.iterrows():
        want = min(64, sizes[g])
        assert row["count"] == want and row["nunique"] == want
    assert samples.groupby("g").tree_id.nunique().to_dict() == {g: 60 for g in sizes}
    # Inclusion counts of AAA rows stay within 5 binomial standard deviations of T psi / n.
    n, psi, t = 3000, 64, 60
    p = psi / n
    counts = samples[samples.g == "AAA"].k.value_counts().reindex(range(n), fill_value=0)
    sd = math.sqrt(t * p * (1 - p))
    assert counts.max() <= t * p + 5 * sd + 1
    # The draw does not depend on partitioning.
    again = exact_samples(with_model_columns(df.repartition(7, "k"), spec), spec).select("g", "tree_id", "k").toPandas()
    key = ["g", "tree_id", "k"]
    assert again.sort_values(key).reset_index(drop=True).equals(samples.sort_values(key).reset_index(drop=True))


def test_smaller_forest_is_a_prefix(spark):
    df = _grouped_rows(spark)
    big = ForestSpec(features=("x",), by=("g",), key=("k",), trees=12, subsample=32, seed=9)
    small = ForestSpec(features=("x",), by=("g",), key=("k",), trees=5, subsample=32, seed=9)
    cols = ["g", "tree_id", "node_id", "kind", "n_rows", "split"]
    a = fit_forest(df, big).nodes.where(F.col("tree_id") < 5).select(*cols).toPandas()
    b = fit_forest(df, small).nodes.select(*cols).toPandas()
    a = a.sort_values(cols[:3]).reset_index(drop=True)
    b = b.sort_values(cols[:3]).reset_index(drop=True)
    assert a.equals(b)


def test_node_laws(spark):
    df = _grouped_rows(spark)
    spec = ForestSpec(features=("x",), by=("g",), key=("k",), trees=8, subsample=50, seed=3)
    nodes = fit_forest(df, spec).nodes.toPandas()
    sizes = {"AAA": 50, "BBB": 40, "CCC": 1, "DDD": 2}
    for (g, t), tree in nodes.groupby(["g", "tree_id"]):
        leaves = tree[tree.kind == "leaf"]
        assert leaves.n_rows.sum() == sizes[g]
        assert tree.depth.max() <= K.height_limit(sizes[g])
        by_id = tree.set_index("node_id")
        for nid, node in by_id[by_id.kind == "split"].iterrows():
            assert by_id.loc[2 * nid, "n_rows"] + by_id.loc[2 * nid + 1, "n_rows"] == node.n_rows


def test_broadcast_and_salted_cogroup_agree(spark):
    df = _grouped_rows(spark)
    spec = ForestSpec(features=("x",), by=("g",), key=("k",), trees=10, subsample=64, seed=4, rows_per_task=300)
    model = fit_forest(df, spec)
    a = score_paths(df, model, strategy="broadcast").orderBy("g", "k").toPandas()
    b = score_paths(df, model, strategy="cogroup").orderBy("g", "k").toPandas()
    assert len(a) == df.count()
    assert np.allclose(a.mean_path, b.mean_path)
    prefix = score_paths(df, model, prefixes=(5, 10)).orderBy("g", "k").toPandas()
    assert np.allclose(prefix.mean_path_10, a.mean_path)


def test_null_group_is_its_own_forest(spark):
    rows = [(None if i % 2 else "a", i, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k long, x double")
    spec = ForestSpec(features=("x",), by=("g",), key=("k",), trees=5, subsample=16, seed=1)
    model = fit_forest(df, spec)
    scored = score_rows(df, model)
    assert scored.count() == 200
    assert scored.where(F.col("g").isNull()).count() == 100


def test_detector_in_pipeline_saves_and_loads(spark, tmp_path):
    from pyspark.ml import Pipeline

    df = _grouped_rows(spark).withColumnRenamed("g", "symbol").withColumnRenamed("k", "ts").withColumnRenamed("x", "open")
    detector = IsolationForestDetector(numTrees=10, subsampleSize=32)
    model = Pipeline(stages=[detector]).fit(df).stages[0]
    first = model.transform(df).orderBy("symbol", "ts").toPandas()
    path = str(tmp_path / "detector")
    model.write().overwrite().save(path)
    loaded = IsolationForestDetectorModel.load(path)
    again = loaded.transform(df).orderBy("symbol", "ts").toPandas()
    assert np.allclose(first.raw_score, again.raw_score)
    assert (first.anomaly_label == again.anomaly_label).all()
    assert loaded.getOrDefault(loaded.numTrees) == 10
    copied = loaded.copy({loaded.normalization: "train"})
    trained = copied.transform(df).toPandas()
    assert trained.norm_score.between(0, 1).all()
    with pytest.raises(Exception):
        IsolationForestDetectorModel.load(str(tmp_path / "missing"))


def test_forest_is_grown_on_the_published_samples(spark):
    df = _grouped_rows(spark)
    spec = ForestSpec(features=("x",), by=("g",), key=("k",), trees=7, subsample=64, seed=8)
    from spikeguard.operators.forest import grow_forest

    cols = ["g", "tree_id", "node_id", "kind", "n_rows", "split"]
    fitted = fit_forest(df, spec).nodes.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    samples = exact_samples(with_model_columns(df, spec), spec)
    regrown = grow_forest(samples, spec).select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    assert fitted.equals(regrown)
