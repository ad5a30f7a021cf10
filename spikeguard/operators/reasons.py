"""Why a forest isolates a row: the bits of information that each feature contributes.

A split that sends ``m`` of a node's ``n`` training rows to the row's side tells
``log2(n / max(m, 1))`` bits about it, credited to the split's feature. Over a whole path
the bits add up to ``log2(k / max(m, 1))``, with ``k`` the tree's training rows and ``m``
those left where the row ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import WALK_ROWS, ForestModel

BITS = "bits"


def feature_bits(x: np.ndarray, forest: K.FlatForest, n_rows: np.ndarray) -> np.ndarray:
    """Mean bits per feature of each row of ``x`` over all trees; ``n_rows`` are the training rows of the nodes."""
    size = np.log2(np.maximum(n_rows, 1))
    at = np.repeat(forest.roots[None, :], len(x), axis=0)
    rows = np.arange(len(x))[:, None]
    bits = np.zeros(x.shape)
    for _ in range(forest.max_depth):
        feature = forest.feature[at]
        below = forest.left[at] + (x[rows, feature] >= forest.split[at])
        gained = size[at] - size[below]
        for i in range(x.shape[1]):
            bits[:, i] += np.where(feature == i, gained, 0.0).sum(axis=1)
        at = below
    return bits / forest.trees


def explain_rows(df: DataFrame, model: ForestModel) -> DataFrame:
    """Append ``bits``, an array with one number per feature, to rows without missing features.

    Takes a forest without groups. It is broadcast: its size is bounded by its number of
    trees and their sample size, whatever the number of rows.
    """
    if model.spec.by:
        raise ValueError("explaining rows takes one forest for all rows")
    nodes = model.nodes.toPandas().sort_values(["tree_id", "node_id"], ignore_index=True)
    columns = [nodes[c].to_numpy() for c in ("tree_id", "node_id", "depth")]
    values = [nodes[c].astype("float64").to_numpy() for c in ("feature", "split")]
    flat = K.flatten(*columns, nodes["kind"].map(K.KIND_CODES).to_numpy(), nodes["n_rows"].to_numpy(), *values, model.spec.variant)
    shared = df.sparkSession.sparkContext.broadcast((vars(flat), nodes["n_rows"].to_numpy()))
    features = list(model.spec.features)

    def explain(batches):
        arrays, n_rows = shared.value
        forest = K.FlatForest(**arrays)
        for batch in batches:
            x = batch[features].to_numpy(dtype=np.float64)
            parts = [feature_bits(x[i : i + WALK_ROWS], forest, n_rows) for i in range(0, len(x), WALK_ROWS)]
            yield batch.assign(**{BITS: pd.Series([row for part in parts for row in part], index=batch.index, dtype=object)})

    return df.mapInPandas(explain, T.StructType([*df.schema.fields, T.StructField(BITS, T.ArrayType(T.DoubleType()))]))
