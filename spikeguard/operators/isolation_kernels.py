"""The per-task kernels of the Isolation Forest: drawing samples, growing trees and walking them.

Everything else (sampling, grouping, normalising, labelling, joining) is Spark.
These functions see at most one tree's sample (``psi`` rows) or one Arrow batch of
rows, and work on NumPy arrays.

Trees are stored in heap order: the root is node 1 and the children of node ``k``
are ``2k`` (values below the split) and ``2k + 1`` (the others).

Two variants are supported:

``raw``
    The detector. A node with no rows is an ``empty`` terminal; one row, or reaching
    the height limit, gives a ``leaf``. Otherwise a feature is drawn uniformly and the
    split is uniform in that feature's [min, max] at the node, even when all values
    are equal (everything then goes right). A leaf of ``m > 1`` rows adds
    ``c(m) = 2 (ln(m - 1) + 0.5772156649) - 2 (m - 1) / m`` to the path.
``standard``
    The textbook forest used as a contamination baseline: a node whose rows are all
    equal is a leaf, the feature is drawn among the features that vary at the node,
    ``c(1) = 0``, ``c(2) = 1`` and Euler's constant is taken to double precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

RAW = "raw"
STANDARD = "standard"
VARIANTS = (RAW, STANDARD)

# Euler's constant as the detector writes it in its leaf correction, and in full.
EULER_GAMMA_DETECTOR = 0.5772156649
EULER_GAMMA = 0.5772156649015329

KIND_SPLIT = 0
KIND_LEAF = 1
KIND_EMPTY = 2
KIND_ABSENT = -1
KIND_NAMES = {KIND_SPLIT: "split", KIND_LEAF: "leaf", KIND_EMPTY: "empty"}
KIND_CODES = {v: k for k, v in KIND_NAMES.items()}


def leaf_correction(m: float, variant: str = RAW) -> float:
    """Expected extra depth below a leaf holding ``m`` training rows."""
    if m <= 1:
        return 0.0
    if variant == STANDARD:
        if m == 2:
            return 1.0
        return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA_DETECTOR) - 2.0 * (m - 1.0) / m


def leaf_corrections(m: np.ndarray, variant: str = RAW) -> np.ndarray:
    """``leaf_correction`` over an array of row counts."""
    m = np.asarray(m, dtype=np.float64)
    gamma = EULER_GAMMA if variant == STANDARD else EULER_GAMMA_DETECTOR
    safe = np.where(m > 1, m, 2.0)
    c = 2.0 * (np.log(safe - 1.0) + gamma) - 2.0 * (safe - 1.0) / safe
    if variant == STANDARD:
        c = np.where(m == 2, 1.0, c)
    return np.where(m > 1, c, 0.0)


def height_limit(sample_size: int) -> int:
    """``ceil(log2(sample_size))`` for a positive sample size, computed exactly."""
    return max(int(sample_size) - 1, 0).bit_length()


def tree_draws(seed: int, group_hash: int, tree_id: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """Uniform draws for the feature and the split value of every heap slot of a tree.

    Seeded from (seed, group, tree) only, so a tree does not depend on which task
    grows it, on row order, or on how many other trees the forest has.
    """
    size = 1 << (height + 1)
    seq = np.random.SeedSequence([int(seed) & 0xFFFFFFFF, int(group_hash) & 0xFFFFFFFFFFFFFFFF, int(tree_id)])
    rng = np.random.default_rng(seq)
    return rng.random(size), rng.random(size)


def sample_draws(row_draw: np.ndarray, tree_id: int) -> np.ndarray:
    """Each row's draw for a tree, as ``xxhash64(row hash, tree id)`` gives it in Spark.

    ``row_draw`` is ``xxhash64(row hash)``. The hash takes in one value after the other, so
    only the step for the tree id is left.
    """
    a, b, c = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    h = row_draw.view(np.uint64) + np.uint64(0x27D4EB2F165667C5 + 4)
    h ^= np.array([tree_id], dtype=np.uint64) * a
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * b + c
    h = (h ^ (h >> np.uint64(33))) * b
    h = (h ^ (h >> np.uint64(29))) * c
    return h ^ (h >> np.uint64(32))


NODE_COLUMNS = ["node_id", "depth", "kind", "n_rows", "feature", "split"]


def grow_tree(
    x: np.ndarray,
    u_feature: np.ndarray,
    u_split: np.ndarray,
    variant: str = RAW,
) -> np.ndarray:
    """Grow one isolation tree over the sample ``x`` (rows x features).

    Returns a float array with one row per node and the columns ``NODE_COLUMNS``
    (``node_id, depth, kind, n_rows, feature, split``); ``feature`` is -1 and
    ``split`` NaN for terminal nodes.
    """
    n = x.shape[0]
    grown = grow_trees(
        x, np.zeros(n, dtype=np.int64), u_feature[None, :], u_split[None, :], np.array([height_limit(n)]), variant
    )
    return grown[:, 1:]


def grow_trees(
    x: np.ndarray,
    tree_of_row: np.ndarray,
    u_feature: np.ndarray,
    u_split: np.ndarray,
    limits: np.ndarray,
    variant: str = RAW,
) -> np.ndarray:
    """Grow several isolation trees at once; row ``i`` of ``x`` belongs to tree ``tree_of_row[i]``.

    ``u_feature`` and ``u_split`` hold each tree's draws by heap slot (trees x
    slots) and ``limits`` each tree's height limit. Returns one row per node:
    ``tree, node_id, depth, kind, n_rows, feature, split``.

    All trees advance one level per step: the rows still in play are sorted by
    (tree, node), each node's size, range and split come from segment reductions
    over that order, and every row moves to child ``2k`` or ``2k + 1``. The
    arithmetic is that of node-by-node recursion; only the loops are vectorised.
    """
    n, d = x.shape
    slots = u_feature.shape[1]
    standard = variant == STANDARD
    parts: list[np.ndarray] = []
    rows = np.arange(n)
    key = tree_of_row.astype(np.int64) * slots + 1
    depth = 0
    while rows.size:
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
        start = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
        counts = np.diff(np.append(start, key.size))
        ukey = key[start]
        tree, nid = ukey // slots, ukey % slots
        which = np.repeat(np.arange(ukey.size), counts)
        terminal = (counts == 1) | (depth >= limits[tree])
        sub = x[rows]
        if standard:
            lo_all = np.minimum.reduceat(sub, start, axis=0)
            hi_all = np.maximum.reduceat(sub, start, axis=0)
            varying = hi_all > lo_all
            n_varying = varying.sum(axis=1)
            terminal |= n_varying == 0
            pick = np.minimum(
                (u_feature[tree, nid] * np.maximum(n_varying, 1)).astype(np.int64), np.maximum(n_varying - 1, 0)
            )
            feature = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1)
        else:
            feature = np.minimum((u_feature[tree, nid] * d).astype(np.int64), d - 1)
        value = sub[np.arange(rows.size), feature[which]]
        lo = np.minimum.reduceat(value, start)
        hi = np.maximum.reduceat(value, start)
        split = lo + (hi - lo) * u_split[tree, nid]
        right = value >= split[which]
        n_right = np.add.reduceat(right.astype(np.int64), start)
        inner = ~terminal
        no_left = inner & (n_right == counts)
        no_right = inner & (n_right == 0)
        level_tree = np.concatenate((tree[terminal], tree[inner], tree[no_left], tree[no_right]))
        level_node = np.concatenate((nid[terminal], nid[inner], 2 * nid[no_left], 2 * nid[no_right] + 1))
        n_leaf, n_inner, n_empty = int(terminal.sum()), int(inner.sum()), int(no_left.sum() + no_right.sum())
        level = np.empty((level_node.size, 7), dtype=np.float64)
        level[:, 0] = level_tree
        level[:, 1] = level_node
        level[:, 2] = np.repeat([depth, depth, depth + 1], [n_leaf, n_inner, n_empty])
        level[:, 3] = np.repeat([KIND_LEAF, KIND_SPLIT, KIND_EMPTY], [n_leaf, n_inner, n_empty])
        level[:, 4] = np.concatenate((counts[terminal], counts[inner], np.zeros(n_empty)))
        level[:, 5] = np.concatenate((np.full(n_leaf, -1.0), feature[inner], np.full(n_empty, -1.0)))
        level[:, 6] = np.concatenate((np.full(n_leaf, np.nan), split[inner], np.full(n_empty, np.nan)))
        parts.append(level)
        keep = inner[which]
        key = (key + nid[which] + right)[keep]
        rows = rows[keep]
        depth += 1
    if not parts:
        return np.array([[0, 1, 0, KIND_EMPTY, 0, -1, np.nan]], dtype=np.float64)
    return np.vstack(parts)


def grow_ordered(
    x: np.ndarray, picked: np.ndarray, u_split: np.ndarray, limit: int, variant: str = RAW
) -> np.ndarray:
    """``grow_trees`` for a single feature whose values ``x`` are finite and sorted.

    ``picked`` holds each tree's sample as ascending positions in ``x`` (trees x rows). The
    rows of a node then lie side by side, so a split is one search instead of one comparison
    per row.
    """
    trees, size = picked.shape
    values = x[picked]
    # How many rows of the tree's sample lie before each position of x.
    before = np.zeros((trees, x.size + 1), dtype=np.int32)
    before[np.arange(trees)[:, None], picked + 1] = 1
    np.cumsum(before, axis=1, out=before)
    tree, node = np.arange(trees), np.ones(trees, dtype=np.int64)
    first, end = np.zeros(trees, dtype=np.int64), np.full(trees, size)
    parts: list[np.ndarray] = []

    def add(which: np.ndarray, level: int, kind: int, split: np.ndarray | float = np.nan) -> None:
        part = np.empty((int(which.sum()), 7))
        part[:, 0], part[:, 1], part[:, 2], part[:, 3] = tree[which], node[which], level, kind
        part[:, 4], part[:, 5], part[:, 6] = (end - first)[which], 0 if kind == KIND_SPLIT else -1, split
        parts.append(part)

    depth = 0
    while tree.size:
        low, high = values[tree, first], values[tree, end - 1]
        inner = (end - first > 1) & (depth < limit)
        if variant == STANDARD:
            inner &= high > low
        split = (low + (high - low) * u_split[tree, node])[inner]
        add(~inner, depth, KIND_LEAF)
        add(inner, depth, KIND_SPLIT, split)
        tree, node, first, end = tree[inner], node[inner], first[inner], end[inner]
        middle = before[tree, np.searchsorted(x, split)]
        tree, node = np.concatenate((tree, tree)), np.concatenate((2 * node, 2 * node + 1))
        first, end = np.concatenate((first, middle)), np.concatenate((middle, end))
        filled = end > first
        depth += 1
        add(~filled, depth, KIND_EMPTY)
        tree, node, first, end = tree[filled], node[filled], first[filled], end[filled]
    return np.vstack(parts)


@dataclass
class FlatForest:
    """A forest as compact node arrays, trees one after another.

    Within a tree, nodes are ordered by heap id, so the two children of a split
    (``2k`` and ``2k + 1``) sit side by side: ``left`` gives the position of a
    split's first child, and a terminal node points to itself. ``split`` is NaN
    for terminal nodes, ``terminal`` holds the path length of a row that stops
    there (its depth, plus the leaf correction for a leaf of more than one row),
    and ``roots`` the position of each tree's root.
    """

    left: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    terminal: np.ndarray
    roots: np.ndarray
    max_depth: int

    @property
    def trees(self) -> int:
        return self.roots.size

    @property
    def nbytes(self) -> int:
        return sum(a.nbytes for a in (self.left, self.feature, self.split, self.terminal, self.roots))


# Bytes per node of a FlatForest (left, feature, split, terminal).
NODE_BYTES = 28


def flatten(
    tree_id: np.ndarray,
    node_id: np.ndarray,
    depth: np.ndarray,
    kind: np.ndarray,
    n_rows: np.ndarray,
    feature: np.ndarray,
    split: np.ndarray,
    variant: str = RAW,
) -> FlatForest:
    """Lay the node rows of one forest (tree ids 0..T-1) out as a ``FlatForest``."""
    tree_id = np.asarray(tree_id, dtype=np.int64)
    node_id = np.asarray(node_id, dtype=np.int64)
    key = tree_id * (1 << 40) + node_id
    order = np.argsort(key, kind="stable")
    key, tree_id, node_id = key[order], tree_id[order], node_id[order]
    depth = np.asarray(depth, dtype=np.int64)[order]
    kind = np.asarray(kind, dtype=np.int8)[order]
    n_rows = np.asarray(n_rows, dtype=np.int64)[order]
    feat = np.asarray(feature, dtype=np.float64)[order]
    split = np.asarray(split, dtype=np.float64)[order]
    inner = kind == KIND_SPLIT
    own = np.arange(key.size, dtype=np.int64)
    child = np.searchsorted(key, tree_id * (1 << 40) + 2 * node_id)
    left = np.where(inner, child, own)
    trees = int(tree_id.max()) + 1
    roots = np.searchsorted(key, np.arange(trees, dtype=np.int64) * (1 << 40) + 1)
    terminal = depth + np.where(kind == KIND_LEAF, leaf_corrections(n_rows, variant), 0.0)
    return FlatForest(
        left=left,
        feature=np.where(inner, np.nan_to_num(feat, nan=0.0), 0).astype(np.int32),
        split=np.where(inner, split, np.nan),
        terminal=terminal,
        roots=roots,
        max_depth=int(depth.max()),
    )


def path_lengths(x: np.ndarray, forest: FlatForest) -> np.ndarray:
    """Path length of each row of ``x`` in each tree, shape (rows, trees).

    Walks all trees at once, one level per step. A row goes right when its value
    of the node's feature is not smaller than the split; at a terminal node the
    split is NaN, the comparison is false (even for infinite values) and the
    node points to itself, so the row stays put. With a single feature the value
    column is broadcast instead of gathered.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros((0, forest.trees))
    index = np.int32 if forest.left.size < 2**31 - 1 else np.int64
    left = forest.left.astype(index)
    split = forest.split
    flat = np.repeat(forest.roots.astype(index)[None, :], n, axis=0)
    if x.shape[1] == 1:
        column = np.ascontiguousarray(x[:, 0])[:, None]
        feature = None
    else:
        feature = forest.feature
        rows = np.arange(n)[:, None]
    for _ in range(forest.max_depth):
        value = column if feature is None else x[rows, feature[flat]]
        flat = left[flat] + (value >= split[flat])
    return forest.terminal[flat]


@dataclass
class PathSteps:
    """A forest on a single feature, as one step function per tree.

    Read from left to right, a tree's terminal nodes and splits alternate, and its splits
    never fall. So a row stops at the terminal node that follows all splits up to its value.
    ``terminal`` holds the path lengths and ``split`` the splits in that order, trees one
    after another; ``last`` marks each tree's last terminal node.
    """

    terminal: np.ndarray
    split: np.ndarray
    last: np.ndarray


def path_steps(nodes: np.ndarray, variant: str = RAW) -> PathSteps:
    """The step functions of trees that ``grow_ordered`` returned."""
    tree, node, depth, kind, n_rows, _, split = nodes.T
    width = np.exp2(depth)
    order = np.argsort(tree + (node - width + 0.5) / width)
    tree, depth, kind, n_rows, split = tree[order], depth[order], kind[order], n_rows[order], split[order]
    stop = kind != KIND_SPLIT
    terminal = depth + np.where(kind == KIND_LEAF, leaf_corrections(n_rows, variant), 0.0)
    return PathSteps(terminal[stop], split[~stop], np.append(tree[1:] != tree[:-1], True)[stop])


def stepped_lengths(x: np.ndarray, steps: PathSteps) -> np.ndarray:
    """``path_lengths`` of the values ``x``, found by one search per split instead of one walk per row."""
    n, trees = x.size, int(steps.last.sum())
    order = np.argsort(x)
    # How many rows lie before the end of each step, counted on from tree to tree.
    ends = np.full(steps.terminal.size, n)
    ends[~steps.last] = np.searchsorted(x[order], steps.split)
    ends += n * (np.cumsum(steps.last) - steps.last)
    lengths = np.empty((n, trees))
    lengths[order] = np.repeat(steps.terminal, np.diff(ends, prepend=0)).reshape(trees, n).T
    return lengths
