"""Approximate nearest neighbours through a tree of k-means clusters.

The tree is fitted on a bounded sample of the vectors (``sample_size``); then every
vector is filed under a leaf. A query walks the tree best bin first: a priority queue
holds the open branches by the inner product that their vectors may reach. How many
leaves a query visits is calibrated: some queries are first compared with every vector,
and the number of leaves widens until the wanted share of their true neighbours is found.

Vectors and queries travel in packed blocks. A leaf with very many vectors is cut into
blocks of bounded size, and every pair of a query block and a vector block is one matrix
product. Only pairs that can still be among the nearest leave the task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.session import reliable

BLOCK_ROWS = 1_000
QUERY_ROWS = 256
# Inner products of one matrix product may differ from the exact ones by this much, relative to the lengths.
ROUNDING = 1e-10


@dataclass
class Tree:
    """Nodes in arrays; node 0 is the root. ``leaf`` is a leaf's number, -1 for other nodes."""

    centre: np.ndarray
    spread: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root on, the child with the nearest centre."""
        at = np.zeros(len(vectors), dtype=np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if self.children[node]:
                rows = np.flatnonzero(at == node)
                kids = np.array(self.children[node])
                c = self.centre[kids]
                at[rows] = kids[np.argmin((c * c).sum(axis=1) - 2.0 * vectors[rows] @ c.T, axis=1)]
                waiting.extend(self.children[node])
        return self.leaf[at]

    def best_first(self, query: np.ndarray, n_leaves: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``n_leaves`` leaves that a query visits, and more until they hold ``rows`` rows by their ``sizes``."""
        reach = self.centre @ query + 3.0 * np.linalg.norm(query) * self.spread / np.sqrt(len(query))
        queue, found, held = [(-reach[0], 0)], [], 0
        while queue and (len(found) < n_leaves or held < rows):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                held += 0 if sizes is None else sizes[self.leaf[node]]
            for child in self.children[node]:
                heapq.heappush(queue, (-reach[child], child))
        return found


def fit_tree(sample: np.ndarray, n_leaves: int, branches: int = 8, rounds: int = 12, seed: int = 3) -> Tree:
    """Split the largest leaf into up to ``branches`` clusters until there are ``n_leaves``."""
    rng = np.random.default_rng(seed)
    centre, spread, children = [], [], []

    def add(points: np.ndarray) -> int:
        middle = points.mean(axis=0)
        centre.append(middle)
        spread.append(float(np.sqrt(((points - middle) ** 2).sum(axis=1).mean())))
        children.append([])
        return len(centre) - 1

    sizes = [(-len(sample), add(sample), sample)]
    leaves = 1
    while sizes and leaves < n_leaves:
        _, node, points = heapq.heappop(sizes)
        k = min(branches, n_leaves - leaves + 1, len(points))
        if k < 2 or spread[node] == 0.0:
            continue
        c = points[rng.choice(len(points), k, replace=False)]
        for _ in range(rounds):
            own = np.argmin((c * c).sum(axis=1) - 2.0 * points @ c.T, axis=1)
            c = np.array([points[own == j].mean(axis=0) if (own == j).any() else c[j] for j in range(k)])
        own = np.argmin((c * c).sum(axis=1) - 2.0 * points @ c.T, axis=1)
        parts = [points[own == j] for j in range(k) if (own == j).any()]
        if len(parts) < 2:
            continue
        for part in parts:
            children[node].append(add(part))
            heapq.heappush(sizes, (-len(part), children[node][-1], part))
        leaves += len(parts) - 1
    leaf = np.full(len(centre), -1)
    ends = [i for i, kids in enumerate(children) if not kids]
    leaf[ends] = np.arange(len(ends))
    return Tree(np.array(centre), np.array(spread), children, leaf)


def usable(vector: Column, length: int | Column) -> Column:
    """True for vectors of that length whose components are all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(packed: bytes, length: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.float64).reshape(-1, length)


def best_pairs(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Up to ``k`` nearest of ``vectors`` for each query that reach its ``least`` product, ties to the smaller id."""
    found = []
    for start in range(0, len(queries), QUERY_ROWS):
        own_ids, own = query_ids[start : start + QUERY_ROWS], queries[start : start + QUERY_ROWS]
        product = own @ vectors.T
        product[own_ids[:, None] == ids[None, :]] = -np.inf
        floor = least[start : start + QUERY_ROWS]
        if len(ids) > k:
            floor = np.maximum(floor, np.partition(product, len(ids) - k, axis=1)[:, len(ids) - k])
        slack = ROUNDING * (1.0 + np.linalg.norm(own, axis=1) * np.linalg.norm(vectors, axis=1).max())
        q, v = np.nonzero((product >= (floor - slack)[:, None]) & (product > -np.inf))
        # One row at a time, so that equal vectors get equal scores.
        exact = (own[q] * vectors[v]).sum(axis=1)
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < k
        found.append(pd.DataFrame({"query_id": own_ids[q[top]], "vec_id": ids[v[top]], "score": exact[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _lowest(rows: DataFrame, order: Column, share: float) -> DataFrame:
    """The rows whose hash ``order`` lies in the lowest ``share`` of all hashes."""
    return rows if share >= 1 else rows.where(order < F.lit(int(share * 2**64) - 2**63))


def _share(size: int, n_rows: int) -> float:
    """A share of ``n_rows`` rows that holds at least ``size`` of them, by a margin of ten standard deviations."""
    return (size + 10.0 * size**0.5 + 50.0) / max(1, n_rows)


def _drawn(rows: DataFrame, order: Column, size: int, n_rows: int) -> pd.DataFrame:
    """The ``size`` of ``n_rows`` rows with the smallest hashes ``order``.

    A cut-off comes before the sort, so that the partitions together send the driver
    little more than the sample, however many they are. Many repeated ids can leave too
    few rows below it; then it is raised.
    """
    share = _share(size, n_rows)
    while True:
        drawn = _lowest(rows, order, share).orderBy(order, "vec_id").limit(size).toPandas()
        if len(drawn) == size or share >= 1:
            return drawn
        share *= 4


RESULT = "query_id long, vec_id long, score double"


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.97,
    sample_size: int = 10_000,
    sample_bytes: int = 32 << 20,
    calibration_queries: int = 200,
    rows_per_leaf: int = 1_000,
    max_leaves: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query.

    Queries are the rows for which ``is_query`` (over ``id_col``) holds; a row is never
    its own neighbour. Vectors that are null, zero, or hold a null or non-finite component
    take no part, nor do rows without an id and vectors of another length than most. Ties
    go to the smaller id; rows that repeat an id count as one. The sample that the tree is fitted
    on holds up to ``sample_size`` vectors, fewer where they are so long that they exceed ``sample_bytes``. Fewer rows than ``k`` give what there is; none give an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    n_usable = F.count_if(usable(F.col("vector"), F.size("vector"))).alias("usable")
    by_length = rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("count"), n_usable)
    lengths = by_length.where("n > 0").orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = lengths["n"]
    rows = rows.where(usable(F.col("vector"), length))
    sample_size = max(1, min(sample_size, sample_bytes // (8 * length)))
    drawn = _drawn(rows.select("vec_id", "vector"), F.xxhash64("vec_id"), sample_size, lengths["usable"])
    drawn = drawn.drop_duplicates("vec_id")
    if drawn.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample_ids, sample = drawn["vec_id"].to_numpy(), np.stack(drawn["vector"].to_numpy())
    wanted_leaves = min(max_leaves, len(sample), -(-lengths["count"] // rows_per_leaf))
    tree = fit_tree(sample, wanted_leaves)
    sample_leaf = tree.file(sample)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                data = np.stack(batch["vector"].to_numpy())
                yield pd.DataFrame(
                    {"vec_id": batch["vec_id"], "is_query": batch["is_query"], "leaf": tree.file(data), "packed": [v.tobytes() for v in data]}
                )

    filed = reliable(rows.mapInPandas(file, "vec_id long, is_query boolean, leaf int, packed binary"), "filed-vectors")
    visits = _calibrate(filed, tree, length, k, recall, calibration_queries)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
        block = block.sort_values("vec_id")
        block = block[block.groupby("packed").cumcount() <= k]
        ids = block["vec_id"].to_numpy().tobytes()
        return pd.DataFrame({"leaf": [block["leaf"].iloc[0]], "ids": [ids], "vectors": [b"".join(block["packed"])]})

    sizes = np.zeros(tree.n_leaves, dtype=np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():  # at most max_leaves rows
        sizes[leaf] = count
    cut = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias("n_blocks"))
    blocks = (
        filed.join(F.broadcast(cut), "leaf")  # one short row for each of at most max_leaves leaves
        .groupBy("leaf", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")).alias("block"))
        .applyInPandas(pack, "leaf int, ids binary, vectors binary")
    )

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                ids, data = part["vec_id"].to_numpy(), _matrix(b"".join(part["packed"]), length)
                visited = np.zeros((len(data), tree.n_leaves), dtype=bool)
                for seen, query in zip(visited, data):
                    seen[tree.best_first(query, visits, sizes, k + 1)] = True
                least = _least_products(ids, data, sample_ids, sample, visited[:, sample_leaf], k)
                for leaf in np.flatnonzero(visited.any(axis=0)):
                    mine = visited[:, leaf]
                    yield pd.DataFrame(
                        {"leaf": [leaf], "query_ids": [ids[mine].tobytes()], "queries": [data[mine].tobytes()], "least": [least[mine].tobytes()]}
                    )

    queries = filed.where("is_query").select("vec_id", "packed").mapInPandas(
        route, "leaf int, query_ids binary, queries binary, least binary"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                yield best_pairs(
                    np.frombuffer(pair.query_ids, np.int64), _matrix(pair.queries, length), np.frombuffer(pair.least),
                    np.frombuffer(pair.ids, np.int64), _matrix(pair.vectors, length), k,
                )

    pairs = queries.join(blocks, "leaf").select("query_ids", "queries", "least", "ids", "vectors")
    once = pairs.mapInPandas(compare, RESULT).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _top(once, k).select("query_id", "rank", "vec_id", "score")


def _top(pairs: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(nearest_first).cast("int")).where(F.col("rank") <= k)


def _least_products(
    ids: np.ndarray, data: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, visited: np.ndarray, k: int
) -> np.ndarray:
    """A product that each query's k nearest reach: its k-th largest among the sampled vectors of the leaves it visits.

    Those vectors are compared again in their leaves, so at least ``k`` always reach it.
    """
    if len(sample) <= k:
        return np.full(len(data), -np.inf)
    product = np.where(visited, data @ sample.T, -np.inf)
    product[ids[:, None] == sample_ids[None, :]] = -np.inf
    return np.partition(product, len(sample) - k, axis=1)[:, len(sample) - k]


def _calibrate(filed: DataFrame, tree: Tree, length: int, k: int, recall: float, n_queries: int) -> int:
    """How many leaves to visit, from the true neighbours of some queries."""
    queries = filed.where("is_query").select("vec_id", "packed")
    asked = _drawn(queries, F.xxhash64("vec_id", F.lit(1)), n_queries, queries.count())
    if asked.empty or tree.n_leaves == 1:
        return tree.n_leaves
    ids, data = asked["vec_id"].to_numpy(), _matrix(b"".join(asked["packed"]), length)

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                own, vectors = part["vec_id"].to_numpy(), _matrix(b"".join(part["packed"]), length)
                pairs = best_pairs(ids, data, np.full(len(ids), -np.inf), own, vectors, k)
                leaf = pd.Series(part["leaf"].to_numpy(), index=own)
                yield pairs.assign(leaf=leaf[~leaf.index.duplicated()].reindex(pairs["vec_id"]).to_numpy())

    true = _top(filed.mapInPandas(compare_all, RESULT + ", leaf int"), k).toPandas()
    place = {int(q): {leaf: i for i, leaf in enumerate(tree.best_first(v, tree.n_leaves))} for q, v in zip(ids, data)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.n_leaves
