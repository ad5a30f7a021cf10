"""k-means on whole numbers, each vector's centroid found by the threshold algorithm.

Components are scaled and rounded down to whole numbers, so distances and means are exact
and a run gives the same clusters whatever the partitioning.

Every dimension keeps the centroids sorted by their value in it. From a vector's own value
the lists are walked outward, all dimensions together. A centroid met in any of them gets
its exact distance. One not met yet lies at least as far away as the walk has come in every
dimension, so once the sum of those squared frontier distances exceeds the best exact
distance, no other centroid can be nearer or equally near, and the walk ends.

Vectors of another length, null vectors and those with null or non-finite components take
no part. Equal distances go to the centroid with the smaller number. A table with fewer
vectors than clusters gets one cluster for each vector; an empty one gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable

# Vectors that walk the lists together: bounds the working arrays.
WALK_ROWS = 4_096

# Whole numbers below this size keep the squared distance of up to 64 components within 64 bits.
LARGEST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, the number of its nearest centroid and the squared distance to it (whole numbers)."""
    n, width = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(width)
    # Places 0 and k + 1 stand for the ends of a list: nothing is left to walk there.
    right = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], axis=1) + 1
    left = right - 1
    far = np.iinfo(np.int64).max
    best, owner = np.full(n, far), np.zeros(n, dtype=np.int64)
    met = np.zeros((n, k), dtype=bool)
    rows = np.arange(n)
    while rows.size:
        x, lo, hi = vectors[rows], left[rows], right[rows]
        below = np.where(lo > 0, x - values[np.maximum(lo - 1, 0), dims], far)
        above = np.where(hi <= k, values[np.minimum(hi - 1, k - 1), dims] - x, far)
        down = below <= above
        place = np.where(down, lo, hi) - 1
        frontier = (np.where(down, below, above) ** 2).sum(axis=1)
        left[rows], right[rows] = lo - down, hi + ~down

        fresh = np.zeros((rows.size, k), dtype=bool)
        fresh[np.arange(rows.size)[:, None], order[place, dims]] = True
        fresh &= ~met[rows]
        met[rows] |= fresh
        distance = np.full((rows.size, k), far)
        which, centroid = np.nonzero(fresh)
        distance[which, centroid] = ((x[which] - centroids[centroid]) ** 2).sum(axis=1)
        number = distance.argmin(axis=1)
        found = distance[np.arange(rows.size), number]
        better = (found < best[rows]) | ((found == best[rows]) & (number < owner[rows]))
        best[rows] = np.where(better, found, best[rows])
        owner[rows] = np.where(better, number, owner[rows])
        rows = rows[(frontier <= best[rows]) & ~met[rows].all(axis=1)]
    return owner, best


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("components"), centroids.shape[1])
    parts = [nearest_centroids(vectors[i : i + WALK_ROWS], centroids) for i in range(0, len(vectors), WALK_ROWS)]
    return vectors, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """``id, components``: the usable vectors, each component times ``scale`` and rounded down."""
    values = F.col(vector_col).cast("array<double>")
    usable = (F.size(values) == width) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(values, lambda x: F.floor(x * F.lit(float(scale))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("components"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in the order of their hashes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chosen = whole.orderBy(digest, "components").select("components").limit(clusters).collect()
    return np.array([r["components"] for r in chosen], dtype=np.int64)


def moved_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays.

    A task adds up its own vectors, so one row per task, cluster and dimension is exchanged.
    """
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, width), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, owner, _ = _assigned(batch, centroids)
                counts += np.bincount(owner, minlength=k)
                np.add.at(sums, owner, vectors)
        columns = [np.repeat(np.arange(k), width), np.tile(np.arange(width), k), np.repeat(counts, width), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dim", "n", "total"])

    partial = whole.select("components").mapInArrow(add_up, "cluster long, dim long, n long, total long")
    means = partial.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    moved = centroids.copy()
    for row in means.collect():
        moved[row["cluster"], row["dim"]] = row["total"] // row["n"]
    return moved


def cluster(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` moves of the centroids.

    Returns ``id_col, cluster, distance`` (squared, in scaled whole numbers), the distances
    added up over the cluster and over all vectors (``cluster_inertia``, ``inertia``), and
    ``centroid_sha256``, the digest of the cluster's centroid. Components of 2^27 or more
    after scaling fail the job, because exact distances between them don't fit 64 bits.
    """
    spark = vectors.sparkSession
    whole = reliable(whole_vectors(vectors, id_col, vector_col, width, scale), "whole-vectors")
    id_type = whole.schema["id"].dataType.simpleString()
    largest = whole.agg(F.max(F.greatest(F.array_max("components"), -(F.array_min("components") + 1)))).first()[0]
    if largest is not None and largest >= LARGEST:
        raise ValueError(f"vector components reach {largest} after scaling; distances are exact below {LARGEST}")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, width), dtype=np.int64)
    for _ in range(rounds if largest is not None else 0):
        centroids = moved_centroids(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, owner, distance = _assigned(batch, centroids)
                columns = [batch.column("id"), pa.array(owner.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    assigned = reliable(whole.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    digests = [
        (i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())
    ]
    # One row per cluster.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia")).first()["inertia"]
    of_cluster = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"), "centroid_sha256",
    )
