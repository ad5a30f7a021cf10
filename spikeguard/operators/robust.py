"""Distances from normal rows, with an estimate of normal that outliers can't shift.

The minimum covariance determinant: of all halves of a group's rows, the one that lies
closest together gives the mean and the covariance that distances are measured with. It is
searched from many small random samples. Each is improved by taking the rows nearest to
its own estimate, over and over, which never makes the half more spread out.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

STARTS = 500
FINALISTS = 20

# A core lies in a plane where a column, without what the others explain, has less than this share of its length left.
FLAT = 1e-11
# Above this share, distances may come from the columns' products, which keep half as many digits.
CLEAR = 1e-3


def _triangle(x: np.ndarray, core: np.ndarray) -> tuple[float, np.ndarray, np.ndarray | None]:
    """The determinant of the covariance of the ``core`` rows, their mean, and the triangle that measures distances.

    Without volume the determinant is 0 and there is no triangle.
    """
    rows = x[core]
    mean = rows.mean(axis=0)
    spread = rows - mean
    products = spread.T @ spread
    lengths = np.sqrt(products.diagonal())
    if (lengths > 0).all():
        # Where the columns are clearly independent, their products lose nothing that matters.
        try:
            relative = np.linalg.cholesky(products / np.outer(lengths, lengths))
        except np.linalg.LinAlgError:
            relative = None
        if relative is not None and relative.diagonal().min() > CLEAR:
            triangle = (relative * lengths[:, None]).T
            return float(np.prod(triangle.diagonal() ** 2 / len(core))), mean, triangle
    # The triangle of the rows keeps very different spreads apart, where the covariance would round them off.
    triangle = np.linalg.qr(spread, mode="r")
    left = np.abs(triangle.diagonal())
    if (left <= FLAT * np.linalg.norm(spread, axis=0)).any():
        return 0.0, mean, None
    return float(np.prod(left**2 / len(core))), mean, triangle


def _squares(x: np.ndarray, size: int, mean: np.ndarray, triangle: np.ndarray | None) -> np.ndarray:
    """Every row's squared distance from a core of ``size`` rows."""
    if triangle is None:
        return np.zeros(len(x))
    standard = np.linalg.inv(triangle).T @ (x - mean).T
    return size * np.einsum("ij,ij->j", standard, standard)


def tightest_half(x: np.ndarray, seed: int = 0, starts: int = STARTS) -> tuple[np.ndarray, np.ndarray] | None:
    """Which rows form the core, and all rows' distances from it; None where the core has no volume."""
    n, width = x.shape
    size = (n + width + 1) // 2
    scale = x.std(axis=0)
    if n <= width or (scale == 0).any():
        return None
    x = (x - np.median(x, axis=0)) / scale
    rng = np.random.default_rng(seed)

    def nearest(taken: int, mean: np.ndarray, triangle: np.ndarray | None) -> np.ndarray:
        return np.argpartition(_squares(x, taken, mean, triangle), size - 1)[:size]

    tried = []
    for _ in range(starts):
        order, taken = rng.permutation(n), width + 1
        while (found := _triangle(x, order[:taken]))[0] == 0.0:
            # Rows in one plane give no distances: take more of them.
            if taken >= n:
                return None
            taken *= 2
        for _ in range(2):
            core = nearest(taken, *found[1:])
            taken, found = size, _triangle(x, core)
        tried.append((found[0], len(tried), core))
    best = None
    for determinant, _, core in sorted(tried)[:FINALISTS]:
        while determinant > 0:
            core = nearest(size, *_triangle(x, core)[1:])
            smaller = _triangle(x, core)[0]
            if smaller >= determinant * (1 - 1e-12):
                break
            determinant = smaller
        if best is None or determinant < best[0]:
            best = determinant, core
    determinant, core = best
    if determinant == 0.0:
        return None
    inside = np.zeros(n, dtype=bool)
    inside[core] = True
    return inside, np.sqrt(_squares(x, size, *_triangle(x, core)[1:]))


def robust_distances(rows: DataFrame, features: list[str], by: str, percentile: float = 99.0) -> DataFrame:
    """Append ``in_core``, ``distance`` and ``anomaly_label`` to rows without missing features.

    Distances are divided by the group's median. The label is -1 above the group's
    ``percentile``. All three are null where a group has too few rows, or half of them lie in
    a plane. A group is worked on in one task, so it must have a bounded size, such as one
    row per day.
    """

    def measure(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(list(part.columns), ignore_index=True)
        x = part[features].to_numpy(dtype=np.float64)
        found = tightest_half(x, zlib.crc32(str(part[by].iloc[0]).encode()))
        if found is None:
            return part.assign(in_core=None, distance=None, anomaly_label=None)
        inside, distance = found
        distance = distance / np.median(distance)
        flagged = np.where(distance > np.percentile(distance, percentile), -1, 1)
        return part.assign(in_core=inside, distance=distance, anomaly_label=flagged)

    added = [T.StructField("in_core", T.BooleanType()), T.StructField("distance", T.DoubleType()), T.StructField("anomaly_label", T.IntegerType())]
    return rows.groupBy(by).applyInPandas(measure, T.StructType([*rows.schema.fields, *added]))
