"""Patterns in a symbol's price series: unusual stretches and stable levels.

A symbol has at most one bar a day, so its whole series is a few thousand numbers and fits
a task. Finding unusual stretches compares every stretch with every other one, which grows
with the square of the length: the stretches are cut into blocks, and each block is
compared with the whole series in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.session import reliable

# Distances and costs this close, relative to their size, count as equal.
TIE = 1e-9

# Stretches that one task compares with the whole series, and those compared at once.
STRETCHES_PER_TASK = 2_000
ROWS_AT_ONCE = 64


def finite_series(bars: DataFrame) -> DataFrame:
    """``symbol, ts, open`` of the bars with a finite open."""
    return bars.select("symbol", "ts", "open").where(~F.isnan("open") & (F.abs("open") < float("inf")))


def standardised_stretches(values: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` values with mean 0 and standard deviation 1, or all 0 where they are equal."""
    runs = np.lib.stride_tricks.sliding_window_view(values, length)
    mean, low, high = runs.mean(axis=1, keepdims=True), runs.min(axis=1), runs.max(axis=1)
    deviation = runs.std(axis=1)
    flat = low == high
    return np.where(flat[:, None], 0.0, (runs - mean) / np.where(flat, 1.0, deviation)[:, None])


def nearest_stretches(z: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """For the stretches from ``first`` up to ``last``, the start of the nearest one that shares no bar, and its distance.

    -1 where there is none. A matrix product finds the candidates, whose distances are then
    taken from the differences, since the product cannot tell very small distances apart.
    """
    length, norms = z.shape[1], (z**2).sum(axis=1)
    match, distance = np.full(last - first, -1), np.full(last - first, np.nan)
    starts = np.arange(len(z))
    for begin in range(first, last, ROWS_AT_ONCE):
        own = np.arange(begin, min(begin + ROWS_AT_ONCE, last))
        squares = norms[own, None] + norms[None, :] - 2 * z[own] @ z.T
        squares[np.abs(own[:, None] - starts[None, :]) < length] = np.inf
        best = squares.min(axis=1)
        row, other = np.nonzero((squares <= best[:, None] * (1 + 4 * TIE) + 1e-10) & np.isfinite(squares))
        if not row.size:
            continue
        exact = np.sqrt(((z[own[row]] - z[other]) ** 2).sum(axis=1))
        nearest = np.full(own.size, np.inf)
        np.minimum.at(nearest, row, exact)
        tied = exact <= nearest[row] * (1 + TIE)
        place = np.full(own.size, len(z))
        np.minimum.at(place, row[tied], other[tied])
        found = place < len(z)
        match[own[found] - first], distance[own[found] - first] = place[found], nearest[found]
    return match, distance


def pick_discords(distance: np.ndarray, start: np.ndarray, length: int, k: int) -> list[int]:
    """Places of up to ``k`` greatest distances whose stretches share no bar; ties go to the earliest."""
    open_, chosen = np.ones(len(distance), dtype=bool), []
    while len(chosen) < k and open_.any():
        greatest = distance[open_].max()
        at = int(np.flatnonzero(open_ & (distance >= greatest * (1 - TIE)))[0])
        chosen.append(at)
        open_ &= np.abs(start - start[at]) >= length
    return chosen


def discords(series: DataFrame, length: int = 20, k: int = 3) -> DataFrame:
    """Per symbol, the ``k`` stretches of ``length`` bars whose shape is least like any other of the symbol."""
    of_symbol = Window.partitionBy("symbol")
    placed = series.withColumn("place", F.row_number().over(of_symbol.orderBy("ts")) - 1)
    n_stretches = F.count(F.lit(1)).over(of_symbol) - F.lit(length - 1)
    blocks = F.ceil(n_stretches / F.lit(STRETCHES_PER_TASK)).cast("int")
    # Every block gets the whole series: a few thousand numbers, as often as it has blocks.
    copies = placed.withColumn("blocks", blocks).where("blocks > 0").select(
        "symbol", "ts", "open", "place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        ts = part["ts"].to_numpy()
        z = standardised_stretches(part["open"].to_numpy(dtype=np.float64), length)
        first = int(part["block"].iloc[0]) * STRETCHES_PER_TASK
        last = min(first + STRETCHES_PER_TASK, len(z))
        match, distance = nearest_stretches(z, first, last)
        found = np.flatnonzero(match >= 0)
        start = first + found
        return pd.DataFrame({
            "symbol": part["symbol"].iloc[0], "place": start, "start_ts": ts[start], "end_ts": ts[start + length - 1],
            "match_start_ts": ts[match[found]], "distance": distance[found],
        })

    fields = "start_ts timestamp, end_ts timestamp, match_start_ts timestamp, distance double"
    profile = copies.groupBy("symbol", "block").applyInPandas(compare, f"symbol string, place long, {fields}")

    def pick(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place", ignore_index=True)
        out = part.iloc[pick_discords(part["distance"].to_numpy(), part["place"].to_numpy(), length, k)].copy()
        out["rank"] = np.arange(1, len(out) + 1)
        return out[["symbol", "rank", "start_ts", "end_ts", "match_start_ts", "distance"]]

    return reliable(profile, "stretches").groupBy("symbol").applyInPandas(pick, f"symbol string, rank int, {fields}")


def divide(values: np.ndarray, penalty: float | None = None) -> list[int]:
    """The ends of the consecutive parts that ``values`` are best divided into.

    A division costs the squared distances of the standardised values from the means of
    their parts, and ``penalty`` (by default twice the log of their number) for each part.
    Equal costs go to fewer parts, then to the earliest cuts. The best division up to each
    value follows from those before it; a last cut that has become worse than the best
    division can't become the best one again and is left out from then on.
    """
    n = len(values)
    deviation = values.std()
    z = (values - values.mean()) / deviation if values.min() < values.max() and deviation > 0 else np.zeros(n)
    penalty = 2 * math.log(n) if penalty is None else penalty
    sums, squares = np.concatenate(([0.0], np.cumsum(z))), np.concatenate(([0.0], np.cumsum(z**2)))
    cost, parts, before = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)

    def cuts(end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(int(end))
            end = before[end]
        return out[::-1]

    last_cuts = np.array([0])
    for end in range(1, n + 1):
        inside = squares[end] - squares[last_cuts] - (sums[end] - sums[last_cuts]) ** 2 / (end - last_cuts)
        kept = cost[last_cuts] + np.maximum(inside, 0.0)
        best = kept.min()
        slack = TIE * (best + penalty)
        tied = last_cuts[kept <= best + slack]
        if len(tied) > 1:
            tied = tied[parts[tied] == parts[tied].min()]
        choice = int(tied[0]) if len(tied) == 1 else min(map(int, tied), key=cuts)
        cost[end], parts[end], before[end] = best + penalty, parts[choice] + 1, choice
        last_cuts = np.append(last_cuts[kept <= cost[end] + slack], end)
    return cuts(n)


def regimes(series: DataFrame, penalty: float | None = None) -> DataFrame:
    """Per symbol, the periods with a stable price level, with the change from one mean to the next in percent."""

    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ts", ignore_index=True)
        values, ts = part["open"].to_numpy(dtype=np.float64), part["ts"].to_numpy()
        ends = np.array(divide(values, penalty))
        starts = np.concatenate(([0], ends[:-1]))
        means = np.add.reduceat(values, starts) / (ends - starts)
        return pd.DataFrame({
            "symbol": part["symbol"].iloc[0], "regime": np.arange(1, len(ends) + 1), "start_ts": ts[starts],
            "end_ts": ts[ends - 1], "n_bars": ends - starts, "mean_open": means,
        })

    found = series.groupBy("symbol").applyInPandas(
        split, "symbol string, regime int, start_ts timestamp, end_ts timestamp, n_bars long, mean_open double"
    )
    earlier = F.lag("mean_open").over(Window.partitionBy("symbol").orderBy("regime"))
    return found.withColumn("change_pct", 100 * (F.try_divide(F.col("mean_open"), earlier) - 1))
