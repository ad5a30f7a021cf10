"""Trees over price ranges that every day's trades update: unusual prices without refitting.

Each tree halves a range of relative prices again and again, so a cell of depth ``d`` is one
of ``2^d`` equal parts. The ranges are drawn once from a seed and never change. What a day
adds are the masses: how many trades lie at each price. They are kept per symbol and date
(``symbol, day, price, n``), new trades are simply added, and every cell's mass is the sum
over its prices. So no tree is ever refitted, and a late trade still counts on its own date.

A trade is compared with its symbol's latest earlier date. In each tree it goes down to the
first cell that holds at most a tenth of that date's trades; the density there is the
cell's share of them times the number of such cells. The score is the mean density over
the trees: low where few traded before.

Trades at one price share a score, which is computed once. A hot symbol's trades are summed
up to one row per price before any of its rows meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small, utc_day
from spikeguard.session import reliable

TREES = 25
MAX_DEPTH = 15
CELL_SHARE = 0.1


def price_masses(ticks: DataFrame) -> DataFrame:
    """How many ticks lie at each price, per symbol and UTC date."""
    return ticks.groupBy("symbol", utc_day(F.col("ts")).alias("day"), "price").agg(F.count(F.lit(1)).alias("n"))


def tree_starts(trees: int, seed: int) -> np.ndarray:
    """The draw in [0, 1) that fixes each tree's range."""
    return np.random.default_rng(seed).random(trees)


def densities(x: np.ndarray, reference: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean density of relative prices ``x`` over the trees, given the ``reference`` prices and their counts."""
    total = counts.sum()
    out = np.zeros(len(x))
    deepest = 1 << MAX_DEPTH
    for s in starts:
        w = 2 * max(s, 1 - s)

        def cells(values: np.ndarray) -> np.ndarray:
            # Values outside the range belong to the outermost cells.
            return np.clip(np.floor((values - (s - w)) / (2 * w) * deepest), 0, deepest - 1).astype(np.int64)

        mass = np.bincount(cells(reference), counts, deepest)
        own = cells(x)
        density = deepest * mass[own] / total
        # Going up, a cell only grows: the last one that is small enough is the first on the way down.
        for depth in range(MAX_DEPTH - 1, -1, -1):
            mass, own = mass.reshape(-1, 2).sum(axis=1), own >> 1
            density = np.where(mass[own] <= CELL_SHARE * total, (1 << depth) * mass[own] / total, density)
        out += density
    return out / len(starts)


def score_ticks(ticks: DataFrame, masses: DataFrame, trees: int = TREES, seed: int = 42) -> DataFrame:
    """``tick_id, symbol, ts, price, n_reference, score`` of every tick; null on a symbol's first date.

    ``masses`` may hold several rows for one price, which are added up.
    """
    by_day = ["symbol", "day"]
    summed = reliable(masses.groupBy(*by_day, "price").agg(F.sum("n").alias("n")), "price-masses")
    days = summed.groupBy(*by_day).agg(F.sum("n").alias("n_day"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median"))
    # One row per symbol and date: the window stays small.
    in_order = Window.partitionBy("symbol").orderBy("day")
    days = reliable(
        days.select(
            *by_day, F.lag("day").over(in_order).alias("reference_day"), F.lag("n_day").over(in_order).alias("n_reference"),
            (2 * F.first("median").over(in_order)).alias("unit"),
        ).where(F.col("reference_day").isNotNull()),
        "reference-days",
    )
    asked = join_small(summed.select(*by_day, "price"), days.select(*by_day, "unit"), by_day)
    known = join_small(
        summed.withColumnRenamed("day", "reference_day"), days.select(*by_day, "reference_day", "unit"), ["symbol", "reference_day"]
    )
    # Both sides come from one table; new names keep their columns apart.
    known = known.select(*[F.col(c).alias(c) for c in (*by_day, "price", "n", "unit")])
    starts = tree_starts(trees, seed)

    def score(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if len(new):
            found = densities(
                (new["price"] / new["unit"]).to_numpy(), (old["price"] / old["unit"]).to_numpy(), old["n"].to_numpy(), starts
            )
            return new[["symbol", "day", "price"]].assign(score=found)
        return pd.DataFrame({"symbol": [], "day": [], "price": [], "score": []})

    scored = asked.groupBy(*by_day).cogroup(known.groupBy(*by_day)).applyInPandas(
        score, "symbol string, day int, price double, score double"
    )
    dated = ticks.select("tick_id", "symbol", "ts", "price", utc_day(F.col("ts")).alias("day"))
    matched = join_small(dated, scored, [*by_day, "price"], "left")
    return join_small(matched, days.select(*by_day, "n_reference"), by_day, "left").select(
        "tick_id", "symbol", "ts", "price", "n_reference", "score"
    )
