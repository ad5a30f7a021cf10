"""Pairs of symbols that are often flagged at the same time.

A symbol becomes one row with the times of its bars and of its flags. Symbols are dealt
into blocks, and each two blocks meet in one task, which counts the common times of all
their pairs with matrix products. So no row is made for two symbols flagged on one day:
only pairs that are frequent enough leave a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable

SYMBOLS_PER_BLOCK = 200


def _times_by_symbol(rows: list[np.ndarray], times: np.ndarray) -> np.ndarray:
    """One row per symbol, one column per time: 1 where the symbol has it."""
    out = np.zeros((len(rows), len(times)), dtype=np.float64)
    for i, own in enumerate(rows):
        out[i, np.searchsorted(times, own)] = 1
    return out


def joint_flags(labelled: DataFrame, min_days: int = 2, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """Pairs of symbols that share at least ``min_days`` flagged times, and how far that exceeds chance.

    ``labelled`` has one row per ``symbol`` and ``ts``, with -1 in ``anomaly_label`` where it is flagged.
    """
    us, flagged = F.unix_micros("ts"), F.col("anomaly_label") == -1
    symbols = labelled.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.collect_list(us).alias("bars"), F.collect_list(F.when(flagged, us)).alias("flags")
    )
    # A symbol with too few flags can be in no pair.
    symbols = reliable(symbols.where(F.size("flags") >= min_days), "symbol-times")
    blocks = max(1, -(-symbols.count() // symbols_per_block))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    met = symbols.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("symbol", "bars", "flags", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("symbol", ignore_index=True)
        names = part["symbol"].to_numpy()
        times = np.unique(np.concatenate(part["bars"].to_list()))
        bars, flags = (_times_by_symbol(part[c].to_list(), times) for c in ("bars", "flags"))
        both = flags @ flags.T
        # Pairs within a block are counted where it meets itself.
        across = part["own"].to_numpy()[:, None] != part["own"].to_numpy()[None, :]
        wanted = across | (part["a"].iloc[0] == part["b"].iloc[0])
        i, j = np.nonzero(np.triu((both >= min_days) & wanted, 1))
        common, shared = bars @ bars.T, flags @ bars.T
        return pd.DataFrame({
            "symbol_a": names[i], "symbol_b": names[j], "n_days": common[i, j], "n_a": shared[i, j],
            "n_b": shared[j, i], "n_both": both[i, j],
        }).astype({c: "int64" for c in ("n_days", "n_a", "n_b", "n_both")})

    counted = met.groupBy("a", "b").applyInPandas(
        count, "symbol_a string, symbol_b string, n_days long, n_a long, n_b long, n_both long"
    )
    return counted.withColumn("lift", F.col("n_both") * F.col("n_days") / (F.col("n_a") * F.col("n_b")))
