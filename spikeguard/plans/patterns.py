"""Jobs that look for patterns over time and between symbols, where single bars may look normal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeguard.operators.cleaning import BAR_KEY
from spikeguard.operators.joint import joint_flags
from spikeguard.operators.robust import robust_distances
from spikeguard.operators.series import discords, finite_series, regimes
from spikeguard.plans.backtests import MOVE_FEATURES, daily_moves
from spikeguard.plans.detection import clean_daily, flagship_scores
from spikeguard.sources.tables import BAR_PRICE_COLUMNS


def price_discords(spark: SparkSession, data_dir: str, length: int = 20, k: int = 3) -> DataFrame:
    """The stretches of each symbol's opens whose shape is least like any other stretch of the symbol."""
    return discords(finite_series(clean_daily(spark, data_dir)), length, k)


def price_regimes(spark: SparkSession, data_dir: str, penalty: float | None = None) -> DataFrame:
    """Each symbol's history divided into periods with a stable price level."""
    return regimes(finite_series(clean_daily(spark, data_dir)), penalty)


def robust_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each bar's relative moves lie from the symbol's normal ones."""
    moves = daily_moves(clean_daily(spark, data_dir).select(*BAR_KEY, *BAR_PRICE_COLUMNS))
    return robust_distances(moves.dropna(subset=MOVE_FEATURES), MOVE_FEATURES, "symbol")


def joint_anomalies(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Pairs of symbols that the daily detector often flags on the same days."""
    _, scored = flagship_scores(spark, data_dir)
    return joint_flags(scored.select(*BAR_KEY, F.col("anomaly_label")), min_days)
