"""Learning from the analysts' verdicts which bars are worth a review.

A logistic regression rates how likely an analyst is to call a bar an anomaly, from how the
bar compares with its symbol's earlier ones. To rate bars fairly, bars are divided into
folds by a hash of their key, and each fold is rated by a model of the other folds' verdicts.
The models are a handful of coefficients, so rating is one expression over the bars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.operators.cleaning import BAR_KEY

# Bars of the symbol's own past that a bar is compared with.
RECENT_BARS = 20
FEATURES = ["open_off_close", "open_off_past", "close_off_past", "day_range", "volume_up"]


def review_features(bars: DataFrame) -> DataFrame:
    """``bars`` with the features of the classifier, from each bar and its symbol's earlier ones.

    Distances are logarithms of ratios without their sign. Where a price is missing, infinite
    or not positive, or a symbol has no earlier bar, the feature is 0, as for an ordinary bar.
    """
    past = Window.partitionBy("symbol").orderBy("ts").rowsBetween(-RECENT_BARS, -1)

    def ratio(a: Column, b: Column) -> Column:
        usable = (a > 0) & (b > 0) & (a < float("inf")) & (b < float("inf"))
        return F.when(usable, F.log(a) - F.log(b))

    def middle(name: str) -> Column:
        values = F.array_sort(F.col(name))
        return F.get(values, F.floor(F.size(values) / 2).cast("int")).cast("double")

    recent = {"_closes": F.collect_list("close").over(past), "_volumes": F.collect_list("volume").over(past)}
    usual = {"_close": middle("_closes"), "_volume": middle("_volumes")}
    values = {
        "open_off_close": F.abs(ratio(F.col("open"), F.col("close"))),
        "open_off_past": F.abs(ratio(F.col("open"), F.col("_close"))),
        "close_off_past": F.abs(ratio(F.col("close"), F.col("_close"))),
        "day_range": F.abs(ratio(F.col("high"), F.col("low"))),
        "volume_up": ratio(F.col("volume").cast("double"), F.col("_volume")),
    }
    features = {name: F.coalesce(value, F.lit(0.0)) for name, value in values.items()}
    return bars.withColumns(recent).withColumns(usual).withColumns(features).drop(*recent, *usual)


def has_both_kinds(reviewed: DataFrame) -> bool:
    """Whether bars were called anomalies as well as normal."""
    return reviewed.where(F.col("analyst_flag").isin(-1, 1)).select("analyst_flag").distinct().count() == 2


def fit_verdicts(featured: DataFrame) -> PipelineModel:
    """A classifier of bars with features and an ``analyst_flag``; its label 1 is an anomaly (-1)."""
    labelled = featured.where(F.col("analyst_flag").isin(-1, 1)).withColumn(
        "label", (F.col("analyst_flag") == -1).cast("double")
    )
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(regParam=0.01, tol=1e-4)]).fit(labelled)


def rate_by_fold(reviewed: DataFrame, folds: int = 5) -> DataFrame:
    """``reviewed`` bars with ``anomaly_probability``, from models that never saw a verdict of the bar's own fold.

    A bar's own verdict thus never counts, nor does whether it has one. The probability is null
    where the other folds don't hold verdicts of both kinds. ``reviewed`` has the features and
    ``analyst_flag`` and is read once for each fold, so it should be stored.
    """
    fold = F.pmod(F.xxhash64(*BAR_KEY), F.lit(folds)).cast("int")
    verdicts = {
        (r["fold"], r["analyst_flag"])
        for r in reviewed.where(F.col("analyst_flag").isin(-1, 1)).select(fold.alias("fold"), "analyst_flag").distinct().collect()
    }
    weights = []
    for left_out in range(folds):
        if {flag for other, flag in verdicts if other != left_out} == {-1, 1}:
            model = fit_verdicts(reviewed.where(fold != left_out)).stages[-1]
            weights.append(F.array(*[F.lit(float(w)) for w in [model.intercept, *model.coefficients]]))
        else:
            weights.append(F.lit(None).cast("array<double>"))
    own = F.get(F.array(*weights), fold)
    margin = sum((F.get(own, F.lit(i + 1)) * F.col(name) for i, name in enumerate(FEATURES)), F.get(own, F.lit(0)))
    return reviewed.withColumn("anomaly_probability", 1 / (1 + F.exp(-margin)))
