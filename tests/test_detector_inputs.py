"""The detector stage with missing features and with vector input, in a pipeline."""

from __future__ import annotations

import random
import tempfile

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from spikeguard.ml import IsolationForestDetector

SCHEMA = "symbol string, ts int, open double, close double"


def _rows(n: int = 300) -> list[tuple]:
    rng = random.Random(3)
    return [("A", i, rng.gauss(100, 5) + (60 if i == 7 else 0), rng.gauss(100, 5)) for i in range(n)]


def _scores(df) -> dict[int, tuple]:
    return {r["ts"]: (r["raw_score"], r["anomaly_label"]) for r in df.collect()}


def test_missing_features_leave_other_scores_unchanged(spark):
    detector = IsolationForestDetector(numTrees=20, subsampleSize=64)
    clean = spark.createDataFrame(_rows(), SCHEMA)
    holed = spark.createDataFrame(_rows() + [("A", 900, float("nan"), 1.0), ("A", 901, None, 1.0), ("A", 902, float("-inf"), 1.0)], SCHEMA)
    want, got = _scores(detector.fit(clean).transform(clean)), _scores(detector.fit(holed).transform(holed))
    assert got.pop(900) == got.pop(901) == got.pop(902) == (None, None)
    assert got == want


def test_rows_of_unknown_groups_stay_without_scores(spark):
    bars = spark.createDataFrame(_rows(), SCHEMA)
    others = spark.createDataFrame([("B", 1, 5.0, 5.0), (None, 2, 5.0, 5.0), ("A", 3_000, 100.0, 1.0)], SCHEMA)
    for mode in ("batch", "train", "none"):
        model = IsolationForestDetector(numTrees=20, subsampleSize=64, normalization=mode).fit(bars)
        got = _scores(model.transform(others))
        assert got[1] == got[2] == (None, None) and None not in got[3_000]


def test_pipeline_over_assembled_vectors(spark):
    bars = spark.createDataFrame(_rows(), SCHEMA)
    stages = [
        VectorAssembler(inputCols=["open", "close"], outputCol="features"),
        IsolationForestDetector(featuresCols=["features"], numTrees=20, subsampleSize=64),
    ]
    model = Pipeline(stages=stages).fit(bars)
    scored = model.transform(bars)
    assert scored.columns[:5] == [*bars.columns, "features"]
    plain = IsolationForestDetector(featuresCols=["open", "close"], numTrees=20, subsampleSize=64)
    assert _scores(scored) == _scores(plain.fit(bars).transform(bars))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    assert _scores(PipelineModel.load(path).transform(bars)) == _scores(scored)
