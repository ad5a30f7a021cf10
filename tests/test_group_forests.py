"""Forests that are fitted and used in one task, against the stored ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spikeguard.ml.detector import IsolationForestDetector
from spikeguard.operators import forest, group_forests, scoring
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.evaluate import contamination_baseline, sweep_agreement
from spikeguard.operators.forest import ForestSpec, fit_forest, score_paths
from spikeguard.operators.group_forests import fit_and_score
from spikeguard.plans import backtests


@pytest.fixture(scope="module")
def bars(spark):
    """Three groups, one with repeated values, one with an infinite value, one of a single row."""
    rng = np.random.default_rng(3)
    rows = [("a", i, float(v), float(rng.normal())) for i, v in enumerate(rng.integers(0, 40, 300))]
    rows += [("b", i, float(v), float(rng.normal())) for i, v in enumerate(rng.normal(size=150))]
    rows += [("b", 150, float("inf"), 0.0), (None, 0, 1.0, 1.0)]
    return spark.createDataFrame(rows, "symbol string, ts long, open double, close double").cache()


def _rows(df):
    return df.toPandas().sort_values(["symbol", "ts"], ignore_index=True)


@pytest.fixture
def no_stored_forests(monkeypatch):
    def stored(*_args, **_kwargs):
        raise AssertionError("the nodes of the forests were stored")

    monkeypatch.setattr(forest, "_grown_from_candidates", stored)


@pytest.mark.parametrize("features", [("open",), ("open", "close")])
@pytest.mark.parametrize("variant", K.VARIANTS)
def test_paths_equal_those_of_stored_forests(bars, features, variant):
    spec = ForestSpec(features=features, by=("symbol",), key=("ts",), trees=12, subsample=64, variant=variant)
    stored = score_paths(bars, fit_forest(bars, spec), prefixes=(5, 12))
    pd.testing.assert_frame_equal(_rows(fit_and_score(bars, spec, (5, 12))), _rows(stored), check_exact=True)


def test_large_groups_give_the_same_rows(bars, monkeypatch):
    spec = ForestSpec(features=("open",), by=("symbol",), key=("ts",), trees=8, subsample=32)
    marked = bars.withColumn("early", F.col("ts") < 100)
    expected = _rows(fit_and_score(bars, spec)), _rows(fit_and_score(marked, spec, training="early"))
    assert (expected[1]["n_train"] == 100).all() and len(expected[1]) == 251
    monkeypatch.setattr(group_forests, "GROUP_ROWS", 200)
    pd.testing.assert_frame_equal(_rows(fit_and_score(bars, spec)), expected[0], check_exact=True)
    split = _rows(fit_and_score(marked, spec, training="early"))
    pd.testing.assert_frame_equal(split[expected[1].columns], expected[1], check_exact=True)


def test_backtest_stores_no_forest(spark, bars, no_stored_forests, monkeypatch):
    days = bars.where("symbol = 'a'").withColumn("ts", F.timestamp_seconds(F.col("ts") * 3 * 86400))
    monkeypatch.setattr(backtests, "staged_daily", lambda *_: days)
    got = backtests.walk_forward_detection(spark, "", trees=3, subsample=16).groupBy("n_train").count()
    assert sorted(map(tuple, got.collect())) == [(122, 122), (244, 56)]


def test_sweep_stores_no_forest(bars, no_stored_forests):
    spec = ForestSpec(features=("open",), by=("symbol",), key=("ts",))
    cells = sweep_agreement(bars.withColumn("other", F.lit(1)), "other", spec, (2, 4), (8, 16)).toPandas()
    assert len(cells) == 12 and set(cells["n_rows"]) == {300, 151, 1}


def test_baseline_stores_no_forest(bars, no_stored_forests):
    flagged = contamination_baseline(bars, ["open"], ["symbol"], ["ts"], 0.05, trees=10, subsample=64).toPandas()
    assert len(flagged) == 452 and 0 < (flagged["baseline_label"] == -1).sum() <= 24


def test_labels_without_a_stored_forest(bars, no_stored_forests):
    spec = ForestSpec(features=("open", "close"), by=("symbol",), key=("ts",), trees=4, subsample=16)
    model, labelled = scoring.detect(bars, spec, keep_forest=False)
    assert model is None and set(labelled.toPandas()["anomaly_label"]) == {1, -1}


def test_training_bounds_do_not_move_the_nodes_of_a_large_forest(bars, monkeypatch):
    finite = bars.where(F.col("open") < 1e9)
    model = IsolationForestDetector(numTrees=4, subsampleSize=16).fit(finite)
    expected = model.copy().trainingBounds.orderBy("symbol").collect()
    model.forest.bounds = None
    monkeypatch.setattr(forest.ForestModel, "forest_bytes", lambda self: 1 << 40)
    monkeypatch.setattr(forest, "_packed_forests", None)
    assert model.trainingBounds.orderBy("symbol").collect() == expected
