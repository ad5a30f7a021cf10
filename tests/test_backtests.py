"""The backtest, the detector of daily moves and the comparison of detectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spikeguard.plans import backtests, detection, evaluation
from spikeguard.session import work_path


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return detection.clean_daily(spark, small_dir).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)


def test_backtest_trains_on_earlier_years_only(spark, mid_dir):
    clean = detection.clean_daily(spark, mid_dir).toPandas()
    got = backtests.walk_forward_detection(spark, mid_dir, trees=20).toPandas()
    year = clean.ts.dt.year
    sizes = clean.groupby(["symbol", year]).size().groupby("symbol").cumsum()
    before = sizes.groupby("symbol").shift().dropna().astype(int)
    want = {key: n for key, n in before.items()}
    assert set(zip(got.symbol, got.ts.dt.year)) == set(want)
    assert (got.n_train == [want[k] for k in zip(got.symbol, got.ts.dt.year)]).all()
    assert len(got) == sum((pd.MultiIndex.from_arrays([clean.symbol, year])).isin(list(want)))
    assert ((got.norm_score >= 0.5) == (got.anomaly_label == -1)).all()

    # Without the last year, the earlier ones keep their scores.
    cut = int(year.max())
    folder = work_path(spark, "short-history")
    bars = spark.read.parquet(f"{mid_dir}/daily_bars.parquet")
    bars.where(F.year("ts") < cut).write.parquet(f"{folder}/daily_bars.parquet")
    short = backtests.walk_forward_detection(spark, folder, trees=20).toPandas()
    both = got[got.ts.dt.year < cut].merge(short, on=["symbol", "ts"], suffixes=("", "_short"))
    assert len(both) == len(short) > 0
    assert (both.raw_score == both.raw_score_short).all() and (both.norm_score == both.norm_score_short).all()


def test_moves_are_relative_and_missing_ones_stay(spark, small_dir, clean):
    path = work_path(spark, "moves")
    got = backtests.daily_move_anomalies(spark, small_dir, path).toPandas()
    got = got.sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(got) == len(clean)
    gap = clean.open / clean.groupby("symbol").close.shift() - 1
    assert np.allclose(got.gap, gap, equal_nan=True) and np.allclose(got.move, clean.close / clean.open - 1)
    missing = got[backtests.MOVE_FEATURES].isna().any(axis=1)
    assert missing.sum() >= clean.symbol.nunique()
    assert (got.raw_score.isna() == missing).all() and (got.anomaly_label.isna() == missing).all()
    assert got.norm_score.min() == 0 and got.norm_score.max() == 1
    again = PipelineModel.load(path).transform(spark.createDataFrame(got[["symbol", "ts", *backtests.MOVE_FEATURES]]))
    again = again.toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert np.array_equal(again.raw_score, got.raw_score, equal_nan=True)


def test_moves_without_a_divisor_are_null(spark):
    # Made-up bars: a zero close before the second, a zero open in the third.
    rows = [("A", 1, 2.0, 3.0, 1.0, 0.0), ("A", 2, 2.0, 3.0, 1.0, 4.0), ("A", 3, 0.0, 3.0, 1.0, 4.0)]
    bars = spark.createDataFrame(rows, "symbol string, ts int, open double, high double, low double, close double")
    got = [tuple(r)[2:] for r in backtests.daily_moves(bars).orderBy("ts").collect()]
    assert got == [(None, -1.0, 1.0), (None, 1.0, 1.0), (-1.0, None, None)]


def test_comparison_counts_reviews(spark, small_dir):
    got = backtests.detector_comparison(spark, small_dir).toPandas().set_index("detector")
    assert sorted(got.index) == ["baseline", "daily_moves", "flagship", "four_prices"]
    cells = evaluation.label_confusion(spark, small_dir).toPandas()
    assert (got.n_reviewed == cells.n.sum()).all()
    assert (got.n_anomalies == cells[cells.analyst_flag == -1].n.sum()).all()
    flagged = cells[cells.detector_label == -1].groupby("analyst_flag").n.sum()
    assert got.loc["flagship", ["n_hits", "n_false_alarms"]].tolist() == [flagged.get(-1, 0), flagged.get(1, 0)]
    assert got.loc["flagship", "precision_pct"] == pytest.approx(100 * flagged.get(-1, 0) / flagged.sum())


def test_reasons_add_up_to_what_the_trees_tell(spark, small_dir):
    got = backtests.anomaly_reasons(spark, small_dir).toPandas()
    path = work_path(spark, "moves")
    scored = backtests.daily_move_anomalies(spark, small_dir, path).toPandas()
    flagged = scored[scored.anomaly_label == -1].set_index(["symbol", "ts"])
    assert len(got) == 3 * len(flagged) > 0 and got.groupby(["symbol", "ts"]).feature.nunique().eq(3).all()
    assert np.allclose(got.groupby(["symbol", "ts"]).share_pct.sum(), 100)
    nodes = PipelineModel.load(path).stages[-1].nodes.toPandas()
    trees = {t: part.set_index("node_id").to_dict("index") for t, part in nodes.groupby("tree_id")}

    def plain_bits(x):
        bits = [0.0, 0.0, 0.0]
        for tree in trees.values():
            at = 1
            while tree[at]["kind"] == "split":
                feature = int(tree[at]["feature"])
                below = 2 * at + int(x[feature] >= tree[at]["split"])
                bits[feature] += np.log2(tree[at]["n_rows"] / max(tree[below]["n_rows"], 1))
                at = below
        return [b / len(trees) for b in bits]

    for key, row in list(flagged.iterrows())[:10]:
        mine = got[(got.symbol == key[0]) & (got.ts == key[1])].set_index("feature").loc[backtests.MOVE_FEATURES]
        x = row[backtests.MOVE_FEATURES].tolist()
        assert mine.value.tolist() == x and np.allclose(mine.bits, plain_bits(x))
    normal = scored[scored.anomaly_label == 1]
    sample = np.array([plain_bits(x) for x in normal[backtests.MOVE_FEATURES].to_numpy()[:150]])
    usual = got.groupby("feature").usual_bits.first().loc[backtests.MOVE_FEATURES]
    assert np.allclose(sample.mean(axis=0), usual, rtol=0.3)
