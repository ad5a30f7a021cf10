"""Reports that compare labels, held against counts made here from the labelled rows."""

from __future__ import annotations

import numpy as np
import pytest

from spikeguard.operators.evaluate import agreement, best_cell
from spikeguard.plans import detection, evaluation
from spikeguard.sources.tables import read_symbols


@pytest.fixture(scope="module")
def flagship(spark, small_dir):
    return detection.detect_daily_anomalies(spark, small_dir).toPandas().set_index(["symbol", "ts"]).sort_index()


def test_agreement_counts_equal_labels(spark):
    rows = spark.createDataFrame([("A", -1, -1), ("A", 1, 1), ("A", 1, 1), ("A", -1, 1), ("B", 1, None)], "s string, x int, y int")
    got = {r["s"]: tuple(r)[1:] for r in agreement(rows, ["s"], "x", "y").collect()}
    assert got == {"A": (4, 3, 1, 75.0, 25.0), "B": (1, 0, 1, 0.0, 100.0)}


def test_baseline_flags_the_top_percent(spark, small_dir, flagship):
    base = evaluation.contamination_baseline(spark, small_dir).toPandas().set_index(["symbol", "ts"]).sort_index()
    flagged = (base.baseline_label == -1).groupby("symbol")
    # So many rows lie above the interpolated 99% quantile, and fewer only where scores tie.
    most = np.ceil(0.01 * (flagged.size() - 1))
    assert (flagged.sum() <= most).all() and flagged.sum().sum() >= 0.5 * most.sum()
    report = evaluation.baseline_agreement(spark, small_dir).toPandas().set_index("symbol")
    equal = (base.baseline_label == flagship.anomaly_label).groupby("symbol").sum()
    assert report.equal_count.sort_index().to_dict() == equal.to_dict()


def test_sweep_cell_equals_the_flagship(spark, small_dir):
    """The cell with the flagship's tree count and sample size agrees exactly as the flagship does."""
    sweep = evaluation.parameter_sweep(spark, small_dir, (50, 100), (256, 512)).toPandas()
    cell = sweep[(sweep.trees == 100) & (sweep.subsample == 512)].set_index("symbol").equal_count
    report = evaluation.baseline_agreement(spark, small_dir).toPandas().set_index("symbol").equal_count
    assert cell.sort_index().to_dict() == report.sort_index().to_dict()


def test_reviews_are_compared_with_the_detector(spark, small_dir, flagship):
    flags = evaluation.attach_analyst_flags(spark, small_dir).where("analyst_flag is not null").toPandas()
    flags = flags.set_index(["symbol", "ts"]).sort_index()
    flags["detector"] = flagship.anomaly_label.reindex(flags.index)
    agreed = evaluation.label_agreement(spark, small_dir).toPandas().set_index("symbol")
    equal = (flags.detector == flags.analyst_flag).groupby("symbol").sum()
    assert agreed.equal_count.sort_index().to_dict() == equal.to_dict()
    cells = evaluation.label_confusion(spark, small_dir).toPandas()
    got = {(r.symbol, r.detector_label, r.analyst_flag): r.n for r in cells.itertuples()}
    assert got == flags.reset_index().groupby(["symbol", "detector", "analyst_flag"]).size().to_dict()


def test_sector_rates_add_up_the_flagged_bars(spark, small_dir, flagship):
    rates = detection.anomaly_rate_by_sector(spark, small_dir).toPandas()
    sectors = read_symbols(spark, small_dir).toPandas().set_index("symbol").sector.fillna("none")
    flagged = flagship.reset_index()
    flagged["sector"] = flagged.symbol.map(sectors).fillna("none")
    want = flagged[flagged.anomaly_label == -1].groupby("sector").size()
    got = rates.assign(sector=rates.sector.fillna("none")).set_index("sector").n_anomalies
    assert got[got > 0].to_dict() == want.to_dict()


def test_best_cell_breaks_ties_by_less_work(spark):
    cells = [("AAAA", 200, 256, 99.0), ("AAAA", 100, 512, 99.0), ("AAAA", 100, 256, 99.0), ("AAAA", 50, 256, 98.0), ("BBBB", 50, 512, 1.0)]
    sweep = spark.createDataFrame(cells, "symbol string, trees int, subsample int, equal_pct double")
    assert sorted(tuple(r) for r in best_cell(sweep, ["symbol"]).collect()) == [cells[2], cells[4]]
