"""Laws of the jobs whose result depends on seeded draws, checked on real tables
(plus brute-force NumPy where a closed form exists)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikeguard.operators import forest as FO
from spikeguard.operators import isolation_kernels as K
from spikeguard.plans import detection, evaluation, feeds, history
from spikeguard.session import work_path
from spikeguard.sources.ingest import SchemaMismatch, ingest_daily_bars


def test_holdout_share_and_reproducibility(spark, mid_dir):
    split = evaluation.holdout_split(spark, mid_dir).toPandas()
    n = len(split)
    share = (split.part == "train").mean()
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    again = evaluation.holdout_split(spark, mid_dir).toPandas()
    key = ["symbol", "ts"]
    assert split.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_flagship_laws(spark, small_dir):
    out = detection.detect_daily_anomalies(spark, small_dir).toPandas()
    clean = detection.clean_daily(spark, small_dir).count()
    assert len(out) == clean
    assert np.allclose(out.raw_score, 2.0 ** -out.mean_path)
    assert out.norm_score.between(0, 1).all()
    assert ((out.norm_score >= 0.5) == (out.anomaly_label == -1)).all()
    for _, g in out.groupby("symbol"):
        if g.raw_score.nunique() > 1:
            assert (g.anomaly_label == -1).any()


def test_path_lengths_average_to_mean_path(spark, small_dir):
    paths = detection.path_lengths(spark, small_dir).toPandas()
    scored = detection.detect_daily_anomalies(spark, small_dir).toPandas()
    mean = paths.groupby(["symbol", "ts"]).h.mean().rename("h").reset_index()
    merged = mean.merge(scored, on=["symbol", "ts"])
    assert len(merged) == len(scored)
    assert np.allclose(merged.h, merged.mean_path)
    sizes = scored.groupby("symbol").size().clip(upper=512)
    for sym, g in paths.groupby("symbol"):
        psi = sizes[sym]
        assert g.tree_id.nunique() == 100
        if psi >= 2:
            assert (g.h >= 1).all()
        assert (g.h <= K.height_limit(psi) + K.leaf_correction(psi) + 1e-9).all()


def test_flagged_and_top(spark, small_dir):
    flagged = detection.flagged_bars(spark, small_dir).toPandas()
    assert (flagged.norm_score >= 0.5).all()
    top = detection.top_anomalies(spark, small_dir).toPandas()
    for _, g in top.groupby("symbol"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert (np.diff(g.norm_score.to_numpy()) <= 1e-12).all()


def test_baseline_flags_about_one_percent(spark, small_dir):
    base = evaluation.contamination_baseline(spark, small_dir).toPandas()
    for _, g in base.groupby("symbol"):
        assert (g.baseline_label == -1).sum() <= 0.01 * len(g) + 1
        assert g.score.between(0, 1).all()


def test_sweep_shape_and_best(spark, small_dir):
    sweep = evaluation.parameter_sweep(spark, small_dir).toPandas()
    assert (sweep.groupby("symbol").size() == 12).all()
    assert (sweep.equal_count + sweep.unequal_count == sweep.n_rows).all()
    assert np.allclose(sweep.equal_pct + sweep.unequal_pct, 100)
    best = evaluation.best_cell(spark.createDataFrame(sweep), ["symbol"]).toPandas()
    for _, row in best.iterrows():
        cells = sweep[sweep.symbol == row.symbol]
        assert row.equal_pct == cells.equal_pct.max()


def test_saved_detector(spark, small_dir):
    path = work_path(spark, "detector-test")
    nodes = evaluation.fit_and_save_detector(spark, small_dir, path).toPandas()
    sizes = detection.clean_daily(spark, small_dir).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    for (sym, _), tree in nodes.groupby(["symbol", "tree_id"]):
        assert tree[tree.kind == "leaf"].n_rows.sum() == min(512, sizes[sym])
    assert nodes.groupby("symbol").tree_id.nunique().eq(200).all()
    batch = evaluation.score_with_saved_model(spark, small_dir, path).toPandas()
    for _, g in batch.groupby("symbol"):
        if g.raw_score.nunique() > 1:
            assert (g.anomaly_label == -1).any()
    with pytest.raises(Exception):
        evaluation.score_with_saved_model(spark, small_dir, path + "-missing").count()


def test_pca_matches_numpy(spark, small_dir):
    z = history.standardize_prices(spark, small_dir).toPandas()
    pcs = history.pca_projection(spark, small_dir).toPandas()
    cols = ["z_open", "z_high", "z_low", "z_close"]
    for sym, g in z.groupby("symbol"):
        x = g[cols].to_numpy()
        values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
        order = np.argsort(-values)
        if np.isclose(values[order[0]], values[order[1]]):
            continue
        axis = vectors[:, order[0]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        got = pcs[pcs.symbol == sym].set_index("ts").loc[g.ts, "pc1"].to_numpy()
        assert np.allclose(got, x @ axis, atol=1e-8)


def test_approximate_quartiles_within_rank_error(spark, small_dir):
    exact = feeds.tick_describe(spark, small_dir).toPandas().set_index(["symbol", "column_name"])
    approx = feeds.tick_describe_approx(spark, small_dir).toPandas().set_index(["symbol", "column_name"])
    ticks = feeds.dedupe_ticks(spark, small_dir).toPandas()
    for (sym, col), row in approx.iterrows():
        values = np.sort(ticks[ticks.symbol == sym][col].dropna().to_numpy(dtype=float))
        values = values[~np.isnan(values)]
        n = len(values)
        assert row.n == exact.loc[(sym, col), "n"]
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = np.flatnonzero(values == q)
            assert ranks.size and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n + 1


def test_ingest_is_idempotent_and_checks_schema(spark, small_dir):
    history_path, quarantine_path = work_path(spark, "h"), work_path(spark, "q")
    src = [f"{small_dir}/daily_bars.parquet"]
    first = ingest_daily_bars(spark, src, history_path, quarantine_path).count()
    second = ingest_daily_bars(spark, src, history_path, quarantine_path).count()
    assert first == second == detection.clean_daily(spark, small_dir).count()
    with pytest.raises(SchemaMismatch):
        ingest_daily_bars(spark, [f"{small_dir}/ticks.parquet"], history_path, quarantine_path)


def test_validation_covers_every_tick(spark, small_dir):
    valid_path = work_path(spark, "valid")
    quarantined = feeds.validate_ticks(spark, small_dir, valid_path=valid_path)
    valid = spark.read.parquet(valid_path)
    ids = feeds.dedupe_ticks(spark, small_dir).select("tick_id")
    assert valid.join(quarantined, "tick_id").count() == 0
    assert valid.count() + quarantined.count() == ids.count()


def test_exact_redraw_when_candidates_fall_short(spark, small_dir, monkeypatch):
    bars = detection.clean_daily(spark, small_dir).select("symbol", "ts", "open")
    spec = FO.ForestSpec(features=("open",), by=("symbol",), key=("ts",), trees=6, subsample=64, seed=11)
    cols = ["symbol", "tree_id", "node_id", "kind", "n_rows", "split"]
    normal = FO.fit_forest(bars, spec).nodes.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    monkeypatch.setattr(FO, "_MARGIN_SD", -20.0)
    monkeypatch.setattr(FO, "_MARGIN_ABS", -40.0)
    redrawn = FO.fit_forest(bars, spec).nodes.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    assert normal.equals(redrawn)


@pytest.mark.parametrize("job,table", [
    (detection.event_value_anomalies, "events"),
    (detection.lineitem_numeric_anomalies, "lineitem"),
])
def test_every_repeated_row_is_scored(spark, odd_dir, job, table):
    out = job(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    cols = ["value"] if table == "events" else ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    kept = src.where(F.expr(" AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in cols)))
    assert out.count() == kept.count()
    assert out.where(F.col("anomaly_label").isNull()).count() == 0


def test_flagship_same_when_forests_are_too_big_to_broadcast(spark, small_dir):
    from dataclasses import replace

    from spikeguard.operators.scoring import detect

    bars = detection.clean_daily(spark, small_dir).select("symbol", "ts", "open")
    spec = detection.flagship_spec(trees=20, subsample=128)
    cols = ["symbol", "ts", "mean_path", "norm_score", "anomaly_label"]
    _, wide = detect(bars, spec)
    _, salted = detect(bars, replace(spec, broadcast_limit_bytes=1, rows_per_task=50))
    a = wide.select(*cols).toPandas().sort_values(cols[:2]).reset_index(drop=True)
    b = salted.select(*cols).toPandas().sort_values(cols[:2]).reset_index(drop=True)
    assert len(a) == len(b) == bars.count()
    assert np.allclose(a.mean_path, b.mean_path) and (a.anomaly_label == b.anomaly_label).all()


def test_baseline_with_tiny_groups(spark):
    from spikeguard.operators.evaluate import contamination_baseline

    # Made-up bars: a normal symbol, one with a single bar and one with two equal bars.
    rows = [("A", i, float(i % 5)) for i in range(50)] + [("B", 0, 3.0)] + [("C", 0, 1.0), ("C", 1, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, ts long, open double")
    out = {r["symbol"]: r for r in contamination_baseline(df, ["open"], ["symbol"], ["ts"]).collect()}
    assert out["B"]["score"] is None and out["B"]["baseline_label"] == 1
    assert out["C"]["score"] == pytest.approx(0.5) and out["C"]["baseline_label"] == 1


def test_late_ticks_scan_across_batches_and_ties(spark):
    import datetime as dt

    from spikeguard.operators.ticks import late_ticks

    # Made-up ticks: arrival times with many ties, trade times jumping back by hours.
    rng = np.random.default_rng(3)
    base = dt.datetime(2026, 12, 1, 14, 30)
    rows = []
    for i in range(400):
        rx = base + dt.timedelta(seconds=int(rng.integers(0, 300)))
        lag = dt.timedelta(minutes=int(rng.integers(0, 200))) if rng.random() < 0.2 else dt.timedelta(0)
        rows.append((i, "AAAA", rx - lag, rx, 10.0, 1, None, []))
    ticks = spark.createDataFrame(
        rows, "tick_id long, symbol string, ts timestamp, received_ts timestamp, price double, size long, "
              "venue string, conditions array<string>")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["tick_id"]: r["watermark_ts"] for r in late_ticks(ticks, partitions=5).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = {}
    for tick_id, _, ts, rx, *_ in rows:
        earlier = [t for _, _, t, r, *_ in rows if r < rx]
        if earlier:
            mark = max(earlier) - dt.timedelta(hours=1)
            if ts < mark:
                want[tick_id] = mark
    assert got == want and len(want) > 0


def test_holdout_evaluation_covers_every_clean_bar(spark, small_dir):
    report = evaluation.holdout_evaluation(spark, small_dir).toPandas()
    split = evaluation.holdout_split(spark, small_dir).toPandas()
    sizes = split.groupby(["symbol", "part"]).size()
    got = report.set_index(["symbol", "part"]).n_rows
    assert got.sort_index().to_dict() == sizes.sort_index().to_dict()
    assert (report.equal_count + report.unequal_count == report.n_rows).all()
    assert np.allclose(report.equal_pct + report.unequal_pct, 100)


def test_hot_copies_expand_in_chunks(spark):
    from spikeguard.operators.cleaning import COPY_INDEX, count_copies, expand_copies

    # Made-up rows: one row repeated 25 times, one twice, one once.
    rows = [("hot", 1.0)] * 25 + [("warm", 2.0)] * 2 + [("cold", 3.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    out = expand_copies(count_copies(df), chunk=4).toPandas()
    assert len(out) == len(rows)
    for key, n in (("hot", 25), ("warm", 2), ("cold", 1)):
        assert sorted(out[out.k == key][COPY_INDEX]) == list(range(1, n + 1))
