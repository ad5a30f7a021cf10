"""Exact distributed quantiles agree with pandas' linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd

from spikeguard.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_pandas_on_both_paths(spark):
    rng = np.random.default_rng(0)
    # Made-up groups: a large continuous one (bracketed path), heavy ties, one row, two rows.
    rows = [("big", float(x)) for x in np.round(rng.normal(0, 1, 30000), 3)]
    rows += [("tie", float(x)) for x in rng.integers(0, 5, 20000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0), ("big", float("nan")), ("big", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    frame = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    # accuracy 1000 sends the large groups through the bracketed bands; 100000 through percentile.
    for accuracy in (1000, 100_000):
        got = exact_quantiles(df, ["g"], "x", probs, accuracy=accuracy).toPandas().set_index("g")
        assert set(got.index) == set(frame.g)
        for g, s in frame.groupby("g"):
            assert got.loc[g, "n"] == len(s)
            want = s.x.quantile(probs).to_numpy()
            have = got.loc[g, [f"q{i}" for i in range(len(probs))]].to_numpy(dtype=float)
            assert np.allclose(want, have, rtol=0, atol=1e-12), (accuracy, g)
