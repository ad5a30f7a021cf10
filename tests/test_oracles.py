"""Each job with reference SQL agrees with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from spikeguard.plans import detection, evaluation, feeds, history, live
from spikeguard.plans.oracles import oracle_queries

from .compare import assert_same, duckdb_result

MODULES = [detection, evaluation, feeds, history, live]
ORDERED = {"price_series_preview"}


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = job(name)(spark, data_dir)
    want = duckdb_result(data_dir, oracle_queries()[name])
    assert_same(got, want, ordered=name in ORDERED)
