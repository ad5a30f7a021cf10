"""The side of a join that is broadcast is measured in bytes, not rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small, row_bytes

from .test_plans import plan_of


@pytest.fixture(scope="module")
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_few_long_rows_are_not_broadcast(spark, no_automatic_broadcast):
    rows = spark.range(1_000).select((F.col("id") % 10).alias("k"), "id")
    short = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("note"))
    long = short.withColumn("note", F.repeat("note", 2_000))
    nested = short.withColumn("note", F.array_repeat("note", 2_000))
    limit = {"max_bytes": 10_000}
    assert "BroadcastHashJoin" in plan_of(join_small(rows, short, ["k"], **limit))
    for right in (long, nested):
        joined = join_small(rows, right, ["k"], **limit)
        assert "BroadcastHashJoin" not in plan_of(joined)
        assert joined.count() == 1_000


def test_size_of_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None), ("é", [1, None], 1.0)], "`a.b` string, c array<int>, d double")
    assert [r[0] for r in odd.select(row_bytes(odd)).collect()] == [32 + len("{}"), 32 + 2 + len('{"c":[1,null]}')]
    empty = odd.limit(0).select(F.col("d").alias("k"))
    assert join_small(empty, empty, ["k"]).count() == 0
