"""Exact quantiles per group without holding a group's values in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
which is unbounded for a large group of continuous values. Here:

1. ``percentile_approx`` (rank error at most ``n / accuracy``) brackets each
   target rank: the bracket ``[q(p - 4/a), q(p + 4/a)]`` provably contains the
   values at ranks ``floor(p (n - 1))`` and ``ceil(p (n - 1))``. Groups of at most
   ``4 * accuracy`` rows take their whole range as the bracket.
2. Values inside a bracket are counted per distinct value (map-side, so ties
   collapse), values below it are counted, and a running count over the few
   distinct bracket values finds the exact ranks. Should a bracket not hold both
   of its ranks, the group's whole range takes its place.
3. The quantile is interpolated linearly between those two values, the same
   definition as ``percentile`` and pandas' default.

A first, cheap pass counts every group. When no group holds more than
``4 * accuracy`` values, the built-in ``percentile`` is used directly: its
buffer is then bounded, and one more pass suffices. Otherwise the brackets are
built as above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_groups, join_small
from spikeguard.session import reliable

DEFAULT_ACCURACY = 10_000


def exact_quantiles(
    values: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per ``keys``: ``n`` and one column ``q{i}`` per probability, nulls and NaN skipped.

    Groups with no value give no row.
    """
    v = F.col(value)
    present = values.where(v.isNotNull() & ~F.isnan(v)).select(*keys, v.alias("_sg_v"))
    delta = 4.0 / accuracy
    bracket_probs = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    if largest <= 4 * accuracy:
        # Every group is checked to hold at most 4 * accuracy values, so the
        # built-in exact percentile's per-group buffer is bounded: one pass.
        exact = present.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile("_sg_v", probs).alias("_sg_q")
        )
        return exact.select(*keys, "n", *[F.col("_sg_q")[i].alias(f"q{i}") for i in range(len(probs))])
    stats = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_sg_v", bracket_probs, accuracy).alias("_sg_b"),
    ).persist()
    small = F.col("n") <= F.lit(4 * accuracy)
    k = len(probs)
    brackets = stats.select(
        *keys,
        "n",
        F.array(*[
            F.struct(
                F.lit(i).alias("i"),
                F.when(small, F.lit(float("-inf"))).otherwise(F.col("_sg_b")[i]).alias("lo"),
                F.when(small, F.lit(float("inf"))).otherwise(F.col("_sg_b")[k + i]).alias("hi"),
                F.floor(F.lit(p) * (F.col("n") - 1)).cast("long").alias("r0"),
                F.ceil(F.lit(p) * (F.col("n") - 1)).cast("long").alias("r1"),
                (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias("frac"),
            )
            for i, p in enumerate(probs)
        ]).alias("_sg_br"),
    ).select(*keys, "n", F.explode("_sg_br").alias("b")).select(*keys, "n", "b.*")
    picked = reliable(_values_at_ranks(present, brackets, keys), "bracketed-values")
    missed = picked.where(~F.col("held")).select(*keys, "i")
    if not missed.isEmpty():
        # A bracket without both of its ranks is replaced by the whole range.
        whole = join_groups(brackets, missed, keys + ["i"], "left_semi").withColumns(
            {"lo": F.lit(float("-inf")), "hi": F.lit(float("inf"))}
        )
        picked = picked.where("held").unionByName(_values_at_ranks(present, whole, keys))
    q = (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("q")
    wide = picked.select(*keys, "i", q).groupBy(*keys).pivot("i", list(range(k))).agg(F.first("q"))
    out = join_small(stats.select(*keys, "n"), wide, keys, "inner")
    return out.select(*keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(k)])


def _values_at_ranks(present: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and bracket the values at ranks ``r0`` and ``r1``; ``held`` tells whether both lie inside it."""
    per_row = join_small(present, brackets, keys, "inner")
    inside = (F.col("_sg_v") >= F.col("lo")) & (F.col("_sg_v") <= F.col("hi"))
    below = per_row.groupBy(*keys, "i").agg(F.count_if(F.col("_sg_v") < F.col("lo")).alias("below"))
    band = per_row.where(inside).groupBy(*keys, "i", "_sg_v").agg(F.count(F.lit(1)).alias("c"))
    order = Window.partitionBy(*keys, "i").orderBy("_sg_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = join_small(band.withColumn("cum", F.sum("c").over(order)), below, keys + ["i"], "inner")
    ranked = join_small(ranked, brackets.select(*keys, "i", "r0", "r1", "frac"), keys + ["i"], "inner")
    reached = F.col("below") + F.col("cum")
    return ranked.groupBy(*keys, "i").agg(
        F.min(F.when(reached > F.col("r0"), F.col("_sg_v"))).alias("v0"),
        F.min(F.when(reached > F.col("r1"), F.col("_sg_v"))).alias("v1"),
        F.first("frac").alias("frac"),
        ((F.first("below") <= F.first("r0")) & (F.max(reached) > F.first("r1"))).alias("held"),
    )
