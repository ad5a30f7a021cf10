"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times. The number is the inverse
of the Poisson distribution at a uniform draw hashed from the seed and the
document, and its mean is the rate that brings the document's source to its
target share. The copies are then dealt out in a global random order.

Everything is DataFrame expressions. The documents are shuffled once, after
replication, by a hash that differs for every copy, so a source that holds a
third of all rows spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import uniform
from spikeguard.session import reliable

# A Poisson draw with a higher mean is the sum of several draws with means up to
# this one, so exp(-mean) stays far from underflow.
MAX_MEAN_PER_DRAW = 64.0
# The per-source table has one short row per source and is broadcast up to this many.
MAX_BROADCAST_SOURCES = 20_000


def poisson_thresholds(mean: Column) -> Column:
    """The cumulative Poisson probabilities P(0), P(0)+P(1), ... as an array.

    It reaches 12 standard deviations past the mean, where the sum is 1 in doubles.
    """
    last = F.ceil(mean + F.lit(12.0) * F.sqrt(mean) + F.lit(20.0)).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step)["cdf"]


def source_rates(
    docs: DataFrame,
    source_col: str = "source",
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
) -> DataFrame:
    """One row per source: ``mix_source, n_docs, target_share, rate``.

    ``weights`` gives the target weight of each source; a source that it does not
    name gets no documents. Without it the target weight is ``n_docs ** temperature``
    (1 keeps the shares as they are, 0 makes all sources equal). ``rate`` is the
    mean number of copies of a document, for an output of about ``size`` times the
    input's rows. A null source is a source of its own and has weight 0 under ``weights``.
    """
    counts = docs.groupBy(F.col(source_col).alias("mix_source")).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(float(temperature)))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("target weights must not be negative")
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else None
        weight = F.lit(0.0) if named is None else F.when(
            F.col("mix_source").isNotNull(), F.coalesce(named[F.col("mix_source")], F.lit(0.0))
        ).otherwise(F.lit(0.0))
    counts = reliable(counts.withColumn("weight", weight), "source-counts")
    totals = counts.agg(F.sum("n_docs").alias("all_docs"), F.sum("weight").alias("all_weight"))
    total = totals.first()
    all_docs, all_weight = total["all_docs"] or 0, total["all_weight"] or 0.0
    share = F.col("weight") / F.lit(all_weight) if all_weight > 0 else F.lit(0.0)
    return counts.select(
        "mix_source",
        "n_docs",
        share.alias("target_share"),
        (share * F.lit(float(size) * all_docs) / F.col("n_docs")).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` with each row repeated by its Poisson draw, in a global random order.

    All columns stay; ``copy_col`` adds the number of the copy, from 1. The draw
    depends on the seed, id and text only: it is the same on a retry and in any
    partitioning, rows without an id draw by their text, and equal rows draw alike.
    An empty table gives an empty result. See :func:`source_rates` for the targets.
    """
    rates = source_rates(docs, source_col, weights, temperature, size).where("rate > 0")
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / F.lit(MAX_MEAN_PER_DRAW)).cast("int"))
    draws = reliable(
        rates.withColumn("_mix_parts", parts).select(
            F.col("mix_source").alias("_mix_source"),
            "_mix_parts",
            poisson_thresholds(F.col("rate") / F.col("_mix_parts")).alias("_mix_cdf"),
        ),
        "poisson-draws",
    )
    if draws.count() <= MAX_BROADCAST_SOURCES:
        draws = F.broadcast(draws)
    own = docs.withColumn("_mix_key", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))

    def add_draw(n: Column, part: Column) -> Column:
        u = uniform(F.col("_mix_key"), part)
        return n + F.size(F.filter("_mix_cdf", lambda c: c <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_mix_parts")), F.lit(0), add_draw)
    repeated = (
        own.join(draws, own[source_col].eqNullSafe(draws["_mix_source"]))
        .withColumn("_mix_copies", copies)
        .where("_mix_copies > 0")
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
        .withColumn("_mix_order", F.xxhash64("_mix_key", "_mix_copy", F.lit(seed)))
    )
    kept = [docs[c] for c in docs.columns] if copy_col is None else [
        *[docs[c] for c in docs.columns if c != copy_col], F.col("_mix_copy").alias(copy_col)]
    return repeated.repartition("_mix_order").sortWithinPartitions("_mix_order").select(*kept)
