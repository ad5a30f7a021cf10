"""Row hygiene: completeness checks and deduplication of bars.

A bar is *complete* when none of its columns is null or NaN; infinities are kept.
Repeated bars (same symbol and ts) are exact copies in the provider feed, so one
copy per key is kept with a hash-partitioned ``dropDuplicates`` on the key, which
has no hot partition even when one symbol dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.functions.columns import all_present, any_missing
from spikeguard.sources.tables import BAR_PRICE_COLUMNS

BAR_KEY = ["symbol", "ts"]


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null or NaN in ``columns`` (default: all), multiplicity kept."""
    return df.where(all_present(df, columns))


def incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.where(any_missing(df, columns))


def distinct_bars(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per bar key."""
    return df.dropDuplicates(key or BAR_KEY)


def clean_bars(daily: DataFrame) -> DataFrame:
    """Complete daily bars, one row per (symbol, ts)."""
    return distinct_bars(complete_rows(daily))


def price_features(daily: DataFrame) -> DataFrame:
    """Clean bars projected to the key and the four prices."""
    return clean_bars(daily).select(*BAR_KEY, *BAR_PRICE_COLUMNS)


COPIES = "_sg_copies"
COPY_INDEX = "_sg_copy"
# Copies of one row expanded by a single task; larger groups are split into chunks first.
COPY_CHUNK = 100_000


def count_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` with their multiplicity in ``_sg_copies``.

    A row repeated many times collapses map-side, so a hot group of copies costs
    one row per task before the shuffle.
    """
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Undo ``count_copies``: one row per copy, numbered 1..n in ``_sg_copy``.

    Rows with more than ``chunk`` copies are first cut into chunk descriptors,
    which are spread across tasks before each chunk is expanded, so no single
    task expands a hot row alone.
    """
    n = F.col(COPIES)
    small = df.where(n <= chunk).select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias(COPY_INDEX)
    )
    chunk_id = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    chunks = df.where(n > chunk).select("*", chunk_id.alias("_sg_chunk"))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in chunks.columns]))
    first = F.col("_sg_chunk") * F.lit(chunk) + 1
    last = F.least(n, (F.col("_sg_chunk") + 1) * F.lit(chunk))
    big = chunks.select("*", F.explode(F.sequence(first, last)).alias(COPY_INDEX)).drop("_sg_chunk")
    return small.unionByName(big).drop(COPIES)
