"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.session import reliable

_TWO_POW_53 = float(2**53)


def uniform(*parts: Column) -> Column:
    """A reproducible draw in [0, 1) from the 64-bit xxHash of ``parts``.

    The top 53 bits of the hash become the mantissa of a double, so every
    representable value in [0, 1) with that spacing is equally likely. The same
    parts give the same draw on any executor, in any partitioning and on retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(_TWO_POW_53)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when a value is null, or NaN for floating-point types."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` (default: every column) is null or NaN."""
    names = columns if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = [~is_missing(F.col(n), types[n]) for n in names]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def all_finite(df: DataFrame, columns: list[str]) -> Column:
    """True when every one of ``columns`` holds a number that is neither NaN nor infinite."""
    finite = [F.abs(F.col(n).cast("double")) < float("inf") for n in columns]
    return all_present(df, columns) & reduce(lambda a, b: a & b, finite, F.lit(True))


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    return ~all_present(df, columns)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_day(ts: Column) -> Column:
    """Days from 1970-01-01 to an instant's date in UTC, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")


def utc_midnight(day: Column) -> Column:
    """The instant at which a day counted by ``utc_day`` starts in UTC."""
    return F.timestamp_seconds(day.cast("long") * F.lit(86400))


def utc_year(ts: Column) -> Column:
    """The calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), utc_day(ts)))


def euler_leaf_correction(m: Column, gamma: float = 0.5772156649) -> Column:
    """Average path length of an unsuccessful search in a binary tree of ``m`` rows.

    ``2 (ln(m - 1) + gamma) - 2 (m - 1) / m`` for ``m > 1``, else 0.
    """
    m = m.cast("double")
    return F.when(
        m > 1, F.lit(2.0) * (F.log(m - 1) + F.lit(gamma)) - F.lit(2.0) * (m - 1) / m
    ).otherwise(F.lit(0.0))


def join_groups(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Equi-join on ``on`` where null equals null (a null group is a group of its own).

    The result keeps the left side's copies of the join columns. ``broadcast``
    hints the right side; callers set it only for sides of a checked size.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_sg_r_{c}") for c in on], *[F.col(c) for c in right.columns if c not in on]
    )
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_sg_r_{c}"]) for c in on])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"_sg_r_{c}" for c in on])


# Tables of up to this many bytes are broadcast to the rows they annotate.
MAX_BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: 8 bytes for itself and each column, and the length of texts and nested values."""
    size = F.lit(8 + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size += F.octet_length(F.to_json(F.struct(value)))
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def join_small(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Join a per-group table onto rows, broadcasting it when it is checked to be small.

    The small side is written to the checkpoint folder and measured first (it is
    usually an aggregate of the big side, so it is computed once, and no cache is left).
    Up to ``max_bytes`` it is broadcast and the big side is not shuffled at all, so a hot
    group never lands in one task; beyond that a shuffle join is used and adaptive
    execution splits skewed partitions.
    """
    small = reliable(right, "small-side")
    size = small.agg(F.sum(row_bytes(small))).first()[0] or 0
    return join_groups(left, small, on, how, broadcast=size <= max_bytes)
