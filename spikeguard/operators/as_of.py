"""As-of join: for each row, the last bar known before the row's day.

Rows are matched through their days, not one by one. A group has at most one entry for
each calendar day on either side of the search, so the ordered window stays small however
many rows a hot group has in a day. The answers, one per group and day, are then joined
back onto the rows, which are not sorted and, while the answers are few, not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.functions.columns import join_small, utc_day


def last_before_day(rows: DataFrame, history: DataFrame, by: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with ``values`` from the latest ``history`` row on a UTC date before that of the row's ``ts``.

    Both sides have a ``ts``. ``values`` maps new column names to expressions over
    ``history``. Rows without an earlier bar, without a ``ts`` or without a group get nulls.
    """
    dated = rows.withColumn("_day", utc_day(F.col("ts")))
    asked = dated.where(F.col("_day").isNotNull()).select(*by, "_day").distinct()
    # History of groups that no row asks for is left out before it is shuffled.
    wanted = join_small(history, asked.select(*by).distinct(), by, "left_semi")
    found = F.struct(*[value.alias(name) for name, value in values.items()])
    closing = wanted.groupBy(*by, utc_day(F.col("ts")).alias("_day")).agg(F.max_by(found, F.col("ts")).alias("_found"))
    timeline = closing.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy(*by).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    answers = timeline.withColumn("_found", F.last("_found", ignorenulls=True).over(earlier)).where("_asked")
    matched = join_small(dated, answers.select(*by, "_day", "_found"), [*by, "_day"], "left")
    return matched.select(*rows.columns, *[F.col(f"_found.{name}").alias(name) for name in values])
