"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each end of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. The edges of a
    component turn into a star around its smallest node in a number of rounds that
    grows with the logarithm of its size. Each step writes its small edge table to
    the shared checkpoint folder. A node with very many neighbours is joined through
    shuffles that adaptive execution can split.
    """
    star = reliable(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    before = None
    while True:
        now = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        star = _to_smallest(both, both.where("b > a"))
        star = _to_smallest(star, star)
    nodes = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Link every ``b`` of ``moved(a, b)``, and ``a`` itself, to the smallest node among a's ``known`` ones."""
    smallest = reliable(
        known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "smallest"
    )
    linked = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return reliable(linked.unionByName(own).where("a <> b").distinct(), "edges")
