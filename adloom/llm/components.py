"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b).

    In each round every node joins the neighbour, or itself, that comes first in
    a random order; joined nodes become one and links within them go.  A random
    order shrinks chains and stars alike, so the number of rounds grows with the
    logarithm of the number of nodes.  ``component`` is the value of one member.
    """
    links = saved(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = None
    turn = 0
    while labels is None or not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        first = saved(
            links.groupBy("a").agg(F.min(order("b")).alias("near")).select(
                F.col("a").alias("node"), F.least(order("a"), F.col("near"))["node"].alias("joins")
            )
        )
        if labels is None:
            labels = first.select("node", F.col("joins").alias("component"))
        else:
            moved = first.select(F.col("node").alias("component"), "joins")
            labels = saved(
                labels.join(moved, "component", "left").select("node", F.coalesce("joins", "component").alias("component"))
            )
        links = saved(
            links.join(first.select(F.col("node").alias("a"), F.col("joins").alias("c")), "a")
            .join(first.select(F.col("node").alias("b"), F.col("joins").alias("d")), "b")
            .where("c <> d")
            .select(F.col("c").alias("a"), F.col("d").alias("b"))
            .distinct()
        )
        turn += 1
    return labels
