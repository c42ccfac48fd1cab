"""Connected components of a large graph, as joins over its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node on an edge (``a``, ``b``): ``node`` and ``component``,
    the smallest node that can be reached.

    In each pass a node is merged into the least of its neighbours and itself, and edges within
    a merged node go. What is least changes from pass to pass, so that a long path in the order of
    its ids shrinks as fast as any other. About half of the nodes or fewer are left each time, and all
    passes together read a few times the edges. Each pass is written to the work folder.
    """
    left = materialise(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merged: list[DataFrame] = []
    while not left.isEmpty():

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(len(merged))).alias("rank"), F.col(node).alias("node"))

        ways = left.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba")])))
        least = ways.groupBy("a").agg(F.min(ranked("b")).alias("least"))
        into = materialise(least.select(F.col("a").alias("node"), F.least("least", ranked("a"))["node"].alias("into")))
        merged.append(into)
        moved = left.join(into, left["a"] == into["node"]).select(F.col("into").alias("a"), "b")
        moved = moved.join(into, moved["b"] == into["node"]).select("a", F.col("into").alias("b")).where("a <> b")
        left = materialise(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not merged:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last pass back to the first, each node gets the one that is left of its component.
    found = merged.pop()
    while merged:
        later = found.select(F.col("node").alias("_at"), F.col("into").alias("_last"))
        found = merged.pop().join(later, F.col("into") == F.col("_at"), "left").select("node", F.coalesce("_last", "into").alias("into"))
    found = materialise(found)
    smallest = found.groupBy(F.col("into").alias("_last")).agg(F.min("node").alias("component"))
    return materialise(found.join(smallest, F.col("into") == F.col("_last")).select("node", "component"))
