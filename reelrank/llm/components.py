"""Connected components of a graph held as a table of edges.

Each round points every neighbour of a node at the smallest node in reach, first
for larger neighbours, then for smaller ones. Paths shrink by more than half in a
round, so rounds grow with the logarithm of the longest path. Minimums are partial
aggregates and the rest are joins, so a node with millions of edges is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest one among them and itself."""
    near = edges if not larger else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    moved = near.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that is not the smallest of its component.

    ``edges`` holds comparable, non-null columns ``a`` and ``b``. Loops and
    repeated edges do no harm. Returns ``a`` (node) and ``b`` (smallest node).
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges
        seen = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
