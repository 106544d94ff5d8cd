"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.common import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step on edges ``(a, b)`` with ``a > b``.

    The large step hangs every larger neighbour of a node on the node's smallest neighbour (or
    itself); the small step does so for the node and its smaller neighbours. Both keep the
    components as they are.
    """
    if large:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least)
    return moved.where("a > b").distinct()


def components(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """``(node, component)`` for every distinct value of ``nodes[node]``; a component's name is its smallest member.

    ``edges`` has columns ``a`` and ``b`` with values of the same type. Each round is written to
    the shared folder; the number of rounds grows with the logarithm of the graph's size. A node
    without edges is its own component.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                 "graph-edges")
    state = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if sums == state or not sums[0]:
            break
        state = sums
        now = stored(_stars(_stars(now, large=True), large=False), "graph-edges")
    return nodes.select(node).distinct().join(now.select(F.col("a").alias(node), "b"), node, "left").select(
        node, F.coalesce("b", node).alias("component"))
