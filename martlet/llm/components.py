"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _point_at_least(pairs: DataFrame) -> DataFrame:
    """For (node, other) pairs: the smallest of each node and its others, beside each pair.

    The smallest is found by a grouped minimum and joined back, so that the pairs of a
    node with very many others can spread over tasks.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(F.col("node").alias("_node"), F.least("_node", "least").alias("least"))
    return pairs.join(least, F.col("node") == F.col("_node")).drop("_node")


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has one partner, which is the smallest of its component."""
    ends = pairs.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(pairs.select("other", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (node, other) that has an edge to
    another node; component is the smallest node that can be reached.

    Alternates two steps until every node points at the smallest of its component: every
    node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of rounds grows with the logarithm of the longest chain. Each round
    is written to the checkpoint folder.
    """
    pairs = edges.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    for _ in range(MAX_ROUNDS):
        if _settled(pairs):
            roots = pairs.select(F.col("other").alias("node")).distinct()
            return pairs.select("node", F.col("other").alias("component")).union(roots.select("node", F.col("node").alias("component")))
        both = pairs.union(pairs.select("other", "node"))
        large = _point_at_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _point_at_least(large)
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).union(small.select("node", "least"))
        pairs = small.where("node <> other").distinct().checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
