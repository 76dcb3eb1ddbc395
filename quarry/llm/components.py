"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def connected_components(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """The component of every node with an edge, named by its smallest node.

    Takes columns ``a`` and ``b`` and returns ``node`` and ``component``.
    Alternates two steps that hang nodes under their smallest neighbour until
    each component is a star; the number of rounds grows with the logarithm of
    the longest chain.  Edges never leave the executors, and every round is
    written to the checkpoint folder.  Null nodes and loops are ignored.
    """
    stars = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    for _ in range(most_rounds):
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = now
        stars = reliable_checkpoint(_small_star(_large_star(stars)))
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("top"))
    moved = edges.join(smallest, "a").where("b > top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return moved.union(smallest).distinct()
