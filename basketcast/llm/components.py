"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest ``b`` of each ``a``, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least"))
    least = least.select(F.col("a").alias("_a"), F.least("a", "_least").alias("least"))
    return edges.join(least, F.col("a") == F.col("_a")).drop("_a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node points to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    return _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point to the smallest of them."""
    seen = _smallest_neighbour(edges)
    moved = seen.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with an edge to another; component: the smallest id.

    ``edges`` has two columns of ids.  Rows with a null or with equal ids count for
    nothing.  Stars are folded into ever smaller centres until nothing moves, which takes
    a number of rounds that grows with the logarithm of the longest path.  No node's
    neighbours are ever gathered: a centre with many leaves is a minimum and a join.
    """
    spark = edges.sparkSession
    named = edges.toDF("a", "b").where("a != b")
    now = named.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize(now, spark, "edges"), None
    while True:
        sign = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if sign == before or not sign[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = sign
        now = materialize(_small_star(_large_star(now)), spark, "edges")
