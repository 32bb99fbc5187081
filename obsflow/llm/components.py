"""Connected components of a graph that is larger than any one machine.

Alternating star contraction: each step joins every node's neighbours to the
smallest of them, until all trees are stars.  The number of steps grows with
the logarithm of the longest path.  Minimums are combined before the shuffle,
and the join on a node with very many neighbours is an ordinary equality join
that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node that has an edge to another one.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type.  Direction,
    repeated edges, loops and edges with a null end do not matter.  Returns
    ``node`` and ``component``, the smallest node that can be reached.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before and now[0]:
        before = now
        links = written(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of each node point to the smallest of node and neighbours."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.toDF("a", "b").union(others).distinct()
