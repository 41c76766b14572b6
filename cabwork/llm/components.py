"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwork.llm.storage import stored


def only_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, which has none itself."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where(F.col("up") + F.col("down") > 1).isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node: ``node, component``, from edges ``a, b``.

    Alternates two steps until every node links to its component alone: every node links its larger
    neighbours, then its smaller ones and itself, to the smallest neighbour.
    Edges never grow in number, and the steps grow with the logarithm of the
    number of nodes. Nodes that only link to themselves are left out.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "component-edges")
    while not only_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "component-edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
