"""The yellow trip flow graph between zones: importance, reach and communities.

Nodes are zone ids; an edge u -> v carries the number of trips picked up in
u and dropped in v.  The edge list is one aggregation over the trips (its
size is bounded by the number of zone pairs); the graph algorithms then
iterate over that list, not over the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.operators.graph import bfs_hops, label_propagation, pagerank


def trip_edges(yellow: DataFrame) -> DataFrame:
    """``src, dst, weight``: trips per directed zone pair, both ids non-NULL."""
    return (yellow.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(yellow: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every zone id in the trip flow graph."""
    ranks = pagerank(trip_edges(yellow), damping)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_hop_distance(yellow: DataFrame, start: int = 161) -> DataFrame:
    """Fewest trip hops from ``start`` to every reachable zone id."""
    hops = bfs_hops(trip_edges(yellow), start)
    return hops.select(F.col("node").alias("location_id"), F.col("hops").cast("int").alias("hops"))


def zone_communities(yellow: DataFrame, zones: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Zones grouped into communities of denser-than-expected trip flow.

    Each undirected zone pair is weighted by its lift: observed trips over
    the trips expected if pickups and drop-offs mixed at random.  Pairs with
    lift above ``min_lift`` link zones; label propagation over those links
    names each community by one of its zone ids.
    """
    edges = trip_edges(yellow).where(F.col("src") != F.col("dst"))
    und = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
           .groupBy("a", "b").agg(F.sum("weight").alias("w")))
    degree = (und.select(F.col("a").alias("node"), "w").unionByName(und.select(F.col("b").alias("node"), "w"))
              .groupBy("node").agg(F.sum("w").alias("k")))
    total = und.agg(F.sum("w")).scalar()
    lifted = (und.join(degree.select(F.col("node").alias("a"), F.col("k").alias("ka")), on="a")
              .join(degree.select(F.col("node").alias("b"), F.col("k").alias("kb")), on="b")
              .select("a", "b", "w", (2 * F.col("w") * total / (F.col("ka") * F.col("kb"))).alias("lift")))
    links = lifted.where(F.col("lift") > min_lift).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), (F.col("w") * F.col("lift")).alias("weight"))
    # zero-weight self links keep zones without a dense link in the graph
    nodes = degree.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("weight"))
    labels = label_propagation(links.unionByName(nodes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    out = labels.join(sizes, on="label").join(
        zones.select(F.col("LocationID").alias("node"), "Borough", "Zone"), on="node", how="left")
    return out.select(F.col("node").alias("location_id"), F.col("Zone").alias("zone"),
                      F.col("Borough").alias("borough"), F.col("label").alias("community"),
                      "community_size")


def zone_flow_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_flow_rank(tables.yellow(spark, tables_dir))


def zone_hop_distance_job(spark: SparkSession, tables_dir: str, start: int = 161) -> DataFrame:
    return zone_hop_distance(tables.yellow(spark, tables_dir), start)


def zone_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_communities(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))
