"""Iterative graph algorithms as DataFrame joins and aggregations.

Graphs are edge DataFrames ``(src, dst, weight)``.  Every iteration is a
join of the current per-node state with the edges followed by one grouping
by node, so the work is distributed by node.  Lineage is cut with
``checkpoint()`` into the session's shared checkpoint folder every few
iterations, so a lost executor recomputes at most those iterations and
plans stay small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwork.operators.joins import broadcast_if_small
from cabwork.session import set_checkpoint_dir


# Edge-table rows up to which the edges are broadcast to every iteration.
EDGE_BROADCAST_ROWS = 2_000_000


def _cut(df: DataFrame) -> DataFrame:
    set_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 400, every: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph: ``node, rank``.

    Nodes are every id seen as ``src`` or ``dst``.  A node's out-weight is
    split in proportion to edge weights; nodes without out-edges spread
    their rank evenly over all nodes; ranks sum to 1.  Iterates until the
    largest change of a rank, relative to it, is below ``tol``.

    Rank that would leave a node without out-edges is dropped during the
    iterations and the result is normalised to sum 1 at the end; with
    uniform spreading of that rank the exact solution is proportional to this
    one, so the normalised vector is the same stationary distribution.  Each
    iteration reads the previous ranks exactly once (one join with the
    normalised edges, one grouping), so ``every`` iterations chain lazily
    between checkpoints and the plan grows only linearly.
    """
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct())
    nodes = _cut(nodes)
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = edges.join(out_weight, on="src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    norm = broadcast_if_small(_cut(norm), EDGE_BROADCAST_ROWS)
    zeros = nodes.select("node", F.lit(0.0).alias("s"))
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    teleport = (1.0 - damping) / n
    for _ in range(0, max_iter, every):
        prev = ranks
        for _ in range(every):
            contrib = (ranks.join(norm, ranks["node"] == norm["src"])
                       .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("s")))
            ranks = (contrib.unionByName(zeros).groupBy("node")
                     .agg((F.lit(teleport) + F.lit(damping) * F.sum("s")).alias("rank")))
        ranks = _cut(ranks)
        change = (ranks.join(prev.withColumnRenamed("rank", "_prev"), on="node")
                  .agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("c")).first()["c"])
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("node", (F.col("rank") / total).alias("rank"))


def bfs_hops(edges: DataFrame, start: int) -> DataFrame:
    """Fewest edges from ``start`` to every reachable node: ``node, hops``.

    One join per hop level with the frontier; visited nodes are removed with
    an anti-join, so each node is expanded once.
    """
    spark = edges.sparkSession
    pairs = broadcast_if_small(_cut(edges.select("src", "dst").distinct()), EDGE_BROADCAST_ROWS)
    visited = _cut(spark.range(1).select(F.lit(start).cast("bigint").alias("node"),
                                         F.lit(0).alias("hops")))
    frontier = visited
    for level in count(1):
        reached = (frontier.join(pairs, frontier["node"] == pairs["src"]).select(F.col("dst").alias("node"))
                   .distinct().join(visited, on="node", how="left_anti")
                   .withColumn("hops", F.lit(level)))
        reached = _cut(reached)
        if reached.isEmpty():
            break
        visited = _cut(visited.unionByName(reached))
        frontier = reached
    return visited


def label_propagation(edges: DataFrame, max_iter: int = 20, every: int = 5) -> DataFrame:
    """Communities by weighted label propagation: ``node, label``.

    Edges are taken as undirected.  Each round every node adopts the label
    with the largest total edge weight among its neighbours (ties to the
    smallest label).  Every node also votes for its own label with weight 0,
    so a node without neighbours keeps its label and each round reads the
    previous labels once.  Stops when no label changes; labels that still
    change after ``max_iter`` rounds, or alternate, are an error.  ``every``
    must be odd, so that labels which swap each round differ when compared.
    """
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct())
    links = (edges.select("src", "dst", "weight")
             .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
             .where(F.col("src") != F.col("dst"))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                       F.lit(0.0).alias("weight")))
             .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    links = broadcast_if_small(_cut(links), EDGE_BROADCAST_ROWS)
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    for _ in range(0, max_iter, every):
        prev = labels
        for _ in range(every):
            votes = (links.join(labels, links["dst"] == labels["node"])
                     .groupBy("src", "label").agg(F.sum("weight").alias("w")))
            labels = (votes.groupBy(F.col("src").alias("node"))
                      .agg(F.max(F.struct(F.col("w"), (-F.col("label")).alias("neg"))).alias("b"))
                      .select("node", (-F.col("b.neg")).alias("label")))
        labels = _cut(labels)
        moved = labels.join(prev.withColumnRenamed("label", "_old"), on="node").where(
            F.col("label") != F.col("_old"))
        if moved.isEmpty():
            break
    else:
        raise RuntimeError(f"labels still change or alternate after {max_iter} rounds")
    return labels
