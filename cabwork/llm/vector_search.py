"""Searching every vector for the best matches of some query vectors, shard by shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192

#: From the distinct vectors of a shard, one in each column, to a function that
#: takes a query and a number of results and returns the columns worth scoring.
Index = Callable[[np.ndarray], Callable[[np.ndarray, int], np.ndarray]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector exists, is not empty and has only finite components, as doubles."""
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.size("embedding") > 0)
            .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))))


def best_of_shard(columns: np.ndarray, ids: np.ndarray, firsts: np.ndarray, find, query: np.ndarray,
                  query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the shard's ``k`` best matches, without the query's own row.

    ``ids`` holds the ids of each distinct vector in rising order, one vector
    after the other from the places in ``firsts``.
    """
    found = find(query, k + 1)
    # Summed one component after the other, so equal vectors score the same anywhere.
    scores = (query[:, None] * columns[:, found]).sum(0)
    best = np.argsort(-scores, kind="stable")
    if len(best) > k + 1:
        best = best[scores[best] >= scores[best[k]]]
    rows = [ids[firsts[v]:min(firsts[v + 1], firsts[v] + k + 1)] for v in found[best]]
    scores = np.repeat(scores[best], [len(r) for r in rows])
    rows = np.concatenate(rows) if rows else ids[:0]
    others = rows != query_id
    rows, scores = rows[others], scores[others]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def search(vectors: DataFrame, is_query: Column, index: Index, k: int, whole_numbers: bool = False) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` without nulls. Rows are dealt into shards of about
    8192 vectors of one length. A task indexes a shard, then the queries of
    that length stream past it. Copies of a vector are indexed once with all
    their ids. Ties go to the smaller ``vec_id``.
    """
    score_type = pa.int64() if whole_numbers else pa.float64()
    shards = max(1, ceil(vectors.count() / SHARD_ROWS))
    own = vectors.select(F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                         F.lit(False).alias("is_query"), "vec_id", "embedding")
    asked = vectors.where(is_query).select(
        F.size("embedding").alias("length"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.lit(True).alias("is_query"), "vec_id", "embedding")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, built = None, [], None
        for batch in batches:
            lengths, shard, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(4))
            cuts = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(shard) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                rows = batch.column(4).slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if (lengths[a], shard[a]) != current:
                    current, held, built = (lengths[a], shard[a]), [], None
                if not asks[a]:
                    held.append((ids[a:b], rows))
                    continue
                if built is None:
                    if not held:
                        continue
                    matrix, all_ids = np.concatenate([r for _, r in held]) + 0, np.concatenate([i for i, _ in held])
                    distinct, of = np.unique(matrix, axis=0, return_inverse=True)
                    order = np.lexsort((all_ids, of.ravel()))
                    firsts = np.concatenate(([0], np.cumsum(np.bincount(of.ravel()))))
                    columns = np.ascontiguousarray(distinct.T)
                    built, held = (columns, all_ids[order], firsts, index(columns)), []
                results = [best_of_shard(*built, query, query_id, k) for query, query_id in zip(rows, ids[a:b])]
                counts = [len(r) for r, _ in results]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[a:b], counts)), pa.array(np.concatenate([r for r, _ in results])),
                     pa.array(np.concatenate([s for _, s in results]), score_type)], ["query_id", "vec_id", "score"])

    kind = "long" if whole_numbers else "double"
    found = (own.union(asked).repartition(shards, "length", "shard")
             .sortWithinPartitions("length", "shard", "is_query")
             .mapInArrow(answer, f"query_id long, vec_id long, score {kind}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
