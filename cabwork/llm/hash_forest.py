"""Approximate nearest neighbours with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.vector_search import search, usable_vectors
from cabwork.tables import read_table

TREES = 32
HASH_BITS = 48
#: Part of a shard's vectors that a query must meet before it stops ascending.
CANDIDATES = 0.7


def hash_forest(columns: np.ndarray):
    """Index of vectors by the longest common prefix of their hash strings.

    Each tree hashes a vector to 48 signs of random projections and keeps the
    strings in a sorted array. A query finds its longest matching prefix in
    every tree, then all trees shorten the prefix together, by one bit at a
    time, until enough vectors share it. Only the best of these are returned. An extra component makes all
    vectors equally long, so that the nearest by angle has the largest inner product.
    """
    random = np.random.default_rng(7)
    size = columns.shape[1]
    squares = (columns ** 2).sum(0)
    longest = squares.max()
    level = np.vstack([columns, np.sqrt(np.maximum(longest - squares, 0))])
    planes = random.standard_normal((TREES, HASH_BITS, len(level)))
    weights = np.int64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
    strings = np.stack([weights @ ((p @ level) > 0) for p in planes])
    order = np.argsort(strings, 1, kind="stable")
    strings = np.take_along_axis(strings, order, 1)
    enough = int(np.ceil(CANDIDATES * size))

    cuts = np.arange(HASH_BITS + 1)
    flat_planes = planes.reshape(TREES * HASH_BITS, -1)[:, :-1]

    def find(query: np.ndarray, k: int) -> np.ndarray:
        wanted = min(size, max(enough, k))
        own = ((flat_planes @ query) > 0).reshape(TREES, HASH_BITS) @ weights
        low = (own[:, None] >> cuts) << cuts
        ends = np.stack([np.searchsorted(s, (a, a + (1 << cuts))) for s, a in zip(strings, low)])
        met = np.zeros(size, bool)
        for cut in np.flatnonzero((ends[:, 1] - ends[:, 0]).sum(0) >= wanted):
            for vectors, (a, b) in zip(order, ends[:, :, cut].tolist()):
                met[vectors[a:b]] = True
            if np.count_nonzero(met) >= wanted:
                break
        met = np.flatnonzero(met)
        # A matrix product rounds differently, so vectors within its error of the kth best stay.
        scores = (query @ columns)[met]
        error = 4 * len(query) * np.finfo(float).eps * np.sqrt((query ** 2).sum() * longest)
        if len(met) <= k or not np.isfinite(error):
            return met
        return met[scores >= np.partition(scores, len(met) - k)[len(met) - k] - error]

    return find


def nearest_vectors(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` nearest found for each query, by inner product.

    Vectors that are null, empty, zero or not finite take no part. Every other
    row is indexed.
    """
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    return search(usable, is_query, hash_forest, k)


def nearest_embeddings_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k)
