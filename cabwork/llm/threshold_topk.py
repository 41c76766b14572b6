"""Exact highest inner products with the threshold algorithm over sorted component lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.vector_search import search, usable_vectors
from cabwork.tables import read_table

FIRST_STEP = 32


def sorted_lists(columns: np.ndarray):
    """Index of vectors by one list for each component, sorted by its value.

    A query reads all lists side by side, each from the end where its own
    component gains most, and scores every vector it meets. The values where it
    stands bound the score of all vectors not met yet. It stops once
    this bound is below the kth best score. Steps double in length.
    """
    order = np.argsort(columns, 1, kind="stable")
    values = np.take_along_axis(columns, order, 1)
    size = columns.shape[1]

    def find(query: np.ndarray, k: int) -> np.ndarray:
        if not query.any():
            return np.arange(size)
        used = np.flatnonzero(query)
        up = query[used] > 0
        met = np.zeros(size, bool)
        scores = np.full(size, np.iinfo(np.int64).min)
        depth, step = 0, FIRST_STEP
        while depth < size:
            end = min(size, depth + step)
            fresh = np.zeros(size, bool)
            for row, from_top in zip(used, up):
                fresh[order[row, size - end:size - depth] if from_top else order[row, depth:end]] = True
            fresh &= ~met
            met |= fresh
            scores[fresh] = (query[:, None] * columns[:, fresh]).sum(0)
            bound = (query[used] * np.where(up, values[used, size - end], values[used, end - 1])).sum()
            if met.all() or met.sum() >= k and np.partition(scores, size - k)[size - k] > bound:
                break
            depth, step = end, step * 2
        if size <= k:
            return np.flatnonzero(met)
        return np.flatnonzero(met & (scores >= np.partition(scores, size - k)[size - k]))

    return find


def highest_products(vectors: DataFrame, is_query, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query, exact, over components ``floor(scale * x)``.

    Vectors that are null, empty or not finite take no part. Products must fit
    64-bit integers.
    """
    whole = usable_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")))
    return search(whole, is_query, sorted_lists, k, whole_numbers=True)


def highest_products_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 highest products of every vector whose id is divisible by 100."""
    return highest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k)
