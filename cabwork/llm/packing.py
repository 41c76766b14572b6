"""Packing documents into fixed-length training sequences that mix sources and hold no copies."""

from __future__ import annotations

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.mixing import word_count
from cabwork.llm.storage import stored
from cabwork.tables import read_table

CAPACITY = 2048
MOST_OF_A_SOURCE = 8
PIECES_PER_GROUP = 20_000


def pack_pieces(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
                most_of_a_source: int) -> tuple[list[int], list[int]]:
    """Bin and offset of every piece, sizes given in falling order.

    Bins are kept in the order of their free space. A piece goes to the
    tightest bin that fits it, holds no piece of its duplicate cluster and fewer
    than ``most_of_a_source`` of its source. Each bin carries one bitmap of
    clusters, and one bitmap of sources for each count up to that number.
    Cluster -1 has no duplicates. Equal pieces of a cluster should follow each
    other: the search then goes on where the last one ended.
    """
    free: list[tuple[int, int]] = []
    seen_clusters: list[int] = []
    seen_sources: list[list[int]] = []
    bins, offsets = [], []
    last, last_key = None, (0, 0)
    for piece in zip(sizes, sources, clusters, strict=True):
        size, source, cluster = piece
        of_source, of_cluster = 1 << source, 1 << cluster if cluster >= 0 else 0
        at = bisect_left(free, last_key if piece == last and of_cluster else (size, -1))
        while at < len(free) and (seen_clusters[free[at][1]] & of_cluster
                                  or seen_sources[free[at][1]][-1] & of_source):
            at += 1
        if at < len(free):
            last_key = free.pop(at)
            room, found = last_key
        else:
            last_key = (capacity + 1, 0)
            room, found = capacity, len(seen_clusters)
            seen_clusters.append(0)
            seen_sources.append([0] * most_of_a_source)
        last = piece
        seen_clusters[found] |= of_cluster
        levels = seen_sources[found]
        levels[next(k for k, level in enumerate(levels) if not level & of_source)] |= of_source
        insort(free, (room - size, found))
        bins.append(found)
        offsets.append(capacity - room)
    return bins, offsets


def pack_documents(docs: DataFrame, capacity: int = CAPACITY,
                   most_of_a_source: int = MOST_OF_A_SOURCE) -> DataFrame:
    """Pack all documents into sequences: ``doc_id, piece, size, bin_id, offset``.

    ``docs`` has ``doc_id``, ``size`` in tokens, ``source`` and ``cluster``, a long that copies
    share. A document longer than a sequence is cut into full sequences and a
    rest; one without tokens takes a place of length 0. No sequence has two
    documents of one cluster, or more than ``most_of_a_source`` of one source (nulls
    are one source). Documents are dealt by a hash into groups of about 20,000
    pieces, and each group is packed by one task.
    """
    pieces = stored(
        docs.select("doc_id", F.col("size").alias("_all"), "source", "cluster",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                        F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("long"))).alias("piece"))
        .withColumn("size", F.least(F.lit(capacity), F.col("_all") - F.col("piece") * capacity).cast("int"))
        .withColumn("_deal", F.xxhash64("doc_id", "piece", F.rand(0))).drop("_all"), "pack-pieces")
    groups = max(1, ceil(pieces.count() / PIECES_PER_GROUP))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows["source"] = pd.factorize(rows["source"], use_na_sentinel=False)[0]
        rest = rows["size"] < capacity
        copies = rest & rows["cluster"].notna() & rows["cluster"].where(rest).duplicated(keep=False)
        clusters = np.full(len(rows), -1)
        clusters[copies] = pd.factorize(rows.loc[copies, "cluster"])[0]
        rows["cluster"] = clusters
        rows = rows.sort_values(["size", "cluster", "source", "doc_id", "piece"], ascending=[False, *[True] * 4])
        bins, offsets = pack_pieces(rows["size"].tolist(), rows["source"].tolist(), rows["cluster"].tolist(),
                                    capacity, most_of_a_source)
        return rows[["doc_id", "piece", "size"]].assign(
            bin_id=rows["group"].astype("int64") * (1 << 32) + np.array(bins, np.int64), offset=np.array(offsets, np.int32))

    schema = pieces.select("doc_id", "piece", "size", F.lit(0).cast("long").alias("bin_id"),
                           F.lit(0).alias("offset")).schema
    return (pieces.withColumn("group", F.pmod("_deal", F.lit(groups)).cast("int")).drop("_deal")
            .groupBy("group").applyInPandas(pack, schema))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 words; documents with equal texts are copies."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs.select("doc_id", "source", word_count("text").alias("size"),
                                      F.xxhash64("text").alias("cluster")))
