"""Shards of nearly equal size that keep groups of documents together."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.storage import stored, with_starts
from cabwork.tables import read_table

#: Groups under this part of a shard are packed in bundles, so the number of
#: items to pack is bounded by the number of shards and not by the data.
SMALL_PART = 1 / 1000
BUNDLES_PER_SHARD = 512


class BinTree:
    """Bins in the order of their free space, as a randomly balanced search tree."""

    def __init__(self) -> None:
        self.root = None
        self.random = random.Random(0)

    def _split(self, node, key):
        """The nodes before ``key`` and those from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _merge(self, left, right):
        if left is None or right is None:
            return left or right
        if left[3] < right[3]:
            left[2] = self._merge(left[2], right)
            return left
        right[1] = self._merge(left, right[1])
        return right

    def add(self, free: int, bin_no: int) -> None:
        left, right = self._split(self.root, (free, bin_no))
        self.root = self._merge(self._merge(left, [(free, bin_no), None, None, self.random.random()]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that still fits ``size``."""
        left, right = self._split(self.root, (size, -1))
        node = right
        while node and node[1]:
            node = node[1]
        if node:
            _, right = self._split(right, (node[0][0], node[0][1] + 1))
        self.root = self._merge(left, right)
        return node and node[0]


def best_fit_decreasing(sizes: list[int], capacity: int, most_bins: int) -> list[int] | None:
    """Bin of every item, sizes given in falling order; None if more than ``most_bins`` are needed."""
    bins, out, opened = BinTree(), [], 0
    for size in sizes:
        found = bins.take_tightest(size)
        if found is None:
            if opened == most_bins or size > capacity:
                return None
            found, opened = (capacity, opened), opened + 1
        bins.add(found[0] - size, found[1])
        out.append(found[1])
    return out


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of every item, sizes given in falling order, with the largest shard kept small.

    An item above the average of what is left gets a shard of its own. The
    others are packed into the least capacity that suffices for them.
    """
    total, alone = sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > total:
        total -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    low = max([-(-total // bins), *rest[:1]])
    high, best = low, None
    while best is None:
        best, high = best_fit_decreasing(rest, high, bins), high + max(1, high // 50)
    step = max(1, low // 10_000)
    while high - low > step:
        middle = (low + high) // 2
        found = best_fit_decreasing(rest, middle, bins)
        best, low, high = (found, low, middle) if found else (best, middle + 1, high)
    return [*range(alone), *(alone + b for b in best)]


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, without gaps).

    ``rows`` has ``doc_id``, ``size`` and a non-null ``group``, whose rows stay together.
    Sizes of shards come out nearly equal, unless one group alone exceeds
    the average; that group then has its shard to itself. An empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    small = (groups.agg(F.sum("size")).first()[0] or 0) * SMALL_PART / shards
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES_PER_SHARD)).cast("int")
    items = groups.withColumn("large", F.when(F.col("size") > small, F.col("group"))).groupBy(
        "large", F.when(F.col("size") <= small, bundle).alias("bundle")).agg(F.sum("size").alias("size"))
    # At most 1000 large groups and 512 bundles for each shard.
    found = sorted(items.toArrow().to_pylist(), key=lambda x: (-x["size"], x["bundle"] or 0, str(x["large"])))
    placed = zip(found, pack_evenly([x["size"] for x in found], shards), strict=True) if found else []
    placed = [(x["large"], x["bundle"], shard) for x, shard in placed]
    group_type = rows.schema["group"].dataType.simpleString()
    large = spark.createDataFrame([(g, s) for g, _, s in placed if g is not None], f"group {group_type}, _own int")
    small_ones = spark.createDataFrame([(b, s) for _, b, s in placed if b is not None], "_bundle int, _shared int")
    return with_starts(
        rows.withColumn("_bundle", bundle).join(F.broadcast(large), "group", "left")
        .join(F.broadcast(small_ones), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle"),
        ["shard"], ["doc_id", "size"], F.lit(1).cast("long"), "slot")


def document_shards_job(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together.

    A document counts its UTF-8 bytes plus 8. Documents without text form one
    group.
    """
    rows = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.coalesce(F.md5("text"), F.lit("")).alias("group")), "shard-sizes")
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
