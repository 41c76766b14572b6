"""Intermediate tables in the checkpoint folder, and row offsets without one big window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwork.session import fresh_checkpoint_dir

CELLS = 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it from there.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    path = fresh_checkpoint_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_starts(df: DataFrame, keys: list[str], order: list[str], size: Column, name: str) -> DataFrame:
    """Add column ``name``: the summed ``size`` of the rows before this one within ``keys``.

    Rows of a key are dealt into cells by a hash of ``order``; cells follow each
    other, and rows within a cell follow ``order``. So even a key that holds a
    third of all rows is numbered by many tasks. Keys must not be null.
    """
    sized = df.withColumns({"_size": size, "_cell": F.pmod(F.xxhash64(*order), F.lit(CELLS))})
    before = Window.partitionBy(*keys).orderBy("_cell")
    cells = (sized.groupBy(*keys, "_cell").agg(F.sum("_size").alias("_sum"))
             .withColumn("_before", F.sum("_sum").over(before) - F.col("_sum")).drop("_sum"))
    within = Window.partitionBy(*keys, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (sized.withColumn("_own", F.sum("_size").over(within) - F.col("_size"))
            .join(cells, [*keys, "_cell"])
            .withColumn(name, F.col("_before") + F.col("_own"))
            .drop("_size", "_cell", "_before", "_own"))
