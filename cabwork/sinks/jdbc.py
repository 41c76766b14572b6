"""Relational tables over JDBC: batched writes and partitioned parallel reads.

Writes go in batches of ``batchsize`` rows per statement from every task in
parallel; ``mode='overwrite'`` with ``truncate`` keeps the table definition.
Reads split a numeric column's range into ``num_partitions`` queries so the
database is read by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 100_000,
               properties: dict[str, str] | None = None, truncate: bool = False) -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batchsize).option("truncate", str(truncate).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
