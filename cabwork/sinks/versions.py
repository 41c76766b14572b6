"""Datasets whose partitions are replaced by version: a reader sees the old rows or the new ones, never a mixture.

Each load writes to a folder of its own below ``data``. One small file added to ``log`` then
names the load that holds each partition from now on. A load that breaks before that changes
nothing for readers. Replaced files stay for readers that still use them, until the storage's own
retention removes them. One writer at a time may change a dataset.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_DDL = "number long, partition string, folder string"


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet rows at ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """All switches so far: the ``folder`` holding a ``partition`` since load ``number``, null where it became empty."""
    return read_if_present(spark, f"{root}/log", LOG_DDL)


def next_load(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number of the next load and the name of its folder, which no earlier load has used."""
    number = (version_log(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    return number, f"load={number}_{uuid.uuid4().hex[:12]}"


def switch(partitions: DataFrame, root: str, number: int) -> None:
    """Let readers see the load: ``partitions`` has ``partition`` and ``folder``. One file appears, or none."""
    (partitions.select(F.lit(number).cast("long").alias("number"), "partition", "folder")
     .coalesce(1).write.mode("append").parquet(f"{root}/log"))


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every partition that has rows; one entry for each partition."""
    newest = version_log(spark, root).groupBy("partition").agg(F.max_by("folder", "number").alias("folder"))
    return {r.partition: f"{root}/data/{r.folder}/{r.partition}".rstrip("/") for r in newest.where("folder is not null").collect()}


def partition_path(keys: list[str]):
    """Name of a row's partition. Key columns hold numbers or plain names, never null."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])


def data_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The Parquet files below ``folders``, from a listing: ``partition, path, length``."""
    if not folders:
        return spark.createDataFrame([], "partition string, path string, length long")
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .load(folders))
    return listed.select(F.regexp_extract("path", r"/load=[^/]+/(.*)/[^/]+$", 1).alias("partition"), "path", "length")


def replace_partitions(df: DataFrame, root: str, keys: list[str], replaced: DataFrame | None = None,
                       max_records_per_file: int = 0) -> None:
    """Replace the partitions that the rows of ``df`` fall in, all at the same moment.

    ``replaced`` has the ``keys`` of further partitions to replace; those without rows become empty.
    ``df`` may read the dataset itself.
    """
    spark = df.sparkSession
    number, folder = next_load(spark, root)
    (df.write.option("maxRecordsPerFile", max_records_per_file).partitionBy(*keys).parquet(f"{root}/data/{folder}"))
    written = data_files(spark, [f"{root}/data/{folder}"]).select("partition").distinct()
    changed = written.withColumn("folder", F.lit(folder))
    if replaced is not None:
        emptied = replaced.select(partition_path(keys).alias("partition")).distinct().join(written, "partition", "left_anti")
        changed = changed.unionByName(emptied.withColumn("folder", F.lit(None).cast("string")))
    switch(changed, root, number)


def read_partitions(spark: SparkSession, root: str, ddl: str, only: list[str] | None = None) -> DataFrame:
    """The current rows with the columns of ``ddl``, keys included; of the partitions named in ``only``, if given."""
    folders = current_folders(spark, root)
    paths = [path for name, path in folders.items() if only is None or name in only]
    empty = spark.createDataFrame([], ddl)
    if not paths:
        return empty
    return spark.read.schema(ddl).option("basePath", f"{root}/data").parquet(*paths).select(*empty.columns)
