"""Merging the small data files of a lake's months while others read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.sinks.versions import current_folders, data_files, partition_path, read_partitions, replace_partitions

MONTH = ["year", "month"]


def month_files(spark: SparkSession, root: str, max_bytes: int) -> DataFrame:
    """Data files of each month: ``partition, files, parts``; ``parts`` is how many files it needs."""
    return (data_files(spark, list(current_folders(spark, root).values())).groupBy("partition")
            .agg(F.count("*").alias("files"), F.ceil(F.sum("length") / max_bytes).cast("int").alias("parts")))


def compact_months(spark: SparkSession, root: str, ddl: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Merge the data files of each month of the lake at ``root`` into one, or one per ``max_bytes``.

    The lake is one that :func:`replace_partitions` writes by year and month, with the columns of ``ddl``. Only
    months with more files than they need are read and rewritten, and all of them switch at once: readers
    find every row once at any time, also after a broken run. Returns for each month with rows
    ``year, month, files_before, files_after``.
    """
    before = [tuple(r) for r in month_files(spark, root, max_bytes).collect()]  # one row for each month
    before = spark.createDataFrame(before, "partition string, files_before long, parts int")
    merge = before.where("files_before > parts")
    names = [r.partition for r in merge.select("partition").collect()]
    if names:
        # A month above the size limit is dealt by its old files, so no task writes much more than the limit.
        rows = (read_partitions(spark, root, ddl, names)
                .withColumns({"_file": F.input_file_name(), "_month": partition_path(MONTH)})
                .join(F.broadcast(merge.select(F.col("partition").alias("_month"), "parts")), "_month")
                .withColumn("_part", F.pmod(F.xxhash64("_file"), "parts")))
        replace_partitions(rows.repartition(*MONTH, "_part").drop("_file", "_month", "_part", "parts"), root, MONTH)
    after = month_files(spark, root, max_bytes).select("partition", F.col("files").alias("files_after"))
    number = lambda key: F.regexp_extract("partition", f"{key}=([0-9]+)", 1).cast("int").alias(key)
    return before.join(after, "partition").select(number("year"), number("month"), "files_before", "files_after")


def compact_trips(spark: SparkSession, root: str, service: str, ddl: str) -> DataFrame:
    """Compact one service's lake and report each month's files, rows and exact total amount."""
    files = compact_months(spark, root, ddl)
    sums = read_partitions(spark, root, ddl).groupBy(*MONTH).agg(
        F.count("*").alias("rows"), F.sum(F.col("total_amount").cast("decimal(38,9)")).cast("decimal(38,9)").alias("total_amount"))
    return files.join(sums, MONTH).select(F.lit(service).alias("service"), *MONTH, "files_before", "files_after", "rows", "total_amount")
