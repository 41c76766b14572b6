"""A stored revenue summary that each load of files brings up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.sinks.versions import partition_path, read_partitions, replace_partitions
from cabwork.sources import landed

MONTH = ["service", "year", "month"]
STORED_DDL = ("file_path string, PULocationID long, trips long, total_amount decimal(38,9), "
              "service string, year int, month int")


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and exact total amount per service, month of the file name and pickup zone, from the stored summary."""
    return read_partitions(spark, root, STORED_DDL).groupBy(*MONTH, "PULocationID").agg(
        F.sum("trips").alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount"))


def refresh_revenue(lines: DataFrame, root: str) -> DataFrame:
    """Bring the summary at ``root`` up to date with a load of yellow and green files; returns the summary.

    ``lines`` holds the load's files whole. A file loaded before is replaced, also by nothing if it has no good line
    any more. The summary keeps one row for each file and zone, so other files of a month need not be read again, and
    months without a file in the load are neither read nor rewritten. All months of a load switch at once.
    """
    spark = lines.sparkSession
    files = landed.landed_files(lines)
    sums = None
    for service in ("yellow", "green"):
        good = landed.good_rows(landed.parse_service(lines, service, files)).withColumn("service", F.lit(service))
        part = good.groupBy(*MONTH, "file_path", "PULocationID").agg(
            F.count("*").alias("trips"), F.sum(F.col("total_amount").cast("decimal(38,9)")).cast("decimal(38,9)").alias("total_amount"))
        sums = part if sums is None else sums.unionByName(part)
    year, month = landed.name_year_month(F.col("file_path"))
    loaded = (lines.select("file_path").distinct()
              .select("file_path", landed.file_service(F.col("file_path")).alias("service"), year.alias("year"), month.alias("month"))
              .where(F.col("service").isin("yellow", "green") & F.col("year").isNotNull()))
    months = loaded.select(*MONTH).distinct()
    names = [r[0] for r in months.select(partition_path(MONTH)).collect()]  # one for each month of the load
    kept = read_partitions(spark, root, STORED_DDL, names).join(loaded.select("file_path"), "file_path", "left_anti")
    replace_partitions(kept.unionByName(sums).repartition(*MONTH), root, MONTH, months)
    return revenue_summary(spark, root)
