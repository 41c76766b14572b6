"""Dispatching-base questions over the for-hire feed.

Base codes are compared exactly as stored: case and trailing blanks make
different bases, and a NULL code is never a base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions import month_start
from cabwork.operators.shares import top_k_per_group, with_share
from cabwork.plans.trips import day_range

_BASE = "dispatching_base_num"

# Base codes the date-range count asks about when none are given.
DEFAULT_BASES = ("B00987", "B02060", "B02279")


def distinct_bases(fhv: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL dispatching base codes."""
    return fhv.agg(F.count_distinct(_BASE).alias("base_count"))


DISTINCT_BASES_SQL = "SELECT count(DISTINCT dispatching_base_num) AS base_count FROM fhv_trips"


def base_trips_in_range(fhv: DataFrame, bases=DEFAULT_BASES, start: str | dt.date = "2019-01-01",
                        end: str | dt.date = "2019-03-31") -> DataFrame:
    """Trips of the given bases picked up from ``start`` through ``end``, whole days."""
    return (fhv.where(day_range("pickup_datetime", start, end) & F.col(_BASE).isin(list(bases)))
            .agg(F.count(F.lit(1)).alias("trip_count")))


BASE_TRIPS_IN_RANGE_SQL = """
SELECT count(*) AS trip_count FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B00987', 'B02060', 'B02279')
"""


def fhv_base_monthly(fhv: DataFrame) -> DataFrame:
    """Trips per base and pickup month, shared rides, and the base's share of the month."""
    counts = (fhv.groupBy(_BASE, month_start("pickup_datetime").alias("month"))
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.count_if(F.col("SR_Flag") == 1).alias("shared_trips")))
    return with_share(counts, "trips", ["month"])


FHV_BASE_MONTHLY_SQL = """
WITH c AS (SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
                  count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
           FROM fhv_trips GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY month) AS share FROM c
"""


def top_bases_per_month(fhv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest bases of each pickup month, ties by code."""
    counts = (fhv.where(F.col(_BASE).isNotNull())
              .groupBy(month_start("pickup_datetime").alias("month"), _BASE)
              .agg(F.count(F.lit(1)).alias("trips")))
    top = top_k_per_group(counts, ["month"], [F.col("trips").desc(), F.col(_BASE).asc()], k,
                          split_col=_BASE)
    return top.select("month", F.col("rank").cast("int").alias("rank"), _BASE, "trips")


TOP_BASES_PER_MONTH_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, dispatching_base_num,
                  count(*) AS trips FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trips DESC, dispatching_base_num) AS rank
      FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, dispatching_base_num, trips FROM r WHERE rank <= 10
"""


def base_affiliation_mismatch(fhv: DataFrame) -> DataFrame:
    """Per base: trips, trips with no affiliated base, trips affiliated elsewhere."""
    aff = F.col("Affiliated_base_number")
    return (fhv.where(F.col(_BASE).isNotNull()).groupBy(_BASE)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(aff.isNull()).alias("unaffiliated"),
                 F.count_if(aff.isNotNull() & (aff != F.col(_BASE))).alias("other_base")))


BASE_AFFILIATION_MISMATCH_SQL = """
SELECT dispatching_base_num, count(*) AS trips,
       count(*) FILTER (WHERE Affiliated_base_number IS NULL) AS unaffiliated,
       count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
                        AND Affiliated_base_number <> dispatching_base_num) AS other_base
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1
"""


def distinct_bases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_bases(tables.fhv(spark, tables_dir))


def base_trips_in_range_job(spark: SparkSession, tables_dir: str, bases=DEFAULT_BASES,
                            start: str = "2019-01-01", end: str = "2019-03-31") -> DataFrame:
    return base_trips_in_range(tables.fhv(spark, tables_dir), bases, start, end)


def fhv_base_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_base_monthly(tables.fhv(spark, tables_dir))


def top_bases_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_bases_per_month(tables.fhv(spark, tables_dir))


def base_affiliation_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base_affiliation_mismatch(tables.fhv(spark, tables_dir))
