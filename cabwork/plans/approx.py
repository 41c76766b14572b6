"""Approximate answers for fast scans at scale, and repeatable samples.

The sketches are Spark's own mergeable aggregates: each task builds a small
summary of its rows and only the summaries are shuffled, so memory and
shuffle size do not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions import month_start

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_bases(fhv: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct base codes (HyperLogLog++) and exact trips per pickup month."""
    return (fhv.groupBy(month_start("pickup_datetime").alias("month"))
            .agg(F.approx_count_distinct("dispatching_base_num", rsd).alias("est_bases"),
                 F.count(F.lit(1)).alias("trips")))


def approx_fare_quantiles(yellow: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fare per pickup zone id."""
    q = F.percentile_approx("fare_amount", list(QUANTILES), accuracy)
    out = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("PULocationID", "trips", *[F.col("_q")[i].alias(n) for i, n in
                                                 enumerate(("p50", "p90", "p99"))])


def approx_top_routes(yellow: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes carrying at least ``support`` of all yellow trips, with their counts.

    Route counts are a partial-then-final hash aggregation, whose memory is
    bounded by the number of distinct zone pairs, not by the trips; the
    threshold scales the trip total, a scalar subquery computed once.
    """
    routes = yellow.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    total = yellow.agg(F.count(F.lit(1))).scalar()
    return routes.where(F.col("est_trips") >= F.lit(support) * total)


def stratified_trip_sample(yellow: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``; repeatable per seed.

    Independent draws give every pickup month its proportional share in
    expectation, with no per-month driver bookkeeping. ``yellow`` is read from
    Parquet files: a row's draw is a hash of the seed, its file's name and its
    place in the file, however the files are split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return yellow.where(draw < F.lit(int(fraction * (1 << 30))))


def approx_distinct_bases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_bases(tables.fhv(spark, tables_dir))


def approx_fare_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fare_quantiles(tables.yellow(spark, tables_dir))


def approx_top_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_routes(tables.yellow(spark, tables_dir))


def stratified_trip_sample_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    return stratified_trip_sample(tables.yellow(spark, tables_dir), fraction, seed)
