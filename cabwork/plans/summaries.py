"""Volume summaries per service, month and day across the three trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions import month_start, payment_type_description
from cabwork.operators.shares import with_share
from cabwork.schemas import PICKUP_COLUMN


def feed_pickups(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """(service, pickup) of every trip of the three feeds, repeated rows kept."""
    parts = [(yellow, "yellow"), (green, "green"), (fhv, "fhv")]
    out = None
    for df, service in parts:
        part = df.select(F.lit(service).alias("service"),
                         F.col(PICKUP_COLUMN[service]).alias("pickup"))
        out = part if out is None else out.unionByName(part)
    return out


def monthly_service_summary(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per service and pickup month."""
    return (feed_pickups(yellow, green, fhv)
            .groupBy("service", month_start("pickup").alias("month"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


_PICKUPS_SQL = """
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips
"""

MONTHLY_SERVICE_SUMMARY_SQL = f"""
SELECT service, CAST(date_trunc('month', pickup) AS DATE) AS month, count(*) AS trip_count
FROM ({_PICKUPS_SQL}) GROUP BY 1, 2
"""


def daily_trips_by_service(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per service and pickup day, with the day's share of its service-month."""
    days = (feed_pickups(yellow, green, fhv)
            .groupBy("service", F.col("pickup").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .withColumn("month", F.trunc("day", "month")))
    out = with_share(days, "trip_count", ["service", "month"], "month_share")
    return out.select("service", "day", "trip_count", "month_share")


DAILY_TRIPS_BY_SERVICE_SQL = f"""
WITH d AS (SELECT service, CAST(pickup AS DATE) AS day, count(*) AS trip_count
           FROM ({_PICKUPS_SQL}) GROUP BY 1, 2)
SELECT service, day, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY service, date_trunc('month', day)) AS month_share
FROM d
"""


def fhv_zone_coverage(fhv: DataFrame) -> DataFrame:
    """Per pickup month, how many for-hire trips carry pickup and drop-off zone ids."""
    return (fhv.groupBy(month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("PUlocationID").alias("with_pickup_zone"),
                 F.count("DOlocationID").alias("with_dropoff_zone"))
            .withColumn("pickup_share", F.col("with_pickup_zone") / F.col("trips")))


FHV_ZONE_COVERAGE_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
       count(PUlocationID) AS with_pickup_zone, count(DOlocationID) AS with_dropoff_zone,
       count(PUlocationID) / count(*) AS pickup_share
FROM fhv_trips GROUP BY 1
"""


def vendor_monthly_summary(yellow: DataFrame) -> DataFrame:
    """Yellow trips, revenue and mean distance per vendor and pickup month."""
    return (yellow.groupBy("VendorID", month_start("tpep_pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


VENDOR_MONTHLY_SUMMARY_SQL = """
SELECT VendorID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
FROM yellow_trips GROUP BY 1, 2
"""


def payment_mix_monthly(yellow: DataFrame) -> DataFrame:
    """Yellow trips per payment description and month, with the month's share."""
    counts = (yellow.groupBy(month_start("tpep_pickup_datetime").alias("month"),
                             payment_type_description("payment_type").alias("payment_type_description"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return with_share(counts, "trips", ["month"])


PAYMENT_MIX_MONTHLY_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
              WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
           AS payment_type_description,
         count(*) AS trips
  FROM yellow_trips GROUP BY 1, 2)
SELECT month, payment_type_description, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM c
"""


def congestion_surcharge_monthly(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Congestion surcharge collected per taxi service and pickup month."""
    parts = []
    for df, service in ((yellow, "yellow"), (green, "green")):
        parts.append(df.select(F.lit(service).alias("service"),
                               month_start(PICKUP_COLUMN[service]).alias("month"),
                               "congestion_surcharge"))
    rows = parts[0].unionByName(parts[1])
    return (rows.groupBy("service", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("congestion_surcharge") > 0).alias("charged"),
                 F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("surcharge")))


CONGESTION_SURCHARGE_MONTHLY_SQL = """
SELECT service, month, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
       coalesce(sum(congestion_surcharge), 0.0) AS surcharge
FROM (SELECT 'yellow' AS service, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
             congestion_surcharge FROM yellow_trips
      UNION ALL
      SELECT 'green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), congestion_surcharge
      FROM green_trips)
GROUP BY 1, 2
"""


def tip_rate_by_payment(yellow: DataFrame) -> DataFrame:
    """Share of tipped trips and mean tip percentage per month and payment code."""
    tip_pct = F.when(F.col("fare_amount") > 0, 100 * F.col("tip_amount") / F.col("fare_amount"))
    return (yellow.groupBy(month_start("tpep_pickup_datetime").alias("month"), "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.avg(tip_pct).alias("avg_tip_pct")))


TIP_RATE_BY_PAYMENT_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, payment_type, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       avg(CASE WHEN fare_amount > 0 THEN 100 * tip_amount / fare_amount END) AS avg_tip_pct
FROM yellow_trips GROUP BY 1, 2
"""


def monthly_service_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_service_summary(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir),
                                   tables.fhv(spark, tables_dir))


def daily_trips_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trips_by_service(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir),
                                  tables.fhv(spark, tables_dir))


def fhv_zone_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_zone_coverage(tables.fhv(spark, tables_dir))


def vendor_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_monthly_summary(tables.yellow(spark, tables_dir))


def payment_mix_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_monthly(tables.yellow(spark, tables_dir))


def congestion_surcharge_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return congestion_surcharge_monthly(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir))


def tip_rate_by_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_payment(tables.yellow(spark, tables_dir))
