"""Watching the trip feeds over time: unusual daily volumes and trips under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.schemas import DROPOFF_COLUMN, PICKUP_COLUMN

WEEKS = 8


def daily_volume_alerts(feeds: dict[str, DataFrame], first: str = "2019-01-01",
                        last: str = "2021-07-31") -> DataFrame:
    """Days with less than half or more than twice the trips usual for their weekday.

    Usual is the median of the same weekday in the eight weeks before. Days
    without any trip count as 0. The first eight weeks have no such history
    and are never reported.
    """
    spark = next(iter(feeds.values())).sparkSession
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    counts = None
    for service, trips in feeds.items():
        pickup = F.col(PICKUP_COLUMN[service])
        part = (trips.where((pickup >= start.cast("timestamp_ntz")) & (pickup < F.date_add(end, 1).cast("timestamp_ntz")))
                .groupBy(F.lit(service).alias("service"), pickup.cast("date").alias("day"))
                .agg(F.count(F.lit(1)).alias("trips")))
        counts = part if counts is None else counts.unionByName(part)
    days = (spark.range(1).select(F.explode(F.array(*map(F.lit, feeds))).alias("service"))
            .select("service", F.explode(F.sequence(start, end)).alias("day")))
    before = Window.partitionBy("service", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    ranked = F.sort_array(F.collect_list("trips").over(before))
    usual = (F.get("ranked", F.lit(WEEKS // 2 - 1)) + F.get("ranked", F.lit(WEEKS // 2))) / 2
    direction = (F.when(F.col("trips") * 2 < F.col("usual"), "low")
                 .when(F.col("trips") > F.col("usual") * 2, "high"))
    return (days.join(counts, ["service", "day"], "left")
            .withColumn("trips", F.coalesce("trips", F.lit(0).cast("bigint")))
            .withColumn("ranked", ranked).where(F.size("ranked") == WEEKS)
            .select("service", "day", "trips", usual.alias("usual"))
            .withColumn("direction", direction).where("direction IS NOT NULL"))


DAILY_VOLUME_ALERTS_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
  UNION ALL SELECT 'green', CAST(lpep_pickup_datetime AS DATE) FROM green_trips
  UNION ALL SELECT 'fhv', CAST(pickup_datetime AS DATE) FROM fhv_trips),
days AS (
  SELECT s.service, CAST(d AS DATE) AS day
  FROM (VALUES ('yellow'), ('green'), ('fhv')) s(service),
       generate_series(DATE '2019-01-01', DATE '2021-07-31', INTERVAL 1 DAY) t(d)),
counts AS (
  SELECT days.service, days.day, count(trips.day) AS trips
  FROM days LEFT JOIN trips ON trips.service = days.service AND trips.day = days.day GROUP BY 1, 2),
history AS (
  SELECT c.service, c.day, c.trips, median(b.trips) AS usual
  FROM counts c JOIN counts b ON b.service = c.service AND c.day - b.day BETWEEN 7 AND 56 AND (c.day - b.day) % 7 = 0
  WHERE c.day >= DATE '2019-02-26' GROUP BY 1, 2, 3)
SELECT *, CASE WHEN trips < usual / 2 THEN 'low' ELSE 'high' END AS direction
FROM history WHERE trips < usual / 2 OR trips > usual * 2
"""


def peak_active_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """Greatest number of taxi trips under way at once, per service and day, and since when.

    Every pickup adds one trip and every drop-off takes one away. The changes
    are summed hour by hour first; each hour then starts from the trips carried
    into it, so hours are worked on side by side. Re-delivered rows count once;
    trips without a later drop-off are left out.
    """
    changes = None
    for service, trips in feeds.items():
        pickup, dropoff = F.col(PICKUP_COLUMN[service]), F.col(DROPOFF_COLUMN[service])
        # A change of 0 at midnight gives days a first instant for the trips carried into them.
        steps = F.array(*(F.struct(at.alias("at"), F.lit(n).alias("change")) for at, n in (
            (pickup, 1), (dropoff, -1), *((t.cast("date").cast("timestamp_ntz"), 0) for t in (pickup, dropoff)))))
        part = trips.distinct().where(dropoff > pickup).select(F.lit(service).alias("service"), F.inline(steps))
        changes = part if changes is None else changes.unionByName(part)
    hour = ["service", "day", "hour"]
    instants = (changes.groupBy("service", "at").agg(F.sum("change").alias("change"))
                .withColumns({"day": F.col("at").cast("date"), "hour": F.hour("at")}))
    order = Window.partitionBy("service").orderBy("day", "hour")
    hours = (instants.groupBy(*hour).agg(F.sum("change").alias("net"))
             .withColumns({"after": F.sum("net").over(order), "next_day": F.lead("day").over(order)})
             .withColumn("before", F.col("after") - F.col("net")))
    within = Window.partitionBy(*hour).orderBy("at")
    active = (instants.withColumn("change", F.sum("change").over(within)).join(hours.select(*hour, "before"), hour)
              .select("service", "day", "at", (F.col("before") + F.col("change")).alias("active")))
    quiet = (hours.where((F.col("after") > 0) & (F.datediff("next_day", "day") > 1))
             .select("service", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), "after")
             .select("service", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("after").alias("active")))
    return (active.unionByName(quiet).where("active > 0").groupBy("service", "day")
            .agg(F.max("active").alias("peak_trips"), F.min_by("at", F.struct(-F.col("active"), "at")).alias("peak_at")))


# A peak begins with a pickup or, for trips carried over, at midnight.
PEAK_ACTIVE_TRIPS_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
  FROM (SELECT DISTINCT * FROM yellow_trips) WHERE d > p
  UNION ALL
  SELECT 'green', lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d
  FROM (SELECT DISTINCT * FROM green_trips) WHERE d > p),
instants AS (
  SELECT service, p AS moment FROM trips
  UNION
  SELECT service, m FROM (
    SELECT service, d, unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d, INTERVAL 1 DAY)) AS m FROM trips)
  WHERE m < d),
active AS (
  SELECT i.service, i.moment, count(*) AS n
  FROM instants i JOIN trips t ON t.service = i.service AND t.p <= i.moment AND t.d > i.moment GROUP BY 1, 2)
SELECT service, CAST(moment AS DATE) AS day, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM active GROUP BY 1, 2
"""


def daily_volume_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_volume_alerts({s: tables.read_table(spark, tables_dir, t) for s, t in tables.TRIP_TABLES.items()})


def peak_active_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_active_trips({"yellow": tables.yellow(spark, tables_dir), "green": tables.green(spark, tables_dir)})
