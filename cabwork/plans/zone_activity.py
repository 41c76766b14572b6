"""Pickups, flows, routes and rankings per zone of the yellow feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions import month_start
from cabwork.operators.shares import top_k_per_group, with_share
from cabwork.operators.zones import join_zone_pair

_PU = "PULocationID"
_DO = "DOLocationID"
_PICKUP = "tpep_pickup_datetime"
_DROPOFF = "tpep_dropoff_datetime"


def trip_minutes(pickup: str = _PICKUP, dropoff: str = _DROPOFF):
    """Drop-off minus pickup in minutes (NULL without a drop-off)."""
    return F.timestamp_diff("MICROSECOND", F.col(pickup), F.col(dropoff)) / F.lit(60_000_000.0)


_MINUTES_SQL = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0"


def hourly_pickups_by_zone(yellow: DataFrame) -> DataFrame:
    """Yellow pickups per zone id, day and hour of day."""
    return (yellow.groupBy(_PU, F.col(_PICKUP).cast("date").alias("day"),
                           F.hour(_PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


HOURLY_PICKUPS_BY_ZONE_SQL = """
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2, 3
"""


def zone_pair_flows(yellow: DataFrame) -> DataFrame:
    """Trips, mean distance and mean duration per directed zone id pair."""
    return (yellow.groupBy(_PU, _DO)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg(trip_minutes()).alias("avg_minutes")))


ZONE_PAIR_FLOWS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_distance) AS avg_distance,
       avg({_MINUTES_SQL}) AS avg_minutes
FROM yellow_trips GROUP BY 1, 2
"""


def borough_flows(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs with each pair's share."""
    trips = join_zone_pair(yellow.select(_PU, _DO), zones, keep=("Borough",))
    counts = trips.groupBy("pickup_borough", "dropoff_borough").agg(F.count(F.lit(1)).alias("trips"))
    return with_share(counts, "trips")


BOROUGH_FLOWS_SQL = """
WITH c AS (SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips
           FROM yellow_trips t JOIN taxi_zones p ON p.LocationID = t.PULocationID
           JOIN taxi_zones d ON d.LocationID = t.DOLocationID GROUP BY 1, 2)
SELECT pickup_borough, dropoff_borough, trips, trips / sum(trips) OVER () AS share FROM c
"""

# Zone ids of the airports: the default set the airport report watches.
AIRPORT_ZONE_IDS = (1, 132, 138)


def airport_trips_daily(yellow: DataFrame, airport_ids=AIRPORT_ZONE_IDS) -> DataFrame:
    """Per pickup date, trips starting or ending at an airport and their mean total."""
    ids = [int(i) for i in airport_ids]
    at_pickup = F.col(_PU).isin(ids)
    at_dropoff = F.col(_DO).isin(ids)
    return (yellow.where(at_pickup | at_dropoff)
            .groupBy(F.col(_PICKUP).cast("date").alias("day"))
            .agg(F.count_if(at_pickup).alias("pickups"),
                 F.count_if(at_dropoff).alias("dropoffs"),
                 F.avg("total_amount").alias("avg_total")))


AIRPORT_TRIPS_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day,
       count(*) FILTER (WHERE PULocationID IN (1, 132, 138)) AS pickups,
       count(*) FILTER (WHERE DOLocationID IN (1, 132, 138)) AS dropoffs,
       avg(total_amount) AS avg_total
FROM yellow_trips WHERE PULocationID IN (1, 132, 138) OR DOLocationID IN (1, 132, 138)
GROUP BY 1
"""


def zone_monthly_growth(yellow: DataFrame) -> DataFrame:
    """Monthly pickups per zone with the change from the previous calendar month.

    The previous month is found by joining the monthly counts to themselves
    shifted by one month, so a gap month gives NULL rather than an older row.
    """
    counts = (yellow.groupBy(_PU, month_start(_PICKUP).alias("month"))
              .agg(F.count(F.lit(1)).alias("trips")))
    prev = counts.select(F.col(_PU), F.add_months("month", 1).alias("month"),
                         F.col("trips").alias("prev_trips"))
    out = counts.join(prev, on=[_PU, "month"], how="left")
    change = 100 * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")
    return out.select(_PU, "month", "trips", "prev_trips", change.alias("change_pct"))


ZONE_MONTHLY_GROWTH_SQL = """
WITH c AS (SELECT PULocationID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
                  count(*) AS trips FROM yellow_trips GROUP BY 1, 2)
SELECT c.PULocationID, c.month, c.trips, p.trips AS prev_trips,
       100.0 * (c.trips - p.trips) / p.trips AS change_pct
FROM c LEFT JOIN c p ON p.PULocationID = c.PULocationID AND p.month + INTERVAL 1 MONTH = c.month
"""


def zone_rank_by_borough(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zones ranked within their borough by trips (ties share a rank).

    Trips are counted per zone id first; the rank window then sees one row
    per zone, never the trips themselves.
    """
    counts = yellow.groupBy(_PU).agg(F.count(F.lit(1)).alias("trips"))
    ranked = counts.join(zones.select("LocationID", "Borough", "Zone"),
                         counts[_PU] == zones["LocationID"], "inner")
    w = Window.partitionBy("Borough").orderBy(F.col("trips").desc())
    return ranked.select("LocationID", "Borough", "Zone", "trips",
                         F.rank().over(w).cast("int").alias("rank"))


ZONE_RANK_BY_BOROUGH_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT z.LocationID, z.Borough, z.Zone, c.trips,
       CAST(rank() OVER (PARTITION BY z.Borough ORDER BY c.trips DESC) AS INTEGER) AS rank
FROM c JOIN taxi_zones z ON z.LocationID = c.PULocationID
"""


def busiest_hour_per_zone(yellow: DataFrame) -> DataFrame:
    """For each pickup zone id, its busiest hour of day (ties to the smaller hour)."""
    hours = (yellow.groupBy(_PU, F.hour(_PICKUP).alias("hour"))
             .agg(F.count(F.lit(1)).alias("trips")))
    best = (hours.groupBy(_PU)
            .agg(F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
                 F.sum("trips").alias("total")))
    return best.select(_PU, (-F.col("best.neg_hour")).cast("int").alias("hour"),
                       F.col("best.trips").alias("trips"),
                       (F.col("best.trips") / F.col("total")).alias("share"))


BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
           FROM yellow_trips GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS rn,
             sum(trips) OVER (PARTITION BY PULocationID) AS total FROM h)
SELECT PULocationID, hour, trips, trips / total AS share FROM r WHERE rn = 1
"""


def passenger_count_distribution(yellow: DataFrame) -> DataFrame:
    """Yellow trips per recorded passenger count, with the share of all trips."""
    counts = yellow.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return with_share(counts, "trips")


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM yellow_trips GROUP BY 1
"""


def distance_bucket(c: str = "trip_distance"):
    """One-mile bucket: -1 below zero, floor for 0-50, 50 for 50 and above."""
    d = F.col(c)
    return (F.when(d < 0, F.lit(-1)).when(d < 50, F.floor(d)).when(d >= 50, F.lit(50))
            .cast("int"))


def distance_histogram(yellow: DataFrame) -> DataFrame:
    """Yellow trips and mean fare per one-mile distance bucket."""
    return (yellow.groupBy(distance_bucket().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")))


DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance < 50 THEN floor(trip_distance)
                 WHEN trip_distance >= 50 THEN 50 END AS INTEGER) AS bucket,
       count(*) AS trips, avg(fare_amount) AS avg_fare
FROM yellow_trips GROUP BY 1
"""


def route_duration_stats(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Duration statistics per zone-name route over trips with a clean duration."""
    clean = yellow.where(F.col(_DROPOFF).isNotNull() & (F.col(_DROPOFF) >= F.col(_PICKUP)))
    trips = join_zone_pair(clean.select(_PU, _DO, trip_minutes().alias("minutes")), zones)
    return (trips.groupBy("pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"), F.min("minutes").alias("min_minutes"),
                 F.max("minutes").alias("max_minutes"), F.avg("minutes").alias("avg_minutes")))


ROUTE_DURATION_STATS_SQL = f"""
SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone, count(*) AS trips,
       min({_MINUTES_SQL}) AS min_minutes, max({_MINUTES_SQL}) AS max_minutes,
       avg({_MINUTES_SQL}) AS avg_minutes
FROM yellow_trips t JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
GROUP BY 1, 2
"""


def rolling_7day_trips(yellow: DataFrame) -> DataFrame:
    """Daily trips with the trailing seven-calendar-day average.

    Each day's count is spread to the seven days whose window contains it and
    summed there, which keeps the work a distributed aggregation instead of a
    window over the whole calendar in one task.
    """
    daily = (yellow.groupBy(F.col(_PICKUP).cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("trips")))
    spread = (daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"), "day", "trips")
              .groupBy(F.date_add("day", F.col("offset")).alias("day"))
              .agg(F.sum("trips").alias("week_trips")))
    return (daily.join(spread, on="day", how="inner")
            .select("day", "trips", (F.col("week_trips") / F.lit(7.0)).alias("avg_7d")))


ROLLING_7DAY_TRIPS_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT a.day, a.trips, sum(b.trips) / 7.0 AS avg_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day GROUP BY a.day, a.trips
"""


def top_routes_per_month(yellow: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most travelled directed zone-id routes of each pickup month."""
    counts = (yellow.groupBy(month_start(_PICKUP).alias("month"), _PU, _DO)
              .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("trips").desc(), F.col(_PU).asc_nulls_first(), F.col(_DO).asc_nulls_first()]
    top = top_k_per_group(counts, ["month"], order, k)
    return top.select("month", F.col("rank").cast("int").alias("rank"), _PU, _DO, "trips")


TOP_ROUTES_PER_MONTH_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, PULocationID,
                  DOLocationID, count(*) AS trips FROM yellow_trips GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID, DOLocationID) AS rank
      FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM r WHERE rank <= 5
"""


def service_zone_comparison(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Pickups per zone id side by side for the three feeds (0 where none)."""
    ids = (yellow.select(F.col(_PU).alias("location_id"), F.lit("yellow").alias("service"))
           .unionByName(green.select(F.col(_PU).alias("location_id"), F.lit("green").alias("service")))
           .unionByName(fhv.select(F.col("PUlocationID").alias("location_id"),
                                   F.lit("fhv").alias("service")))
           .where(F.col("location_id").isNotNull()))
    return (ids.groupBy("location_id")
            .agg(*[F.count_if(F.col("service") == s).alias(s) for s in ("yellow", "green", "fhv")]))


SERVICE_ZONE_COMPARISON_SQL = """
SELECT location_id, count(*) FILTER (WHERE s = 'yellow') AS yellow,
       count(*) FILTER (WHERE s = 'green') AS green, count(*) FILTER (WHERE s = 'fhv') AS fhv
FROM (SELECT PULocationID AS location_id, 'yellow' AS s FROM yellow_trips
      UNION ALL SELECT PULocationID, 'green' FROM green_trips
      UNION ALL SELECT PUlocationID, 'fhv' FROM fhv_trips)
WHERE location_id IS NOT NULL GROUP BY 1
"""


def hourly_pickups_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_pickups_by_zone(tables.yellow(spark, tables_dir))


def zone_pair_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_flows(tables.yellow(spark, tables_dir))


def borough_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_flows(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def airport_trips_daily_job(spark: SparkSession, tables_dir: str,
                            airport_ids=AIRPORT_ZONE_IDS) -> DataFrame:
    return airport_trips_daily(tables.yellow(spark, tables_dir), airport_ids)


def zone_monthly_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_monthly_growth(tables.yellow(spark, tables_dir))


def zone_rank_by_borough_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_rank_by_borough(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def busiest_hour_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hour_per_zone(tables.yellow(spark, tables_dir))


def passenger_count_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_count_distribution(tables.yellow(spark, tables_dir))


def distance_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_histogram(tables.yellow(spark, tables_dir))


def route_duration_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_duration_stats(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def rolling_7day_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_trips(tables.yellow(spark, tables_dir))


def top_routes_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes_per_month(tables.yellow(spark, tables_dir))


def service_zone_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_zone_comparison(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir),
                                   tables.fhv(spark, tables_dir))
