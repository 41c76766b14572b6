"""Trip-volume, tip, destination and route questions over yellow trips.

These are the four questions asked of one month of yellow trips once it is
loaded: trips on a day, the largest tip per day, the most popular
destinations from a zone on a day, and the routes with the highest mean
fare total.  Dates and zone names are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions import day_start, route_label
from cabwork.operators.zones import join_zone, join_zone_pair


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_range(ts_col: str, first: str | dt.date, last: str | dt.date | None = None):
    """Predicate: ``ts_col`` falls on a calendar day in [first, last], whole days.

    Written as a half-open timestamp range so the Parquet scan receives it as
    pushed filters and can skip row groups by their min/max statistics.
    """
    start = _day(first)
    stop = _day(last or first) + dt.timedelta(days=1)
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(stop, dt.time())).cast("timestamp_ntz")
    return (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)


def trips_on_day(yellow: DataFrame, day: str | dt.date = "2021-01-15") -> DataFrame:
    """Number of yellow trips picked up on ``day`` (0 when there are none)."""
    return (yellow.where(day_range("tpep_pickup_datetime", day))
            .agg(F.count(F.lit(1)).alias("trip_count")))


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2021-01-15'
"""


def daily_max_tip(yellow: DataFrame) -> DataFrame:
    """Largest tip per pickup day, largest first (NULL maxima first)."""
    out = (yellow.groupBy(day_start("tpep_pickup_datetime").alias("day"))
           .agg(F.max("tip_amount").alias("max_tip")))
    return out.orderBy(F.col("max_tip").desc_nulls_first(), F.col("day").asc())


DAILY_MAX_TIP_SQL = """
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, max(tip_amount) AS max_tip
FROM yellow_trips GROUP BY 1 ORDER BY max_tip DESC NULLS FIRST, day
"""


def popular_destinations(yellow: DataFrame, zones: DataFrame, zone: str,
                         day: str | dt.date = "2021-01-14") -> DataFrame:
    """Drop-off zone names ranked by trips from zone ``zone`` on ``day``.

    The pickup zone matches by name ignoring case, so every id carrying that
    name counts; drop-off ids sharing a name merge into one row.
    """
    pickup_ids = (zones.where(F.lower(F.col("Zone")) == F.lower(F.lit(zone)))
                  .select(F.col("LocationID").alias("_pickup_id")))
    trips = yellow.where(day_range("tpep_pickup_datetime", day)).select("PULocationID", "DOLocationID")
    trips = trips.join(pickup_ids, trips["PULocationID"] == pickup_ids["_pickup_id"], "left_semi")
    trips = join_zone(trips, zones, "DOLocationID", "dropoff")
    out = trips.groupBy("dropoff_zone").agg(F.count(F.lit(1)).alias("trip_count"))
    return out.orderBy(F.col("trip_count").desc(), F.col("dropoff_zone").asc_nulls_first())


def popular_destinations_sql(zone: str, day: str = "2021-01-14") -> str:
    """SQL stating :func:`popular_destinations` for one zone name and day."""
    name = zone.replace("'", "''")
    return f"""
SELECT d."Zone" AS dropoff_zone, count(*) AS trip_count
FROM yellow_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
WHERE lower(p."Zone") = lower('{name}') AND CAST(t.tpep_pickup_datetime AS DATE) = DATE '{day}'
GROUP BY 1 ORDER BY trip_count DESC, dropoff_zone ASC NULLS FIRST
"""


POPULAR_DESTINATIONS_SQL = """
SELECT d."Zone" AS dropoff_zone, count(*) AS trip_count
FROM yellow_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
WHERE lower(p."Zone") = lower((SELECT "Zone" FROM taxi_zones WHERE LocationID = 161))
  AND CAST(t.tpep_pickup_datetime AS DATE) = DATE '2021-01-14'
GROUP BY 1 ORDER BY trip_count DESC, dropoff_zone ASC NULLS FIRST
"""


def route_avg_amount(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Directed zone-name routes ranked by mean total amount.

    Both ids must match a zone; ids sharing a name merge; a NULL name is its
    own group and is shown as 'Unknown' in ``route``.
    """
    trips = yellow.select("PULocationID", "DOLocationID", "total_amount")
    trips = join_zone_pair(trips, zones)
    out = (trips.groupBy("pickup_zone", "dropoff_zone")
           .agg(F.avg("total_amount").alias("avg_total_amount"))
           .select("pickup_zone", "dropoff_zone",
                   route_label("pickup_zone", "dropoff_zone").alias("route"),
                   "avg_total_amount"))
    return out.orderBy(F.col("avg_total_amount").desc_nulls_first(),
                       F.col("pickup_zone").asc_nulls_first(),
                       F.col("dropoff_zone").asc_nulls_first())


ROUTE_AVG_AMOUNT_SQL = """
SELECT p."Zone" AS pickup_zone, d."Zone" AS dropoff_zone,
       coalesce(p."Zone", 'Unknown') || ' / ' || coalesce(d."Zone", 'Unknown') AS route,
       avg(t.total_amount) AS avg_total_amount
FROM yellow_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
GROUP BY 1, 2
ORDER BY avg_total_amount DESC NULLS FIRST, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST
"""

# The pickup zone the destination ranking is asked about when none is given:
# the name of zone 161, the busiest pickup zone of the yellow feed.
DEFAULT_DESTINATION_ZONE_ID = 161


def trips_on_day_job(spark: SparkSession, tables_dir: str, day: str = "2021-01-15") -> DataFrame:
    return trips_on_day(tables.yellow(spark, tables_dir), day)


def daily_max_tip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_max_tip(tables.yellow(spark, tables_dir))


def popular_destinations_job(spark: SparkSession, tables_dir: str, zone: str | None = None,
                             day: str = "2021-01-14") -> DataFrame:
    """Destination ranking; without ``zone`` it asks about the busiest pickup zone.

    The default name is looked up with a one-row filter on the zone table.
    """
    zones = tables.zones(spark, tables_dir)
    if zone is None:
        row = zones.where(F.col("LocationID") == DEFAULT_DESTINATION_ZONE_ID).select("Zone").first()
        zone = row["Zone"] if row and row["Zone"] is not None else ""
    return popular_destinations(tables.yellow(spark, tables_dir), zones, zone, day)


def route_avg_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_avg_amount(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))

