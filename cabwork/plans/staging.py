"""Staging: the yellow and green feeds conformed to one 22-column typed schema.

Each staged row carries a trip key (MD5 of vendor and pickup time), exact
decimal money columns and a payment label.  Staging is one projection per
feed with no filter and no de-duplication; published as a view, it re-runs
on every read.  ``fact_trips`` unions both feeds and attaches zone names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cabwork import tables
from cabwork.functions import month_start, payment_type_description, to_integer, to_numeric, trip_key
from cabwork.functions.columns import PAYMENT_TYPES
from cabwork.operators.zones import join_zone_pair
from cabwork.schemas import STAGED_COLUMNS, names, struct
from cabwork.sinks.writers import publish_view, replace_table

# Rows a development run of a staging view returns.
TEST_RUN_ROWS = 100

_INTEGER_COLUMNS = {"vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
                    "passenger_count", "trip_type", "payment_type"}

# Source column of each staged column, per feed; None means a constant.
YELLOW_SOURCE = {
    "vendorid": "VendorID", "ratecodeid": "RatecodeID", "pickup_locationid": "PULocationID",
    "dropoff_locationid": "DOLocationID", "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime", "store_and_fwd_flag": "store_and_fwd_flag",
    "passenger_count": "passenger_count", "trip_distance": "trip_distance", "trip_type": None,
    "fare_amount": "fare_amount", "extra": "extra", "mta_tax": "mta_tax", "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount", "ehail_fee": None, "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount", "payment_type": "payment_type",
    "congestion_surcharge": "congestion_surcharge",
}
GREEN_SOURCE = {**YELLOW_SOURCE, "pickup_datetime": "lpep_pickup_datetime",
                "dropoff_datetime": "lpep_dropoff_datetime", "trip_type": "trip_type",
                "ehail_fee": "ehail_fee"}
# Constants for columns a feed lacks: yellow trips are street hails with no e-hail fee.
YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0}


def _integer(df: DataFrame, source: str):
    """Integer value of a source column: integral types keep it, fractions round."""
    if isinstance(df.schema[source].dataType, IntegralType):
        return F.col(source).cast("bigint")
    return to_integer(source)


def stage_trips(trips: DataFrame, source: dict[str, str | None],
                constants: dict[str, int] | None = None, is_test_run: bool = True) -> DataFrame:
    """Conform one feed to the staging schema (see module doc)."""
    constants = constants or {}
    types = dict(STAGED_COLUMNS)
    cols = [trip_key(source["vendorid"], source["pickup_datetime"]).alias("tripid")]
    for name in names(STAGED_COLUMNS)[1:]:
        if name == "payment_type_description":
            cols.append(payment_type_description(_integer(trips, source["payment_type"])).alias(name))
            continue
        src = source.get(name)
        if src is None:
            # nullif keeps the constant but types it nullable, as the other feed's column is
            value = F.lit(constants[name]).cast(types[name])
            cols.append(F.nullif(value, F.lit(None).cast(types[name])).alias(name))
        elif name in _INTEGER_COLUMNS:
            cols.append(_integer(trips, src).alias(name))
        elif types[name].startswith("decimal"):
            cols.append(to_numeric(src).alias(name))
        else:
            cols.append(F.col(src).cast(types[name]).alias(name))
    staged = trips.select(*cols).to(struct(STAGED_COLUMNS))
    return staged.limit(TEST_RUN_ROWS) if is_test_run else staged


def stage_view_sql(table: str, source: dict[str, str | None], constants: dict[str, int] | None = None) -> str:
    """The query of :func:`stage_trips` over all rows of ``table``, as text that a catalog can keep."""
    parts = [f"coalesce(cast({source[c]} AS string), '')" for c in ("vendorid", "pickup_datetime")]
    labels = " ".join(f"WHEN {code} THEN '{text}'" for code, text in PAYMENT_TYPES.items())
    special = {"tripid": f"md5(concat_ws('-', {', '.join(parts)}))",
               "payment_type_description": f"CASE {source['payment_type']} {labels} END"}
    columns = [f"{special.get(name) or f'cast({source[name] or constants[name]} AS {dtype})'} AS {name}"
               for name, dtype in STAGED_COLUMNS]
    return f"SELECT {', '.join(columns)} FROM {table}"


def stage_yellow(yellow: DataFrame, is_test_run: bool = True) -> DataFrame:
    return stage_trips(yellow, YELLOW_SOURCE, YELLOW_CONSTANTS, is_test_run)


def stage_green(green: DataFrame, is_test_run: bool = True) -> DataFrame:
    return stage_trips(green, GREEN_SOURCE, None, is_test_run)


def _staged_sql(table: str, pickup: str, dropoff: str, trip_type: str, ehail: str) -> str:
    money = ", ".join(f"CAST({c} AS DECIMAL(38,9)) AS {c}" for c in
                      ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"))
    return f"""
SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || '-' || coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), ''))
         AS tripid,
       VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
       DOLocationID AS dropoff_locationid, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       {trip_type} AS trip_type, {money}, {ehail} AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
         AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM {table}"""


# Staged rows with the development cap off.
STAGE_YELLOW_ALL_SQL = _staged_sql("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                   "CAST(1 AS BIGINT)", "CAST(0 AS DECIMAL(38,9))")
STAGE_GREEN_ALL_SQL = _staged_sql("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                                  "trip_type", "CAST(ehail_fee AS DECIMAL(38,9))")


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips tagged by service, with zone names attached.

    Both zone ids must match the lookup; the lookup side is broadcast.
    """
    staged = (stage_green(green, is_test_run=False).withColumn("service_type", F.lit("Green"))
              .unionByName(stage_yellow(yellow, is_test_run=False)
                           .withColumn("service_type", F.lit("Yellow"))))
    joined = join_zone_pair(staged, zones, "pickup_locationid", "dropoff_locationid",
                            keep=("Borough", "Zone"))
    return joined.select(*names(STAGED_COLUMNS), "service_type", "pickup_borough", "pickup_zone",
                         "dropoff_borough", "dropoff_zone")


FACT_TRIPS_SQL = f"""
WITH s AS (SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_ALL_SQL})
           UNION ALL SELECT *, 'Yellow' FROM ({STAGE_YELLOW_ALL_SQL}))
SELECT s.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough,
       d.Zone AS dropoff_zone
FROM s JOIN taxi_zones p ON p.LocationID = s.pickup_locationid
JOIN taxi_zones d ON d.LocationID = s.dropoff_locationid
"""


def write_fact_trips(facts: DataFrame, table: str = "fact_trips") -> DataFrame:
    """Write the facts as a table partitioned by pickup month; returns the fact rows."""
    replace_table(facts.withColumn("pickup_month", month_start("pickup_datetime")), table,
                  ["pickup_month"], rebalance=True)
    return facts.sparkSession.table(table).select(*facts.columns)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue components and trip statistics per pickup zone, service and month."""
    return (facts.groupBy("pickup_locationid", "pickup_zone", "service_type",
                          month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tips"),
                 F.sum("total_amount").alias("total"), F.sum("congestion_surcharge").alias("congestion"),
                 F.avg(F.col("passenger_count").cast("double")).alias("avg_passenger_count"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance")))


MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_locationid, pickup_zone, service_type,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
       sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(total_amount) AS total,
       sum(congestion_surcharge) AS congestion, avg(passenger_count) AS avg_passenger_count,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_trip_distance
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3, 4
"""


def tripid_collisions(staged: DataFrame) -> DataFrame:
    """Trip keys on two or more staged rows, split into copies and distinct trips.

    Rows are first collapsed to distinct full rows with their copy counts, so
    a hot key meets the second aggregation as one row per distinct trip.
    """
    distinct = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy("tripid").agg(
        F.min("vendorid").alias("vendorid"), F.min("pickup_datetime").alias("pickup_datetime"),
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("row_count") >= 2)


TRIPID_COLLISIONS_SQL = f"""
WITH d AS (SELECT *, count(*) AS c FROM ({STAGE_YELLOW_ALL_SQL}) s GROUP BY ALL)
SELECT tripid, min(vendorid) AS vendorid, min(pickup_datetime) AS pickup_datetime, sum(c) AS row_count,
       count(*) AS distinct_rows FROM d GROUP BY tripid HAVING sum(c) >= 2
"""


def stage_yellow_job(spark: SparkSession, tables_dir: str, is_test_run: bool = True) -> DataFrame:
    return publish_view(stage_yellow(tables.yellow(spark, tables_dir), is_test_run),
                        "stage_yellow_tripdata")


def stage_green_job(spark: SparkSession, tables_dir: str, is_test_run: bool = True) -> DataFrame:
    return publish_view(stage_green(tables.green(spark, tables_dir), is_test_run),
                        "stage_green_tripdata")


def fact_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = fact_trips(tables.green(spark, tables_dir), tables.yellow(spark, tables_dir),
                       tables.zones(spark, tables_dir))
    return write_fact_trips(facts)


def monthly_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = fact_trips(tables.green(spark, tables_dir), tables.yellow(spark, tables_dir),
                       tables.zones(spark, tables_dir))
    return monthly_zone_revenue(facts)


def tripid_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tripid_collisions(stage_yellow(tables.yellow(spark, tables_dir), is_test_run=False))

