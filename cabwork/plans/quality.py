"""Data-quality jobs over the trip feeds: duplicates, rule checks, unknown zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.schemas import YELLOW_COLUMNS, names
from cabwork.session import output_root
from cabwork.sinks.writers import replace_dataset

YELLOW_NAMES = names(YELLOW_COLUMNS)

# Span of pickup times a clean trip must fall in: [start, end).
SPAN_START = "2019-01-01 00:00:00"
SPAN_END = "2021-08-01 00:00:00"


def dedup_trips(yellow: DataFrame) -> DataFrame:
    """One row per distinct full yellow row with its number of copies.

    A grouping on all columns: the partial aggregate collapses copies inside
    each input split before the shuffle, so a heavily repeated row costs one
    shuffled row per split.
    """
    return yellow.groupBy(*YELLOW_NAMES).agg(F.count(F.lit(1)).alias("copies"))


DEDUP_TRIPS_SQL = f"SELECT {', '.join(YELLOW_NAMES)}, count(*) AS copies FROM yellow_trips GROUP BY ALL"


def dedup_trips_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the de-duplicated yellow table and return it."""
    path = f"{out_root or output_root(spark)}/tables/yellow_trips_dedup"
    replace_dataset(dedup_trips(tables.yellow(spark, tables_dir)), path)
    return spark.read.parquet(path)


def validation_reason(zones: DataFrame, yellow: DataFrame) -> DataFrame:
    """Yellow rows with ``reason``: the first rule broken, or NULL for a clean row."""
    ids = zones.select(F.col("LocationID").alias("_id")).distinct()
    pu = ids.select(F.col("_id").alias("_pu"), F.lit(True).alias("_pu_ok"))
    do = ids.select(F.col("_id").alias("_do"), F.lit(True).alias("_do_ok"))
    rows = (yellow.join(pu, yellow["PULocationID"] == pu["_pu"], "left")
            .join(do, yellow["DOLocationID"] == do["_do"], "left"))
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    start = F.lit(SPAN_START).cast("timestamp_ntz")
    end = F.lit(SPAN_END).cast("timestamp_ntz")
    reason = (F.when(F.col("_pu_ok").isNull() | F.col("_do_ok").isNull(), F.lit("unknown_zone"))
              .when((pickup < start) | (pickup >= end), F.lit("pickup_out_of_span"))
              .when(dropoff.isNull(), F.lit("dropoff_missing"))
              .when(dropoff < pickup, F.lit("dropoff_before_pickup"))
              .when(F.col("trip_distance") < 0, F.lit("negative_distance"))
              .when(F.col("total_amount") < 0, F.lit("negative_total")))
    return rows.select(*YELLOW_NAMES, reason.alias("reason"))


def trip_validation(yellow: DataFrame, zones: DataFrame, clean_path: str,
                    quarantine_path: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reason); return the quarantine."""
    checked = validation_reason(zones, yellow)
    replace_dataset(checked.where(F.col("reason").isNull()).drop("reason"), clean_path)
    replace_dataset(checked.where(F.col("reason").isNotNull()), quarantine_path)
    return yellow.sparkSession.read.parquet(quarantine_path)


TRIP_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT t.*, CASE
      WHEN p.LocationID IS NULL OR d.LocationID IS NULL THEN 'unknown_zone'
      WHEN tpep_pickup_datetime < TIMESTAMP '{SPAN_START}' OR tpep_pickup_datetime >= TIMESTAMP '{SPAN_END}'
        THEN 'pickup_out_of_span'
      WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
      WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
      WHEN trip_distance < 0 THEN 'negative_distance'
      WHEN total_amount < 0 THEN 'negative_total' END AS reason
  FROM yellow_trips t LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
  LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID)
WHERE reason IS NOT NULL
"""


def trip_validation_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or output_root(spark)
    return trip_validation(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir),
                           f"{root}/tables/yellow_trips_clean", f"{root}/quarantine/yellow_trips")


ZONE_ID_COLUMNS = [("yellow_trips", "PULocationID"), ("yellow_trips", "DOLocationID"),
                   ("green_trips", "PULocationID"), ("green_trips", "DOLocationID"),
                   ("fhv_trips", "PUlocationID"), ("fhv_trips", "DOlocationID")]


def unmatched_zone_ids(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Zone id values (NULL included) of each trip column with no zone in the lookup.

    Each column is counted per value first; only the small per-value counts
    meet the lookup in an anti-join.
    """
    ids = zones.select(F.col("LocationID").alias("_id"))
    out = None
    for table, column in ZONE_ID_COLUMNS:
        counts = feeds[table].groupBy(F.col(column).alias("location_id")).agg(
            F.count(F.lit(1)).alias("trip_count"))
        missing = counts.join(ids, counts["location_id"] == ids["_id"], "left_anti")
        part = missing.select(F.lit(table).alias("source_table"), F.lit(column).alias("source_column"),
                              "location_id", "trip_count")
        out = part if out is None else out.unionByName(part)
    return out


UNMATCHED_ZONE_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, '{c}' AS source_column, {c} AS location_id, count(*) AS trip_count
FROM {t} WHERE {c} IS NULL OR {c} NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 3"""
    for t, c in ZONE_ID_COLUMNS)


def unmatched_zone_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = {name: tables.read_table(spark, tables_dir, name)
             for name in ("yellow_trips", "green_trips", "fhv_trips")}
    return unmatched_zone_ids(feeds, tables.zones(spark, tables_dir))
