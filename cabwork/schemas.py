"""Column lists and types of the trip feeds, the zone lookup and staging.

Each feed is declared once, as (name, Spark SQL type) pairs in source order,
so readers never depend on type inference and every writer emits the same
schema for every month.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Yellow taxi trips, 18 columns in source order.
YELLOW_COLUMNS = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green taxi trips, 20 columns in source order.
GREEN_COLUMNS = [
    ("VendorID", "bigint"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

# For-hire vehicle trips, 7 columns in source order.
FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropOff_datetime", "timestamp_ntz"),
    ("PUlocationID", "bigint"),
    ("DOlocationID", "bigint"),
    ("SR_Flag", "bigint"),
    ("Affiliated_base_number", "string"),
]

# Zone lookup, 4 columns.
ZONE_COLUMNS = [
    ("LocationID", "bigint"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
]

SERVICE_COLUMNS = {
    "yellow": YELLOW_COLUMNS,
    "green": GREEN_COLUMNS,
    "fhv": FHV_COLUMNS,
    "zones": ZONE_COLUMNS,
}

# Pickup time column of each trip feed.
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
}

DROPOFF_COLUMN = {
    "yellow": "tpep_dropoff_datetime",
    "green": "lpep_dropoff_datetime",
    "fhv": "dropOff_datetime",
}

# Conformed staging schema shared by the yellow and green staging views.
STAGED_COLUMNS = [
    ("tripid", "string"),
    ("vendorid", "bigint"),
    ("ratecodeid", "bigint"),
    ("pickup_locationid", "bigint"),
    ("dropoff_locationid", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "bigint"),
    ("trip_distance", "decimal(38,9)"),
    ("trip_type", "bigint"),
    ("fare_amount", "decimal(38,9)"),
    ("extra", "decimal(38,9)"),
    ("mta_tax", "decimal(38,9)"),
    ("tip_amount", "decimal(38,9)"),
    ("tolls_amount", "decimal(38,9)"),
    ("ehail_fee", "decimal(38,9)"),
    ("improvement_surcharge", "decimal(38,9)"),
    ("total_amount", "decimal(38,9)"),
    ("payment_type", "bigint"),
    ("payment_type_description", "string"),
    ("congestion_surcharge", "decimal(38,9)"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """DDL text for a column list, usable as a reader schema."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def struct(columns: list[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(ddl(columns))


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]
