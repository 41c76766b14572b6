"""Warehouse tables: external tables, day-partitioned clustered copies, sources.

* An external table is a catalog entry over files that stay where they are;
  dropping it keeps the files.
* A partitioned, clustered copy is written partitioned by pickup day with
  rows range-partitioned and sorted by (day, cluster key, pickup time), so
  each day's files hold a base's (or zone's) rows together and Parquet
  row-group statistics let filters on the key skip data.  The pickup time in
  the range key lets one hot (day, key) pair spread over several tasks.
* A logical source name (``source.table``) resolves to a stored table, as
  staging models read their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans.staging import GREEN_SOURCE, YELLOW_CONSTANTS, YELLOW_SOURCE, stage_view_sql
from cabwork.schemas import PICKUP_COLUMN
from cabwork.sinks.writers import ensure_database, replace_table, table_files


def register_external_table(spark: SparkSession, table: str, path: str,
                            fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Create or replace an external table over ``path``; files are not copied."""
    ensure_database(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = "".join(f", '{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE {table} USING {fmt} OPTIONS ('path' '{path}'{opts})")
    if spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = '# Partition Information'").count():
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def register_source(spark: SparkSession, source: str, table: str, path: str) -> DataFrame:
    """Make ``source.table`` resolve to the stored table at ``path``."""
    return register_external_table(spark, f"{source}.{table}", path)


def source_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a stored table through its logical source name."""
    return spark.table(f"`{source}`.`{table}`")


def clustered_layout(df: DataFrame, ts_col: str, cluster_col: str,
                     date_col: str = "pickup_date") -> DataFrame:
    """``df`` plus ``date_col``, range-partitioned and sorted by (day, key, time)."""
    rows = df.withColumn(date_col, F.col(ts_col).cast("date"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(n, F.col(date_col), F.col(cluster_col), F.col(ts_col))
            .sortWithinPartitions(date_col, cluster_col, ts_col))


def partitioned_clustered_copy(df: DataFrame, ts_col: str, cluster_col: str, table: str,
                               date_col: str = "pickup_date") -> DataFrame:
    """Create or replace ``table``: ``df`` plus ``date_col``, partitioned by day, clustered."""
    spark = df.sparkSession
    rows = df.withColumn(date_col, F.col(ts_col).cast("date"))
    replace_table(clustered_layout(df, ts_col, cluster_col, date_col), table, [date_col])
    return spark.table(table).select(*rows.columns)


FHV_EXTERNAL_TABLE = "trips_data_all.external_fhv_tripdata_parquet"
FHV_COUNTED_TABLE = "trips_data_all.fhv_tripdata_counted"
FHV_PARTITIONED_TABLE = "trips_data_all.fhv_tripdata_partitioned_clustered"
GREEN_PARTITIONED_TABLE = "trips_data_all.green_tripdata_partitioned_clustered"


def external_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the for-hire files seen through an external table."""
    ext = register_external_table(spark, FHV_EXTERNAL_TABLE, tables.table_path(tables_dir, "fhv_trips"))
    return ext.agg(F.count(F.lit(1)).alias("row_count"))


EXTERNAL_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM fhv_trips"


def fhv_partitioned_clustered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-partitioned, base-clustered copy of the for-hire trips, built from the external table."""
    ext = register_external_table(spark, FHV_EXTERNAL_TABLE, tables.table_path(tables_dir, "fhv_trips"))
    return partitioned_clustered_copy(ext, "pickup_datetime", "dispatching_base_num",
                                      FHV_PARTITIONED_TABLE)


FHV_PARTITIONED_CLUSTERED_SQL = "SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips"


def partitioned_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the partitioned copy; equals the external table's count."""
    copy = partitioned_clustered_copy(tables.fhv(spark, tables_dir), "pickup_datetime", "dispatching_base_num",
                                      FHV_COUNTED_TABLE)
    return copy.agg(F.count(F.lit(1)).alias("row_count"))


PARTITIONED_ROW_COUNT_SQL = EXTERNAL_ROW_COUNT_SQL


def green_partitioned_clustered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-partitioned green copy clustered by pickup zone, registered as staging.green_tripdata."""
    copy = partitioned_clustered_copy(tables.green(spark, tables_dir), "lpep_pickup_datetime",
                                      "PULocationID", GREEN_PARTITIONED_TABLE)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {GREEN_PARTITIONED_TABLE}").where(
        F.col("col_name") == "Location").select("data_type").first()[0]
    ensure_database(spark, "staging.x")
    spark.sql("DROP TABLE IF EXISTS staging.green_tripdata")
    spark.sql(f"CREATE TABLE staging.green_tripdata USING parquet LOCATION '{location}'")
    spark.sql("ALTER TABLE staging.green_tripdata RECOVER PARTITIONS")
    return copy


GREEN_PARTITIONED_CLUSTERED_SQL = (
    "SELECT *, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips")


def source_table_scan_job(spark: SparkSession, tables_dir: str, source: str = "staging",
                          table: str = "green_tripdata") -> DataFrame:
    """Every row of the green trips, read through the logical source name."""
    register_source(spark, source, table, tables.table_path(tables_dir, "green_trips"))
    return source_table(spark, source, table)


SOURCE_TABLE_SCAN_SQL = "SELECT * FROM green_trips"


def preview_head(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, for inspection."""
    return df.limit(n)


def preview_head_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return preview_head(tables.yellow(spark, tables_dir), n)


WAREHOUSE_TABLES = {"yellow": "default.yellow_tripdata", "green": "default.green_tripdata"}
WAREHOUSE_VIEWS = {"yellow": "default.stage_yellow_tripdata", "green": "default.stage_green_tripdata"}


def open_warehouse(spark: SparkSession) -> None:
    """Make the warehouse's tables and staging views readable by name.

    A shared catalog already knows them. One that lives in the session learns
    of the tables from their folders.
    """
    for table in WAREHOUSE_TABLES.values():
        if not spark.catalog.tableExists(table):
            register_external_table(spark, table, table_files(spark, table))
    queries = {"yellow": stage_view_sql(WAREHOUSE_TABLES["yellow"], YELLOW_SOURCE, YELLOW_CONSTANTS),
               "green": stage_view_sql(WAREHOUSE_TABLES["green"], GREEN_SOURCE)}
    for service, view in WAREHOUSE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {queries[service]}")


def build_warehouse(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Replace both taxi tables, partitioned by pickup day, and the staging views over them.

    Returns each relation's row count and exact sum of total amounts, read back by name.
    """
    spark = yellow.sparkSession
    for service, trips in (("yellow", yellow), ("green", green)):
        rows = trips.withColumn("pickup_date", F.col(PICKUP_COLUMN[service]).cast("date"))
        replace_table(rows, WAREHOUSE_TABLES[service], ["pickup_date"], rebalance=True)
    open_warehouse(spark)
    out = None
    for kind, relations in (("table", WAREHOUSE_TABLES), ("view", WAREHOUSE_VIEWS)):
        for name in relations.values():
            part = spark.table(name).agg(
                F.lit(name.split(".")[1]).alias("relation"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count"),
                F.sum(F.col("total_amount").cast("decimal(38,9)")).cast("decimal(38,9)").alias("total_amount"))
            out = part if out is None else out.unionByName(part)
    return out


def warehouse_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir))


WAREHOUSE_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{relation}' AS relation, '{kind}' AS kind, count(*) AS row_count, "
    f"sum(CAST(total_amount AS DECIMAL(38,9))) AS total_amount FROM {table}"
    for relation, kind, table in (
        ("yellow_tripdata", "table", "yellow_trips"), ("green_tripdata", "table", "green_trips"),
        ("stage_yellow_tripdata", "view", "yellow_trips"), ("stage_green_tripdata", "view", "green_trips")))
