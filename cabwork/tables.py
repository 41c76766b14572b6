"""Reading the stored tables a job works on.

Tables live as ``<tables_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so each query's projection and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "green_trips")


def fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fhv_trips")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_runs")
