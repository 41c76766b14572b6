"""Writing results so that reruns are safe.

* Lake writes overwrite only the partitions present in the new rows
  (dynamic partition overwrite), so loading a month again replaces that month
  and leaves every other month as it was.
* Table replacement writes a new version of the whole table beside the old one
  and then switches the name to it, so a load that fails leaves the old rows
  readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.session import output_root
from cabwork.sinks.versions import current_folders, next_load, switch


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace, under ``path``, only the partitions the rows of ``df`` fall in."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_dataset(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace the whole dataset at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_dataset(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def ensure_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def table_root(spark: SparkSession, table: str) -> str:
    """Folder of a table's versions, the same in every session."""
    return f"{output_root(spark)}/tables/{table.replace('.', '/')}"


def table_files(spark: SparkSession, table: str) -> str:
    """Folder of a table's newest complete version.

    A catalog kept in memory forgets its tables when a session ends; the next
    session finds them here.
    """
    return current_folders(spark, table_root(spark, table))[""]


def replace_table(df: DataFrame, table: str, partition_cols: list[str] | None = None,
                  rebalance: bool = False) -> None:
    """Replace a catalog table's schema and rows.

    The rows are written as a table of another name, which takes the name
    ``table`` once it is complete. Until then readers find the old rows, also
    if the write fails. ``df`` may read the old table.

    With ``rebalance`` the rows are first redistributed by the partition
    columns (the ``REBALANCE`` hint): each partition value is written by few
    tasks, so it gets few files, and adaptive execution splits a skewed
    value into several right-sized files instead of one huge one.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    if partition_cols and rebalance:
        df = rebalanced(df, partition_cols)
    root = table_root(spark, table)
    number, folder = next_load(spark, root)
    complete = f"{table}_{folder.split('=')[1]}"
    writer = df.write.option("path", f"{root}/data/{folder}")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.saveAsTable(complete)
    switch(spark.range(1).select(F.lit("").alias("partition"), F.lit(folder).alias("folder")), root, number)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {complete} RENAME TO {table}")


def rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` redistributed by its output partition columns before a write."""
    return df.hint("rebalance", *partition_cols)


def create_empty_table(df: DataFrame, table: str) -> None:
    """Recreate ``table`` with the schema of ``df`` and no rows."""
    replace_table(df.limit(0), table)


def append_table(df: DataFrame, table: str) -> None:
    """Append the rows of ``df`` to ``table`` in one write job."""
    df.write.mode("append").saveAsTable(table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view; reading it re-runs the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
