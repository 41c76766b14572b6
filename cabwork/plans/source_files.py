"""From a folder of real CSV files to numbered lines, and from these to one trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.plans.ingest import write_quarantine
from cabwork.sinks.writers import replace_dataset
from cabwork.sources import landed
from cabwork.sources.csv_files import numbered_lines

#: Pickup time, drop-off time, pickup zone and drop-off zone of each service.
FEED_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "fhv": ("pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
}
FEED_NAMES = ("pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid")


def land_source_files(spark: SparkSession, folder: str, lines_path: str) -> DataFrame:
    """Store every line of the files below ``folder`` with its number, as the loaders read them.

    Replaces the table at ``lines_path`` and returns it: ``file_path, line_no, line``.
    """
    lines = numbered_lines(spark, folder)
    replace_dataset(lines, lines_path)
    return spark.read.schema(lines.schema).parquet(lines_path)


def trips_from_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """All good trip lines below ``folder`` as one feed; each file's fields map by its own header.

    Returns ``service, source_file, index``, the times and the zones. ``index`` counts a file's data lines from
    0, bad ones too. The lines are stored in ``landed_lines`` below ``root``, refused files and bad lines in ``quarantine``.
    """
    lines = land_source_files(spark, folder, f"{root}/landed_lines")
    files = landed.landed_files(lines)
    write_quarantine(landed.quarantine(lines, tuple(FEED_COLUMNS)), f"{root}/quarantine")
    out = None
    for service, columns in FEED_COLUMNS.items():
        part = landed.good_rows(landed.parse_service(lines, service, files)).select(
            F.lit(service).alias("service"), F.col("file_path").alias("source_file"), (F.col("line_no") - 2).alias("index"),
            *[F.col(c).alias(name) for c, name in zip(columns, FEED_NAMES)])
        out = part if out is None else out.unionByName(part)
    return out
