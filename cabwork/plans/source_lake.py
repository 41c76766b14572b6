"""From a list of source files to a lake of typed trips: fetch, convert and publish in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwork.plans.ingest import lake_backfill, zone_snapshot, zone_snapshots
from cabwork.session import fresh_checkpoint_dir
from cabwork.sinks.writers import replace_dataset
from cabwork.sources import landed
from cabwork.sources.csv_files import numbered_lines
from cabwork.sources.remote import fetch_files

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}


def fetch_listed(manifest: DataFrame, landing_dir: str, log_path: str) -> DataFrame:
    """Fetch every listed file once and keep a log of it: ``dest_path, url, path, bytes, status, error``.

    ``manifest`` has ``url`` and ``dest_path``, the file's place below ``landing_dir``. Rows with equal ``dest_path`` are
    copies. A URL that fails is logged with its error and doesn't stop the others.
    """
    spark = manifest.sparkSession
    listed = (manifest.where("dest_path is not null").groupBy("dest_path").agg(F.min("url").alias("url"))
              .select("url", F.concat(F.lit(f"{landing_dir}/"), "dest_path").alias("path")))
    log = fetch_files(listed, record_errors=True)
    replace_dataset(log.withColumn("dest_path", F.regexp_extract("path", r"(landing/.*)$", 1)), log_path)
    return spark.read.parquet(log_path)


def source_to_lake(manifest: DataFrame, root: str) -> DataFrame:
    """Fetch the listed files, convert them and publish them in the lake below ``root``.

    Good lines become rows of ``lake/<service>``, by year and month of the file name; the newest zone lookup
    replaces ``lake/zones``. ``quarantine/<service>`` keeps refused files and bad lines, ``fetch_log`` the URLs that failed.
    A month fetched again is replaced, also by nothing if no line is good; months without a fetched file stay.
    Returns for each month with an accepted file ``service, year, month, files, rows, bad_lines, first_pickup, last_pickup``.
    """
    spark = manifest.sparkSession
    log = fetch_listed(manifest, f"{root}/fetched", f"{root}/fetch_log")
    fetched = log.where("error is null").select(F.col("dest_path").alias("file_path"))
    staged = fresh_checkpoint_dir(spark, "source-lines")
    if fetched.isEmpty():
        lines = spark.createDataFrame([], "file_path string, line_no bigint, line string")
    else:
        lines = numbered_lines(spark, f"{root}/fetched").join(fetched, "file_path", "left_semi")
    lines.write.parquet(staged)
    lines = spark.read.parquet(staged)
    out = None
    for service, pickup in PICKUP.items():
        quarantine = f"{root}/quarantine/{service}"
        rows = lake_backfill(lines, service, "0001-01", "9999-12", f"{root}/lake/{service}", quarantine)
        files = (landed.landed_files(lines).where((F.col("service") == service) & F.col("refusal").isNull())
                 .groupBy("service", "year", "month").agg(F.count("*").alias("files")))
        year, month = landed.name_year_month(F.col("file_path"))
        bad = (spark.read.parquet(quarantine).where("line_no is not null").groupBy(year.alias("year"), month.alias("month"))
               .agg(F.count("*").alias("bad_lines")))
        good = rows.groupBy("year", "month").agg(F.count("*").alias("rows"), F.min(pickup).alias("first_pickup"),
                                                 F.max(pickup).alias("last_pickup"))
        part = files.join(good, ["year", "month"], "left").join(bad, ["year", "month"], "left").select(
            "service", "year", "month", "files", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "bad_lines")),
            "first_pickup", "last_pickup")
        out = part if out is None else out.unionByName(part)
    if not zone_snapshots(lines).isEmpty():
        zone_snapshot(lines, f"{root}/lake/zones")
    return out
