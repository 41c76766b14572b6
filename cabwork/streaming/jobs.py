"""Streaming jobs: hourly zone counts, late-row dropping, de-duplication,
running base totals, load alerts and incremental loading of landed files.

Every job keeps its progress in a checkpoint under the session's shared
checkpoint folder, so a stopped or failed run resumes where it left off.
Sinks are chosen so a replayed micro-batch cannot double count:

* complete-mode aggregates are written whole by each batch (a replay
  rewrites the same table);
* append-mode rows go to the file sink, whose commit log is exactly-once;
* incremental loads write each batch into its own ``load_batch`` partition
  with dynamic overwrite, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.functions.columns import instant_as_ntz, ntz_as_instant
from cabwork.schemas import YELLOW_COLUMNS, names
from cabwork.session import checkpoint_root, output_root
from cabwork.sinks.versions import read_if_present
from cabwork.sinks.writers import append_dataset, replace_dataset, write_partitions
from cabwork.sources import landed

# The file source skips files much older than the newest one; late files count here.
ANY_AGE = "36500d"

LANDED_LINES_DDL = "file_path string, line_no bigint, line string"


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files (``<tables_dir>/<name>.parquet``)."""
    schema = tables.read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path matches a single file and a folder of part files alike.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def stream_result_path(spark: SparkSession, job: str, tables_dir: str, table: str, out_root: str | None = None) -> str:
    """Result folder of one streaming job over one stored table.

    Keyed by the input so that a stream over other tables never continues
    another input's state or result. The files of the table are noted at each
    run: while they all stay, the next run continues with the new ones; once
    one of them is gone or replaced, it starts afresh in a new folder.
    """
    key = hashlib.sha1(f"{tables_dir.rstrip('/')}/{table}".encode()).hexdigest()[:12]
    base = f"{out_root or output_root(spark)}/streams/{job}/{key}"
    columns = ["path", "modificationTime", "length"]
    present = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
               .load(tables.table_path(tables_dir, table)).select(*columns))
    noted = read_if_present(spark, f"{base}/inputs", "run int, path string, modificationTime timestamp, length long")
    run = noted.agg(F.max("run")).first()[0] or 0
    current = noted.where(F.col("run") == run).select(*columns)
    if not run or not current.join(present, columns, "left_anti").isEmpty():
        run, current = run + 1, current.limit(0)
    new = present.join(current, columns, "left_anti")
    if not new.isEmpty():
        append_dataset(new.select(F.lit(run).alias("run"), *columns), f"{base}/inputs")
    return f"{base}/run-{run}"


def stream_checkpoint(spark: SparkSession, job: str, result_path: str) -> str:
    """Checkpoint folder of one job writing to ``result_path`` (stable across restarts)."""
    key = hashlib.sha1(result_path.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{job}-{key}"


def _run_complete(agg: DataFrame, result_path: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate to the end of its input, rewriting the result per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_dataset(batch, result_path)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _run_append(rows: DataFrame, result_path: str, checkpoint: str,
                partition_cols: list[str] | None = None) -> None:
    """Run an append-mode stream into the exactly-once Parquet file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", result_path))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.trigger(availableNow=True).start().awaitTermination()


def _read_result(spark: SparkSession, result_path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(result_path)


# hourly counts ---------------------------------------------------------------

def hourly_zone_counts(stream: DataFrame, pickup: str = "tpep_pickup_datetime",
                       zone: str = "PULocationID") -> DataFrame:
    """Trips per clock hour and pickup zone; every row counts, however late."""
    return (stream.groupBy(F.window(pickup, "1 hour").alias("w"), zone)
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").alias("window_start"), zone, "trips"))


def late_dropping_hourly_counts(stream: DataFrame, delay: str = "2 hours",
                                pickup: str = "tpep_pickup_datetime",
                                zone: str = "PULocationID") -> DataFrame:
    """Hourly counts that ignore rows older than the watermark (max pickup seen - ``delay``).

    A window is emitted once the watermark passes its end; rows arriving for
    a window already closed are dropped.  Event time is the wall-clock pickup
    mapped to an instant, as watermarks require zoned timestamps.  A pickup
    dated in the future is an error: it is left out and moves no watermark.
    """
    return (stream.withColumn("_event", ntz_as_instant(pickup))
            .where(F.col("_event") <= F.current_timestamp()).withWatermark("_event", delay)
            .groupBy(F.window("_event", "1 hour").alias("w"), zone)
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(instant_as_ntz("w.start").alias("window_start"), zone, "trips"))


def stream_hourly_zone_counts_job(spark: SparkSession, tables_dir: str,
                                  out_root: str | None = None) -> DataFrame:
    path = stream_result_path(spark, "hourly_zone_counts", tables_dir, "yellow_trips", out_root)
    agg = hourly_zone_counts(table_stream(spark, tables_dir, "yellow_trips"))
    _run_complete(agg, path, stream_checkpoint(spark, "hourly_zone_counts", path))
    return _read_result(spark, path)


def stream_late_trip_drop_job(spark: SparkSession, tables_dir: str,
                              out_root: str | None = None) -> DataFrame:
    path = stream_result_path(spark, "late_trip_drop", tables_dir, "yellow_trips", out_root)
    rows = late_dropping_hourly_counts(table_stream(spark, tables_dir, "yellow_trips"))
    _run_append(rows, path, stream_checkpoint(spark, "late_trip_drop", path))
    return _read_result(spark, path, "window_start timestamp_ntz, PULocationID bigint, trips bigint")


# de-duplication ----------------------------------------------------------------

def dedup_stream(stream: DataFrame, columns: list[str] | None = None,
                 event_time: str | None = None, within: str | None = None) -> DataFrame:
    """Each distinct full row once, whatever batch its copies arrive in.

    The seen rows live in the streaming state store (kept in the
    checkpoint), so copies arriving after a restart are still dropped.  By
    default every distinct row stays in the state, which is exact.  Given
    ``event_time`` and ``within`` (for example ``"2 hours"``), a row is only
    remembered until the watermark passes it, which bounds the state when
    re-deliveries are known to arrive close to their original.
    """
    columns = columns or stream.columns
    if event_time and within:
        keyed = stream.withColumn("_event", ntz_as_instant(event_time)).withWatermark("_event", within)
        return keyed.dropDuplicatesWithinWatermark(columns).drop("_event")
    return stream.dropDuplicates(columns)


def stream_dedup_trips_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    path = stream_result_path(spark, "yellow_dedup", tables_dir, "yellow_trips", out_root)
    rows = dedup_stream(table_stream(spark, tables_dir, "yellow_trips"), names(YELLOW_COLUMNS))
    _run_append(rows, path, stream_checkpoint(spark, "yellow_dedup", path))
    return _read_result(spark, path).select(*names(YELLOW_COLUMNS))


# running totals and alerts -------------------------------------------------------

def base_running_totals(stream: DataFrame) -> DataFrame:
    """Trips and latest pickup per dispatching base (NULL its own row)."""
    return (stream.groupBy("dispatching_base_num")
            .agg(F.count(F.lit(1)).alias("trips"), F.max("pickup_datetime").alias("last_pickup")))


def stream_base_running_totals_job(spark: SparkSession, tables_dir: str,
                                   out_root: str | None = None) -> DataFrame:
    path = stream_result_path(spark, "base_running_totals", tables_dir, "fhv_trips", out_root)
    _run_complete(base_running_totals(table_stream(spark, tables_dir, "fhv_trips")), path,
                  stream_checkpoint(spark, "base_running_totals", path))
    return _read_result(spark, path)


FAILED_STATES = ["failed", "up_for_retry"]


def run_alerts(stream: DataFrame, min_failures: int = 3) -> DataFrame:
    """Files with at least ``min_failures`` failed tries and no successful load."""
    runs = stream.dropDuplicates(["run_id"])
    failed = F.col("state").isin(FAILED_STATES)
    loaded = (F.col("state") == "success") & (F.col("http_status") == 200)
    per_file = runs.groupBy("file_path").agg(
        F.count_if(failed).alias("failed_tries"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_failure"),
        F.count_if(loaded).alias("_loads"))
    return (per_file.where((F.col("failed_tries") >= min_failures) & (F.col("_loads") == 0))
            .select("file_path", "failed_tries", "last_failure"))


def stream_run_alerts_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    path = stream_result_path(spark, "run_alerts", tables_dir, "ingest_runs", out_root)
    _run_complete(run_alerts(table_stream(spark, tables_dir, "ingest_runs")), path,
                  stream_checkpoint(spark, "run_alerts", path))
    return _read_result(spark, path, "file_path string, failed_tries bigint, last_failure timestamp_ntz")


# incremental loading of landed files ---------------------------------------------

#: Size of the landed files that one batch loads.
BATCH_BYTES = 256 << 20


def load_landed_batch(batch: DataFrame, batch_id: int, lake_path: str, quarantine_path: str,
                      service: str = "yellow") -> None:
    """Parse one batch of landed files and add it to the lake and the quarantine.

    Rows go to partitions (year, month, load_batch=batch_id) with dynamic
    overwrite: a replayed batch replaces exactly its own earlier output.
    """
    batch = batch.where(F.col("file_path").startswith(f"landing/{service}/")).persist()
    try:
        files = landed.landed_files(batch)
        parsed = landed.parse_service(batch, service, files)
        good = (landed.good_rows(parsed).select(*names(YELLOW_COLUMNS), "year", "month")
                .withColumn("load_batch", F.lit(batch_id).cast("bigint")))
        write_partitions(good, lake_path, ["year", "month", "load_batch"])
        bad = (landed.refused_files(files).unionByName(landed.bad_lines(parsed))
               .withColumn("load_batch", F.lit(batch_id).cast("bigint")))
        write_partitions(bad, quarantine_path, ["load_batch"])
    finally:
        batch.unpersist()


def incremental_ingest(spark: SparkSession, landing_dir: str, lake_path: str, quarantine_path: str,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the landed files not loaded before into the lake; return the lake rows.

    ``landing_dir`` holds landed files as Parquet files of
    ``(file_path, line_no, line)`` rows, each landed file wholly inside one
    Parquet file.  The stream's checkpoint records every file taken, so a
    restart continues with the files that arrived since.  A batch takes files
    up to ``BATCH_BYTES``, or ``max_files_per_trigger`` of them if given, so that
    many small files don't each pay for a batch.
    """
    checkpoint = checkpoint or stream_checkpoint(spark, "incremental_ingest", lake_path)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (spark.readStream.schema(LANDED_LINES_DDL)
              .option("maxFileAge", ANY_AGE)
              .option(*limit).parquet(landing_dir))
    query = (stream.writeStream
             .foreachBatch(lambda b, i: load_landed_batch(b, i, lake_path, quarantine_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    lake = spark.read.schema(
        f"{', '.join(f'`{c}` {t}' for c, t in YELLOW_COLUMNS)}, year int, month int, load_batch bigint"
    ).parquet(lake_path)
    return lake.select(*names(YELLOW_COLUMNS), "year", "month")


# SQL stating the final results of the streams over the whole table.
STREAM_HOURLY_ZONE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start, PULocationID, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2
"""
STREAM_DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"
STREAM_BASE_RUNNING_TOTALS_SQL = """
SELECT dispatching_base_num, count(*) AS trips, max(pickup_datetime) AS last_pickup FROM fhv_trips GROUP BY 1
"""
STREAM_RUN_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ingest_runs)
SELECT file_path, count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS failed_tries,
       max(CASE WHEN state IN ('failed', 'up_for_retry') THEN started_at END) AS last_failure
FROM r GROUP BY 1
HAVING count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) >= 3
   AND count(*) FILTER (WHERE state = 'success' AND http_status = 200) = 0
"""
