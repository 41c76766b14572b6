"""Streaming jobs: final results equal batch answers, across batches and restarts."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.schemas import YELLOW_COLUMNS, names
from cabwork.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.fixture()
def split_dir(spark, tables_dir, scratch):
    """The yellow and for-hire tables copied as several files, to stream in pieces."""
    def make(name, parts):
        d = os.path.join(scratch, f"split-{uuid.uuid4().hex}")
        df = tables.read_table(spark, tables_dir, name)
        df.repartition(parts).write.parquet(os.path.join(d, "all"))
        return d
    return make


def test_hourly_counts_equal_batch(spark, tables_dir, scratch, compare):
    out = jobs.stream_hourly_zone_counts_job(spark, tables_dir, out_root=os.path.join(scratch, "s1"))
    compare(out, """SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start, PULocationID,
                    count(*) AS trips FROM yellow_trips GROUP BY 1, 2""")


def test_hourly_counts_restart_without_double_count(spark, tables_dir, scratch, split_dir):
    d = split_dir("yellow_trips", 4)
    src = os.path.join(d, "all")
    schema = tables.yellow(spark, tables_dir).schema
    out = os.path.join(scratch, f"hz-{uuid.uuid4().hex}")
    ckpt = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        jobs._run_complete(jobs.hourly_zone_counts(stream), out, ckpt)
    got = spark.read.parquet(out)
    batch = (tables.yellow(spark, tables_dir).groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"),
                                                      "PULocationID").count()
             .select(F.col("w.start"), "PULocationID", "count"))
    assert _rows(got) == _rows(batch)


def test_dedup_stream_across_batches_and_restart(spark, tables_dir, scratch, split_dir):
    d = split_dir("yellow_trips", 5)
    src = os.path.join(d, "all")
    schema = tables.yellow(spark, tables_dir).schema
    out = os.path.join(scratch, f"dd-{uuid.uuid4().hex}")
    ckpt = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
        jobs._run_append(jobs.dedup_stream(stream, names(YELLOW_COLUMNS)), out, ckpt)
    got = spark.read.parquet(out).select(*names(YELLOW_COLUMNS))
    assert _rows(got) == _rows(tables.yellow(spark, tables_dir).distinct())


def test_dedup_job(spark, tables_dir, scratch):
    out = jobs.stream_dedup_trips_job(spark, tables_dir, out_root=os.path.join(scratch, "s2"))
    assert _rows(out) == _rows(tables.yellow(spark, tables_dir).distinct())


def test_base_running_totals(spark, tables_dir, scratch, compare):
    out = jobs.stream_base_running_totals_job(spark, tables_dir, out_root=os.path.join(scratch, "s3"))
    compare(out, """SELECT dispatching_base_num, count(*) AS trips, max(pickup_datetime) AS last_pickup
                    FROM fhv_trips GROUP BY 1""")


def test_replaced_table_is_read_afresh(spark, tmp_path):
    # Trips made up for this test.
    table, schema = tmp_path / "fhv_trips.parquet", "dispatching_base_num string, pickup_datetime timestamp_ntz"

    def totals(mode, *bases):
        rows = spark.createDataFrame([(b, None) for b in bases], schema)
        rows.coalesce(1).write.mode(mode).parquet(str(table))
        return {r[0]: r[1] for r in jobs.stream_base_running_totals_job(spark, str(tmp_path), str(tmp_path / "out")).collect()}

    assert totals("overwrite", "B1", "B1", "B2") == {"B1": 2, "B2": 1}
    assert totals("append", "B1") == {"B1": 3, "B2": 1}
    assert totals("overwrite", "B3", "B1") == {"B3": 1, "B1": 1}


def test_run_alerts(spark, tables_dir, scratch, compare):
    out = jobs.stream_run_alerts_job(spark, tables_dir, out_root=os.path.join(scratch, "s4"))
    compare(out, """WITH r AS (SELECT DISTINCT * FROM ingest_runs)
        SELECT file_path, count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS failed_tries,
               max(CASE WHEN state IN ('failed', 'up_for_retry') THEN started_at END) AS last_failure
        FROM r GROUP BY 1
        HAVING count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) >= 3
           AND count(*) FILTER (WHERE state = 'success' AND http_status = 200) = 0""")


def test_run_alerts_on_made_up_log(spark, scratch):
    import datetime as dt
    # a made-up run log for the test: one file failing three times (one record replayed)
    t = dt.datetime(2021, 1, 1)
    rows = [(1, "a", "failed", 200, t), (2, "a", "up_for_retry", 200, t + dt.timedelta(hours=1)),
            (2, "a", "up_for_retry", 200, t + dt.timedelta(hours=1)), (3, "a", "failed", 404, t + dt.timedelta(hours=2)),
            (4, "b", "failed", 200, t), (5, "b", "failed", 200, t), (6, "b", "failed", 200, t),
            (7, "b", "success", 200, t)]
    df = spark.createDataFrame(rows, "run_id long, file_path string, state string, http_status int, "
                                     "started_at timestamp_ntz")
    got = [tuple(r) for r in jobs.run_alerts(df).collect()]
    assert got == [("a", 3, t + dt.timedelta(hours=2))]


def test_late_drop_runs(spark, tables_dir, scratch):
    out = jobs.stream_late_trip_drop_job(spark, tables_dir, out_root=os.path.join(scratch, "s5"))
    assert out.columns == ["window_start", "PULocationID", "trips"]
    assert out.count() > 0


def test_dedup_within_watermark(spark, tables_dir, scratch, split_dir):
    d = split_dir("yellow_trips", 3)
    src = os.path.join(d, "all")
    schema = tables.yellow(spark, tables_dir).schema
    out = os.path.join(scratch, f"dw-{uuid.uuid4().hex}")
    ckpt = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    rows = jobs.dedup_stream(stream, names(YELLOW_COLUMNS), "tpep_pickup_datetime", "1000000 days")
    jobs._run_append(rows, out, ckpt)
    got = spark.read.parquet(out).select(*names(YELLOW_COLUMNS))
    assert _rows(got) == _rows(tables.yellow(spark, tables_dir).distinct())


def test_late_drop_ignores_future_dates(spark, scratch):
    # Arrivals made up for this test, one file each, in this order.
    arrivals = [["2021-01-01 10:00", "2086-01-01 00:00"], ["2021-01-01 13:30"], ["2021-01-01 13:40"],
                ["2021-01-01 10:30", "2021-01-01 12:10"], ["2021-01-01 20:00"]]
    folder = Path(scratch) / f"arrivals-{uuid.uuid4().hex}"
    for n, times in enumerate(arrivals):
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.lit(7).cast("long").alias("PULocationID"))
        rows.coalesce(1).write.parquet(str(folder / f"n{n}"))
        for file in (folder / f"n{n}").glob("*.parquet"):
            os.utime(file, (1_600_000_000 + 60 * n,) * 2)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "n*"))
    out, state = str(folder / "out"), str(folder / "state")
    jobs._run_append(jobs.late_dropping_hourly_counts(stream), out, state)
    got = {str(r.window_start)[11:16]: r.trips for r in spark.read.parquet(out).collect()}
    # Spark drops rows by the watermark that the batch before last set: 11:30 when 10:30 arrives. The last hour stays open.
    assert got == {"10:00": 1, "12:00": 1, "13:00": 2}


def test_small_landed_files_share_a_batch(spark, scratch):
    root = os.path.join(scratch, f"landed-{uuid.uuid4().hex}")
    header = ",".join(names(YELLOW_COLUMNS))
    # Made-up trips, one in each file.
    trip = "1,2019-0{0}-05 10:00:00,2019-0{0}-05 10:10:00,1,1.5,1,N,10,20,1,8.0,0.5,0.5,1.0,0.0,0.3,10.3,2.5"
    for month in range(1, 7):
        path = f"landing/yellow/2019/yellow_tripdata_2019-0{month}.csv"
        rows = [(path, 1, header), (path, 2, trip.format(month))]
        (spark.createDataFrame(rows, "file_path string, line_no long, line string").coalesce(1)
         .write.mode("append").parquet(f"{root}/landing"))
    got = jobs.incremental_ingest(spark, f"{root}/landing", f"{root}/lake", f"{root}/bad", f"{root}/checkpoint")
    assert sorted(r.month for r in got.collect()) == [1, 2, 3, 4, 5, 6]
    assert spark.read.parquet(f"{root}/lake").select("load_batch").distinct().count() == 1
