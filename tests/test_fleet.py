"""Volume alerts, active trips, the load audit and months that become empty."""

from __future__ import annotations

import datetime as dt
import os

from cabwork import tables
from cabwork.plans import fleet, ingest, runs
from cabwork.schemas import GREEN_COLUMNS, names


def test_volume_alerts(spark, tables_dir, compare):
    assert compare(fleet.daily_volume_alerts_job(spark, tables_dir), fleet.DAILY_VOLUME_ALERTS_SQL)


def test_peak_active_trips(spark, tables_dir, compare):
    assert compare(fleet.peak_active_trips_job(spark, tables_dir), fleet.PEAK_ACTIVE_TRIPS_SQL)


def test_a_trip_over_several_days_counts_on_each(spark):
    rows = [(dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 4)), (dt.datetime(2020, 1, 1, 23, 5), None)]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    got = {r.day.day: (r.peak_trips, r.peak_at) for r in fleet.peak_active_trips({"yellow": trips}).collect()}
    assert got == {1: (1, rows[0][0]), 2: (1, dt.datetime(2020, 1, 2)), 3: (1, dt.datetime(2020, 1, 3))}


def test_load_audit_agrees_with_inventory_and_log(spark, tables_dir):
    usable = {r.file_path: r.good_lines * r.accepted for r in
              ingest.landed_file_inventory_job(spark, tables_dir).collect()}
    last = {}
    for r in tables.ingest_runs(spark, tables_dir).where("state = 'success'").collect():
        last[r.file_path] = max(r.started_at, last.get(r.file_path, r.started_at))
    want = {(f, "unusable" if f in usable else "not_landed", 0, t) for f, t in last.items() if not usable.get(f)}
    want |= {(f, "not_loaded", n, None) for f, n in usable.items() if n and f not in last}
    got = [tuple(r) for r in runs.load_audit_job(spark, tables_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_month_landed_again_without_good_line_becomes_empty(spark, scratch):
    # Made-up files: two months, then the first again with a line that does not parse.
    header = ",".join(names(GREEN_COLUMNS))
    good = "2,2020-01-03 10:00:00,2020-01-03 10:10:00,N,1,74,75,1,1.5,8,0,0.5,1,0,,0.3,9.8,1,1,0"

    def load(lines):
        rows = [(f"landing/green/2020/green_tripdata_2020-{m}.csv", n, text) for m, body in lines.items()
                for n, text in enumerate([header, *body], 1)]
        out = os.path.join(scratch, "emptied")
        df = ingest.lake_backfill(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"), "green",
                                  "2020-01", "2020-02", f"{out}/lake", f"{out}/quarantine")
        df.collect()
        return {m: n for m, n in spark.read.parquet(f"{out}/lake").groupBy("month").count().collect()}

    assert load({"01": [good, good], "02": [good]}) == {1: 2, 2: 1}
    assert load({"01": [good.replace("1.5", "abc")]}) == {2: 1}
