"""Jobs that run again: in a new session, over other splits, over late or odd input."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans import approx, runs
from cabwork.sources.landed import split_fields
from cabwork.streaming.jobs import table_stream

WRITE_TABLES = """
import sys
from pyspark.sql import functions as F
from cabwork.plans.warehouse import partitioned_clustered_copy
from cabwork.session import build_session
from cabwork.sinks.writers import append_table, create_empty_table
spark = build_session("rerun", "local[2]", {"spark.sql.warehouse.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
rows = spark.range(20).select("id", F.timestamp_seconds(F.col("id") * 30000).alias("picked_up"))
create_empty_table(rows, "trips.plain")
append_table(rows, "trips.plain")
copy = partitioned_clustered_copy(rows, "picked_up", "id", "trips.by_day")
print("rows", spark.table("trips.plain").count(), copy.count())
"""


def test_tables_are_replaced_in_a_new_session(tmp_path):
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", WRITE_TABLES, str(tmp_path)], capture_output=True, text=True,
                             env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, cwd=tmp_path)
        assert "rows 20 20" in run.stdout, run.stderr[-3000:]


def test_sample_does_not_depend_on_splits(spark, tables_dir):
    def sample():
        return sorted(map(str, approx.stratified_trip_sample_job(spark, tables_dir, fraction=0.1).collect()))

    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sample() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_with_many_quoted_fields(spark):
    line = ",".join(['"a,b"'] * 100_000)
    fields = spark.createDataFrame([(line,), ('x,"1,2",',)], "line string").select(split_fields(F.col("line"))).collect()
    assert len(fields[0][0]) == 100_000 and set(fields[0][0]) == {'"a,b"'}
    assert fields[1][0] == ["x", '"1,2"', ""]


def test_stream_reads_table_folders_and_old_files(spark, tables_dir, tmp_path):
    folder = tmp_path / "fhv_trips.parquet"
    tables.fhv(spark, tables_dir).limit(30).repartition(3).write.parquet(str(folder))
    oldest = sorted(folder.glob("part-*"))[0]
    os.utime(oldest, (1, 1))
    query = (table_stream(spark, str(tmp_path), "fhv_trips", 1).writeStream.format("memory").queryName("old_files")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("old_files").count() == 30


def test_pending_months_names_failures(spark):
    # Run records made up for this test.
    rows = [(1, "yellow", "2019-01-01 06:00:00", "success", 200), (2, "yellow", "2019-02-01 00:00:00", "success", None)]
    log = spark.createDataFrame(rows, "run_id long, service string, logical_date string, state string, http_status int")
    log = log.withColumn("logical_date", F.col("logical_date").cast("timestamp_ntz"))
    got = runs.pending_months(log, "2019-01", "2019-03", ("yellow",)).orderBy("month").collect()
    assert [(str(r["month"]), r["reason"]) for r in got] == [("2019-02-01", "failed"), ("2019-03-01", "never_tried")]
