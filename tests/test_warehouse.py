"""Staging, warehouse copies, quality checks and run-log queries against SQL."""

import os

import pytest
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans import quality, runs, staging, warehouse
from cabwork.schemas import STAGED_COLUMNS
from conftest import assert_rows_equal

CASES = [
    (warehouse.external_row_count_job, warehouse.EXTERNAL_ROW_COUNT_SQL),
    (warehouse.fhv_partitioned_clustered_job, warehouse.FHV_PARTITIONED_CLUSTERED_SQL),
    (warehouse.partitioned_row_count_job, warehouse.PARTITIONED_ROW_COUNT_SQL),
    (warehouse.green_partitioned_clustered_job, warehouse.GREEN_PARTITIONED_CLUSTERED_SQL),
    (warehouse.source_table_scan_job, warehouse.SOURCE_TABLE_SCAN_SQL),
    (staging.fact_trips_job, staging.FACT_TRIPS_SQL),
    (staging.monthly_zone_revenue_job, staging.MONTHLY_ZONE_REVENUE_SQL),
    (staging.tripid_collisions_job, staging.TRIPID_COLLISIONS_SQL),
    (quality.dedup_trips_job, quality.DEDUP_TRIPS_SQL),
    (quality.trip_validation_job, quality.TRIP_VALIDATION_SQL),
    (quality.unmatched_zone_ids_job, quality.UNMATCHED_ZONE_IDS_SQL),
    (runs.ingest_run_status_job, runs.INGEST_RUN_STATUS_SQL),
    (runs.pending_months_job, runs.PENDING_MONTHS_SQL),
    (runs.run_retry_stats_job, runs.RUN_RETRY_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, compare, job, sql):
    compare(job(spark, tables_dir), sql)


@pytest.mark.parametrize("name,sql", [("yellow", staging.STAGE_YELLOW_ALL_SQL),
                                      ("green", staging.STAGE_GREEN_ALL_SQL)])
def test_staging_all_rows(spark, tables_dir, compare, name, sql):
    df = getattr(staging, f"stage_{name}_job")(spark, tables_dir, is_test_run=False)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == STAGED_COLUMNS
    compare(df, sql)


def test_staging_test_run_caps_rows(spark, tables_dir):
    y = staging.stage_yellow_job(spark, tables_dir)
    g = staging.stage_green_job(spark, tables_dir)
    assert y.count() == 100 and g.count() == 100
    assert y.schema == g.schema
    assert spark.table("stage_yellow_tripdata").count() == 100


def test_trip_key_text(spark):
    import datetime as dt
    import hashlib
    from cabwork.functions import trip_key
    rows = [(1, dt.datetime(2021, 1, 1, 0, 0, 5)), (None, dt.datetime(2021, 1, 1, 0, 0, 5, 500000)),
            (2, None)]
    df = spark.createDataFrame(rows, "v bigint, t timestamp_ntz")
    got = [r[0] for r in df.select(trip_key("v", "t")).collect()]
    texts = ["1-2021-01-01 00:00:05", "-2021-01-01 00:00:05.5", "2-"]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]


def test_external_table_drop_keeps_files(spark, tables_dir):
    warehouse.external_row_count_job(spark, tables_dir).collect()
    spark.sql(f"DROP TABLE {warehouse.FHV_EXTERNAL_TABLE}")
    assert os.path.exists(tables.table_path(tables_dir, "fhv_trips"))


def test_partitioned_copy_prunes_days(spark, tables_dir):
    warehouse.fhv_partitioned_clustered_job(spark, tables_dir)
    df = spark.table(warehouse.FHV_PARTITIONED_TABLE).where(
        F.col("pickup_date").between("2019-01-01", "2019-03-31")
        & F.col("dispatching_base_num").isin("B00987", "B02060", "B02279"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "PushedFilters: [In(dispatching_base_num" in plan


def test_partitioned_copy_files_are_sorted_by_base(spark, tables_dir):
    warehouse.fhv_partitioned_clustered_job(spark, tables_dir)
    df = spark.table(warehouse.FHV_PARTITIONED_TABLE).withColumn("f", F.input_file_name())
    rows = df.select("f", "dispatching_base_num").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append(r.dispatching_base_num)
    for bases in by_file.values():
        keyed = [("" if b is None else b) for b in bases]
        nulls_first = [b for b in bases if b is None] + sorted(b for b in bases if b is not None)
        assert bases == nulls_first or keyed == sorted(keyed)


def test_green_source_registered(spark, tables_dir):
    warehouse.green_partitioned_clustered_job(spark, tables_dir)
    assert spark.table("staging.green_tripdata").count() == tables.green(spark, tables_dir).count()


def test_validation_law(spark, tables_dir):
    checked = quality.validation_reason(tables.zones(spark, tables_dir), tables.yellow(spark, tables_dir))
    clean = checked.where("reason IS NULL").drop("reason")
    bad = checked.where("reason IS NOT NULL").drop("reason")
    assert clean.unionByName(bad).exceptAll(tables.yellow(spark, tables_dir)).count() == 0
    assert clean.count() + bad.count() == tables.yellow(spark, tables_dir).count()


def test_partitioned_count_equals_external_count(spark, tables_dir):
    ext = warehouse.external_row_count_job(spark, tables_dir).first()[0]
    part = warehouse.partitioned_row_count_job(spark, tables_dir).first()[0]
    assert ext == part == tables.fhv(spark, tables_dir).count()


def test_global_shares_sum_to_one(spark):
    from cabwork.operators.shares import with_share
    # made-up counts for the test
    df = spark.createDataFrame([("a", 1), ("b", 3), (None, 4)], "k string, n long")
    got = {r.k: r.share for r in with_share(df, "n").collect()}
    assert got == {"a": 0.125, "b": 0.375, None: 0.5}


def test_warehouse_reads_by_name_again(spark, tables_dir):
    week = "{} >= TIMESTAMP_NTZ'2020-01-01' AND {} < TIMESTAMP_NTZ'2020-01-08'"
    yellow = tables.yellow(spark, tables_dir).where(week.replace("{}", "tpep_pickup_datetime"))
    green = tables.green(spark, tables_dir).where(week.replace("{}", "lpep_pickup_datetime"))
    for _ in range(2):
        got = {r.relation: (r.row_count, r.total_amount) for r in warehouse.build_warehouse(yellow, green).collect()}
    assert got["yellow_tripdata"] == got["stage_yellow_tripdata"] and got["yellow_tripdata"][0] == yellow.count()
    assert got["green_tripdata"] == got["stage_green_tripdata"] and got["green_tripdata"][0] == green.count()
    for name in warehouse.WAREHOUSE_VIEWS.values():
        spark.sql(f"DROP VIEW {name}")
    for name in warehouse.WAREHOUSE_TABLES.values():
        spark.sql(f"DROP TABLE {name}")  # the catalog of a new session may know none of them
    warehouse.open_warehouse(spark)
    for name, staged in (("yellow", staging.stage_yellow(yellow, False)), ("green", staging.stage_green(green, False))):
        view = spark.table(warehouse.WAREHOUSE_VIEWS[name])
        assert view.dtypes == staged.dtypes
        assert_rows_equal(view.collect(), staged.collect())
