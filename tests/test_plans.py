"""Plan shape: no Cartesian products, nested-loop joins or row-at-a-time Python."""

import re

import pytest
from pyspark.sql import functions as F

from cabwork.plans import (approx, bases, flows, ingest, models, quality, runs, staging, summaries,
                           trips, warehouse, zone_activity)

BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")

JOBS = [
    trips.route_avg_amount_job, trips.popular_destinations_job, summaries.daily_trips_by_service_job,
    summaries.payment_mix_monthly_job, zone_activity.borough_flows_job, zone_activity.passenger_count_distribution_job,
    zone_activity.rolling_7day_trips_job, zone_activity.top_routes_per_month_job, zone_activity.zone_monthly_growth_job,
    bases.top_bases_per_month_job, bases.fhv_base_monthly_job, ingest.landed_file_quarantine_job,
    ingest.landed_file_inventory_job, ingest.schema_infer_ddl_job, ingest.zone_snapshot_diff_job,
    ingest.backfill_manifest_job, staging.monthly_zone_revenue_job, staging.tripid_collisions_job,
    quality.unmatched_zone_ids_job, runs.pending_months_job, approx.approx_top_routes_job,
    flows.zone_communities_job, models.fare_anomaly_scores_job, models.zone_demand_forecast_job,
    warehouse.source_table_scan_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_pair_joins(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert not BAD.search(plan), BAD.findall(plan)


def test_landed_parse_does_not_shuffle_lines(spark, tables_dir):
    from cabwork import tables
    from cabwork.sources import landed
    parsed = landed.parse_service(tables.landed_lines(spark, tables_dir), "yellow")
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "StringStartsWith(file_path,landing/yellow/)" in plan


def test_clustered_layout_range_partitions_by_day_key_and_time(spark, tables_dir):
    from cabwork import tables
    laid = warehouse.clustered_layout(tables.fhv(spark, tables_dir), "pickup_datetime", "dispatching_base_num")
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(pickup_date" in plan and "dispatching_base_num" in plan


def test_partitioned_writes_rebalance_by_partition_columns(spark, tables_dir):
    from cabwork import tables
    from cabwork.sinks.writers import rebalanced
    month = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month")
    df = rebalanced(tables.yellow(spark, tables_dir).withColumn("m", month), ["m"])
    assert "RebalancePartitions [m" in df._jdf.queryExecution().optimizedPlan().toString()
