"""Every query with stating SQL, over the small tables with nulls, repeated rows and keys."""

import duckdb
import pytest

from cabwork.plans import (bases, models, quality, runs, staging, summaries, trips, warehouse,
                           zone_activity)
from cabwork.streaming import jobs as streams

from conftest import TABLES, assert_rows_equal, data_dir

CASES = [
    (trips.trips_on_day_job, trips.TRIPS_ON_DAY_SQL),
    (trips.daily_max_tip_job, trips.DAILY_MAX_TIP_SQL),
    (trips.popular_destinations_job, trips.POPULAR_DESTINATIONS_SQL),
    (trips.route_avg_amount_job, trips.ROUTE_AVG_AMOUNT_SQL),
    (summaries.monthly_service_summary_job, summaries.MONTHLY_SERVICE_SUMMARY_SQL),
    (summaries.daily_trips_by_service_job, summaries.DAILY_TRIPS_BY_SERVICE_SQL),
    (summaries.fhv_zone_coverage_job, summaries.FHV_ZONE_COVERAGE_SQL),
    (summaries.vendor_monthly_summary_job, summaries.VENDOR_MONTHLY_SUMMARY_SQL),
    (summaries.payment_mix_monthly_job, summaries.PAYMENT_MIX_MONTHLY_SQL),
    (summaries.congestion_surcharge_monthly_job, summaries.CONGESTION_SURCHARGE_MONTHLY_SQL),
    (summaries.tip_rate_by_payment_job, summaries.TIP_RATE_BY_PAYMENT_SQL),
    (zone_activity.hourly_pickups_by_zone_job, zone_activity.HOURLY_PICKUPS_BY_ZONE_SQL),
    (zone_activity.zone_pair_flows_job, zone_activity.ZONE_PAIR_FLOWS_SQL),
    (zone_activity.borough_flows_job, zone_activity.BOROUGH_FLOWS_SQL),
    (zone_activity.airport_trips_daily_job, zone_activity.AIRPORT_TRIPS_DAILY_SQL),
    (zone_activity.zone_monthly_growth_job, zone_activity.ZONE_MONTHLY_GROWTH_SQL),
    (zone_activity.zone_rank_by_borough_job, zone_activity.ZONE_RANK_BY_BOROUGH_SQL),
    (zone_activity.busiest_hour_per_zone_job, zone_activity.BUSIEST_HOUR_PER_ZONE_SQL),
    (zone_activity.passenger_count_distribution_job, zone_activity.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (zone_activity.distance_histogram_job, zone_activity.DISTANCE_HISTOGRAM_SQL),
    (zone_activity.route_duration_stats_job, zone_activity.ROUTE_DURATION_STATS_SQL),
    (zone_activity.rolling_7day_trips_job, zone_activity.ROLLING_7DAY_TRIPS_SQL),
    (zone_activity.top_routes_per_month_job, zone_activity.TOP_ROUTES_PER_MONTH_SQL),
    (zone_activity.service_zone_comparison_job, zone_activity.SERVICE_ZONE_COMPARISON_SQL),
    (bases.distinct_bases_job, bases.DISTINCT_BASES_SQL),
    (bases.base_trips_in_range_job, bases.BASE_TRIPS_IN_RANGE_SQL),
    (bases.fhv_base_monthly_job, bases.FHV_BASE_MONTHLY_SQL),
    (bases.top_bases_per_month_job, bases.TOP_BASES_PER_MONTH_SQL),
    (bases.base_affiliation_mismatch_job, bases.BASE_AFFILIATION_MISMATCH_SQL),
    (staging.fact_trips_job, staging.FACT_TRIPS_SQL),
    (staging.monthly_zone_revenue_job, staging.MONTHLY_ZONE_REVENUE_SQL),
    (staging.tripid_collisions_job, staging.TRIPID_COLLISIONS_SQL),
    (warehouse.external_row_count_job, warehouse.EXTERNAL_ROW_COUNT_SQL),
    (warehouse.partitioned_row_count_job, warehouse.PARTITIONED_ROW_COUNT_SQL),
    (warehouse.source_table_scan_job, warehouse.SOURCE_TABLE_SCAN_SQL),
    (quality.dedup_trips_job, quality.DEDUP_TRIPS_SQL),
    (quality.trip_validation_job, quality.TRIP_VALIDATION_SQL),
    (quality.unmatched_zone_ids_job, quality.UNMATCHED_ZONE_IDS_SQL),
    (runs.ingest_run_status_job, runs.INGEST_RUN_STATUS_SQL),
    (runs.pending_months_job, runs.PENDING_MONTHS_SQL),
    (runs.run_retry_stats_job, runs.RUN_RETRY_STATS_SQL),
    (models.fare_per_mile_fit_job, models.FARE_PER_MILE_FIT_SQL),
    (streams.stream_base_running_totals_job, streams.STREAM_BASE_RUNNING_TOTALS_SQL),
    (streams.stream_run_alerts_job, streams.STREAM_RUN_ALERTS_SQL),
]

ORDERED = {trips.daily_max_tip_job, trips.route_avg_amount_job, trips.popular_destinations_job}


@pytest.fixture(scope="module")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, odd_duck, job, sql, scratch):
    import os
    kwargs = {"out_root": os.path.join(scratch, "odd")} if job.__module__.endswith("jobs") else {}
    got = [tuple(r) for r in job(spark, odd_dir, **kwargs).collect()]
    want = odd_duck.execute(sql).fetchall()
    rel = 1e-6 if job is models.fare_per_mile_fit_job else 1e-9
    assert_rows_equal(got, want, rel=rel, ordered=job in ORDERED)
