"""Summaries, zone activity and base questions against SQL over the same tables."""

import pytest

from cabwork.plans import bases, summaries, zone_activity

CASES = [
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
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, compare, job, sql):
    compare(job(spark, tables_dir), sql)


def test_top_k_splits_large_groups(spark):
    from pyspark.sql import functions as F
    from cabwork.operators.shares import top_k_per_group
    rows = [(g, i, (i * 37) % 101) for g in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 4, splits=7)
    got = sorted((r["g"], r["rank"], r["i"]) for r in got.collect())
    want = []
    for g in range(3):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ranked)]
    assert got == sorted(want)


def test_rolling_average_counts_gap_days_as_zero(spark):
    import datetime as dt
    from cabwork.schemas import YELLOW_COLUMNS, ddl
    base = [None] * 18
    rows = []
    for day, n in ((1, 7), (3, 14), (20, 7)):
        r = list(base)
        r[1] = dt.datetime(2020, 1, day, 10)
        rows += [tuple(r)] * n
    df = spark.createDataFrame(rows, ddl(YELLOW_COLUMNS))
    got = {r["day"].day: (r["trips"], r["avg_7d"]) for r in zone_activity.rolling_7day_trips(df).collect()}
    assert got == {1: (7, 1.0), 3: (14, 3.0), 20: (7, 1.0)}
