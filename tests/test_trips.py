"""Trip-volume, tip, destination and route questions against SQL."""

from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans import trips


def test_trips_on_day(spark, tables_dir, compare):
    compare(trips.trips_on_day_job(spark, tables_dir), trips.TRIPS_ON_DAY_SQL)


def test_trips_on_day_empty_day_gives_zero(spark, tables_dir):
    out = trips.trips_on_day_job(spark, tables_dir, day="1990-01-01").collect()
    assert [tuple(r) for r in out] == [(0,)]


def test_trips_on_day_pushes_filter(spark, tables_dir):
    plan = trips.trips_on_day_job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_daily_max_tip_in_order(spark, tables_dir, compare):
    compare(trips.daily_max_tip_job(spark, tables_dir), trips.DAILY_MAX_TIP_SQL, ordered=True)


def test_popular_destinations(spark, tables_dir, compare):
    compare(trips.popular_destinations_job(spark, tables_dir), trips.POPULAR_DESTINATIONS_SQL,
            ordered=True)


def test_popular_destinations_ignores_case(spark, tables_dir, duck):
    name = duck.execute("SELECT Zone FROM taxi_zones WHERE LocationID = 161").fetchone()[0]
    a = trips.popular_destinations_job(spark, tables_dir, zone=name.upper()).collect()
    b = trips.popular_destinations_job(spark, tables_dir, zone=name).collect()
    assert a == b and len(a) > 0


def test_route_avg_amount(spark, tables_dir, compare):
    compare(trips.route_avg_amount_job(spark, tables_dir), trips.ROUTE_AVG_AMOUNT_SQL, ordered=True)


def test_route_avg_amount_broadcasts_zones(spark, tables_dir):
    df = trips.route_avg_amount_job(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_route_label_unknown(spark):
    from cabwork.functions import route_label
    df = spark.createDataFrame([("A", None), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(route_label("a", "b")).collect()]
    assert got == ["A / Unknown", "Unknown / Unknown"]


def test_zone_join_drops_unmatched(spark, tables_dir):
    yellow = tables.yellow(spark, tables_dir)
    zones = tables.zones(spark, tables_dir)
    from cabwork.operators.zones import join_zone_pair
    n = join_zone_pair(yellow, zones).count()
    ids = [r[0] for r in zones.select("LocationID").collect()]
    m = yellow.where(F.col("PULocationID").isin(ids) & F.col("DOLocationID").isin(ids)).count()
    assert n == m
