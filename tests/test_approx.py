"""Approximate queries and sampling, checked against exact answers within their bounds."""

import math


from cabwork import tables
from cabwork.functions import month_start
from cabwork.plans import approx, warehouse


def test_distinct_bases_within_bound(spark, tables_dir, duck):
    got = {r.month: (r.est_bases, r.trips) for r in approx.approx_distinct_bases_job(spark, tables_dir).collect()}
    want = dict((m, (b, t)) for m, b, t in duck.execute(
        "SELECT CAST(date_trunc('month', pickup_datetime) AS DATE), count(DISTINCT dispatching_base_num), "
        "count(*) FROM fhv_trips GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for m, (est, trips) in got.items():
        exact, n = want[m]
        assert trips == n
        assert abs(est - exact) <= 0.1 * exact


def test_fare_quantiles_rank_bound(spark, tables_dir):
    got = approx.approx_fare_quantiles_job(spark, tables_dir).collect()
    fares = {}
    for r in tables.yellow(spark, tables_dir).select("PULocationID", "fare_amount").collect():
        fares.setdefault(r.PULocationID, []).append(r.fare_amount)
    assert {r.PULocationID for r in got} == set(fares)
    for r in got:
        xs = sorted(v for v in fares[r.PULocationID])
        n = len(xs)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.PULocationID, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_routes_bounds(spark, tables_dir, duck):
    got = {(r.PULocationID, r.DOLocationID): r.est_trips
           for r in approx.approx_top_routes_job(spark, tables_dir).collect()}
    n = duck.execute("SELECT count(*) FROM yellow_trips").fetchone()[0]
    exact = dict(((a, b), c) for a, b, c in duck.execute(
        "SELECT PULocationID, DOLocationID, count(*) FROM yellow_trips GROUP BY 1, 2").fetchall())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_sample_is_repeatable_and_stratified(spark, tables_dir):
    a = approx.stratified_trip_sample_job(spark, tables_dir, seed=7)
    b = approx.stratified_trip_sample_job(spark, tables_dir, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    yellow = tables.yellow(spark, tables_dir)
    assert a.exceptAll(yellow).count() == 0
    per_month = dict(yellow.groupBy(month_start("tpep_pickup_datetime")).count().collect())
    sampled = dict(a.groupBy(month_start("tpep_pickup_datetime")).count().collect())
    for m, n in per_month.items():
        assert abs(sampled.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01) + 2


def test_preview_head(spark, tables_dir):
    rows = warehouse.preview_head_job(spark, tables_dir).collect()
    assert len(rows) == 5
    yellow = tables.yellow(spark, tables_dir)
    assert spark.createDataFrame(rows, yellow.schema).exceptAll(yellow).count() == 0
    assert len(warehouse.preview_head(yellow.limit(3), 5).collect()) == 3
