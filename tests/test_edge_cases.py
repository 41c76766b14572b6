"""Small hand-made inputs with known answers for the trip and base questions.

All rows are made up for the test.
"""

import datetime as dt
import hashlib

import pytest

from cabwork.functions import payment_type_description, trip_key
from cabwork.plans import bases, trips, warehouse
from cabwork.schemas import FHV_COLUMNS, YELLOW_COLUMNS, ZONE_COLUMNS, ddl

T = dt.datetime.fromisoformat


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "North", "Central Park", None), (2, "North", "Harbor", None), (3, "South", "Harbor", None),
            (4, "South", "Airport", None), (5, None, None, None)]
    return spark.createDataFrame(rows, ddl(ZONE_COLUMNS))


@pytest.fixture(scope="module")
def yellow(spark):
    cols = [c for c, _ in YELLOW_COLUMNS]
    given = [
        (1, "2021-01-14 08:00:00", "2021-01-14 08:10:00", 1, 2, 1, 2.00, 10.00),
        (1, "2021-01-14 08:00:00", "2021-01-14 08:20:00", 1, 3, 2, 0.00, 20.00),
        (2, "2021-01-14 23:59:59", "2021-01-15 00:15:00", 1, 4, 3, 5.50, 40.00),
        (None, "2021-01-15 00:00:00", "2021-01-15 00:30:00", 4, 5, None, 1.00, 90.00),
        (2, "2021-01-15 23:59:59", "2021-01-16 00:05:00", 2, 99, 4, 9.25, 500.00),
        (1, "2021-01-16 00:00:00", "2021-01-16 00:09:00", 2, 1, 7, None, -5.00),
        (2, "2020-12-31 22:00:00", "2020-12-31 22:30:00", 4, 1, 6, 3.00, 30.00),
    ]
    rows = []
    for v, pu, do, pul, dol, pay, tip, total in given:
        r = dict.fromkeys(cols)
        r.update(VendorID=v, tpep_pickup_datetime=T(pu), tpep_dropoff_datetime=T(do), PULocationID=pul,
                 DOLocationID=dol, payment_type=pay, tip_amount=tip, total_amount=total)
        rows.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(rows, ddl(YELLOW_COLUMNS))


@pytest.fixture(scope="module")
def fhv(spark):
    given = [("B00987", "2019-01-01 00:00:00"), ("B02060", "2019-03-31 23:59:59"),
             ("B02279", "2019-04-01 00:00:00"), ("b00987", "2019-02-10 12:00:00"),
             (None, "2019-02-11 12:00:00"), ("B00987", "2019-02-11 13:00:00")]
    rows = [(b, T(t), None, None, None, None, None) for b, t in given]
    return spark.createDataFrame(rows, ddl(FHV_COLUMNS))


def test_trips_on_day_both_ends(yellow):
    assert trips.trips_on_day(yellow, "2021-01-15").first()[0] == 2


def test_daily_max_tip_null_first(yellow):
    got = [(r.day.date().isoformat(), r.max_tip) for r in trips.daily_max_tip(yellow).collect()]
    assert got == [("2021-01-16", None), ("2021-01-15", 9.25), ("2021-01-14", 5.5), ("2020-12-31", 3.0)]


def test_popular_destinations_case_and_names(yellow, zones):
    got = [tuple(r) for r in trips.popular_destinations(yellow, zones, "central park", "2021-01-14").collect()]
    assert got == [("Harbor", 2), ("Airport", 1)]


def test_route_avg_amount_labels(yellow, zones):
    got = [(r.route, r.avg_total_amount) for r in trips.route_avg_amount(yellow, zones).collect()]
    assert got == [("Airport / Unknown", 90.0), ("Central Park / Airport", 40.0),
                   ("Airport / Central Park", 30.0), ("Central Park / Harbor", 15.0),
                   ("Harbor / Central Park", -5.0)]


def test_payment_labels(yellow):
    got = [r[0] for r in yellow.select(payment_type_description("payment_type")).collect()]
    assert got == ["Credit card", "Cash", "No charge", None, "Dispute", None, "Voided trip"]


def test_trip_keys_collide_and_null_vendor(yellow):
    keys = [r[0] for r in yellow.select(trip_key("VendorID", "tpep_pickup_datetime")).collect()]
    assert len(keys) == 7 and len(set(keys)) == 6
    assert keys[3] == hashlib.md5(b"-2021-01-15 00:00:00").hexdigest()


def test_distinct_bases_case_matters(fhv):
    assert bases.distinct_bases(fhv).first()[0] == 4


def test_base_trips_last_day_included(fhv):
    assert bases.base_trips_in_range(fhv, ("B00987", "B02060", "B02279"),
                                     "2019-01-01", "2019-03-31").first()[0] == 3


def test_partitioned_copy_keeps_rows(spark, fhv):
    copy = warehouse.partitioned_clustered_copy(fhv, "pickup_datetime", "dispatching_base_num",
                                                "edge.fhv_partitioned")
    assert copy.count() == 6
    assert copy.select("pickup_date").distinct().count() == 5
    assert sorted(map(tuple, copy.drop("pickup_date").collect()), key=str) == sorted(map(tuple, fhv.collect()), key=str)
