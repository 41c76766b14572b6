"""Models: an exact fit against SQL, learned models against held-out baselines."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans import models


def test_fare_per_mile_fit(spark, tables_dir, compare):
    compare(models.fare_per_mile_fit_job(spark, tables_dir), models.FARE_PER_MILE_FIT_SQL, rel=1e-6)


def _rmse(df, label, pred):
    return math.sqrt(df.agg(F.avg((F.col(label) - F.col(pred)) ** 2)).first()[0])


def _baseline_rmse(df, label):
    mean = df.agg(F.avg(label)).first()[0]
    return math.sqrt(df.agg(F.avg((F.col(label) - F.lit(mean)) ** 2)).first()[0])


def test_tip_model_beats_mean_on_held_out(spark, tables_dir):
    scored = models.tip_model_job(spark, tables_dir).cache()
    assert scored.count() > 100
    assert _rmse(scored, "tip_amount", "predicted_tip") < 0.9 * _baseline_rmse(scored, "tip_amount")


def test_duration_model_beats_mean_on_held_out(spark, tables_dir):
    scored = models.trip_duration_model_job(spark, tables_dir).cache()
    assert scored.where("service = 'green'").count() > 0
    assert scored.where("minutes > 180").count() > 0
    usual = scored.where("minutes > 0 AND minutes <= 180")
    assert _rmse(usual, "minutes", "predicted_minutes") < 0.9 * _baseline_rmse(usual, "minutes")


def test_demand_forecast_weighs_all_earlier_weeks(spark, tables_dir):
    start, decay = dt.datetime(2019, 3, 1), 0.5 ** 0.25
    got = {(r.location_id, r.forecast_hour): r.expected_pickups for r in
           models.zone_demand_forecast_job(spark, tables_dir, start=str(start)).collect()}
    expected = {}
    for df, zone, time in ((tables.yellow(spark, tables_dir), "PULocationID", "tpep_pickup_datetime"),
                           (tables.green(spark, tables_dir), "PULocationID", "lpep_pickup_datetime"),
                           (tables.fhv(spark, tables_dir), "PUlocationID", "pickup_datetime")):
        for place, t in df.select(zone, time).collect():
            if place is not None and t is not None and t < start:
                hour, weeks = t.replace(minute=0, second=0, microsecond=0), 0
                while hour < start:
                    hour, weeks = hour + dt.timedelta(weeks=1), weeks + 1
                expected[place, hour] = expected.get((place, hour), 0) + (1 - decay) * decay ** (weeks - 1)
    assert len(got) == 168 * len({place for place, _ in expected})
    assert all(math.isclose(v, expected.get(k, 0.0), abs_tol=1e-9) for k, v in got.items())


def test_fare_anomaly_scores_cover_every_trip(spark, tables_dir):
    scored = models.fare_anomaly_scores_job(spark, tables_dir)
    assert scored.count() == tables.yellow(spark, tables_dir).count()
    assert scored.where("fare_amount < 0 AND NOT flagged").count() == 0
    share = scored.where("flagged").count() / scored.count()
    assert 0 < share < 0.2
