"""Models of fares, tips, durations and demand, fitted with Spark's own MLlib.

Every fit is a distributed aggregation over the training rows (normal
equations or L-BFGS gradients summed per partition), so training scales
with the executors and never gathers trips in one place.  Held-out rows are
chosen by a seeded per-row draw and scored in the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.operators.zones import join_zone_pair
from cabwork.plans.zone_activity import distance_bucket, trip_minutes
from cabwork.schemas import YELLOW_COLUMNS, names

TRAIN_SHARE = 0.8


def fare_per_mile_fit(yellow: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance over standard-rate trips."""
    d, f = F.col("trip_distance"), F.col("fare_amount")
    train = yellow.where((F.col("RatecodeID") == 1) & (d > 0) & (d <= 100) & (f > 0) & (f <= 500))
    return train.agg(F.regr_intercept(f, d).alias("intercept"), F.regr_slope(f, d).alias("slope"),
                     F.count(F.lit(1)).alias("rows"), F.regr_r2(f, d).alias("r2"))


FARE_PER_MILE_FIT_SQL = """
SELECT regr_intercept(fare_amount, trip_distance) AS intercept, regr_slope(fare_amount, trip_distance) AS slope,
       count(*) AS rows, regr_r2(fare_amount, trip_distance) AS r2
FROM yellow_trips
WHERE RatecodeID = 1 AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500
"""


def _split(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("is_train", F.rand(seed) < F.lit(TRAIN_SHARE))


def _categorical(cols: list[str]) -> list:
    indexed, encoded = [f"{c}_ix" for c in cols], [f"{c}_oh" for c in cols]
    return [StringIndexer(inputCols=cols, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]


def _fit_and_score(df: DataFrame, categorical: list[str], numeric: list[str], label: str,
                   prediction: str, clean: Column) -> DataFrame:
    """Fit a ridge-regularised linear model on the ``clean`` train rows; score every row."""
    stages = _categorical(categorical)
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric,
                                  outputCol="features", handleInvalid="skip"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, predictionCol=prediction,
                                   regParam=0.01, elasticNetParam=0.0, maxIter=50))
    model = Pipeline(stages=stages).fit(df.where(F.col("is_train") & clean))
    return model.transform(df)


def _miles() -> Column:
    """Distance as the models see it: a misread meter counts as 0 or as 100 miles."""
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(100.0), "trip_distance"))
    return F.when(F.col("trip_distance").isNotNull(), bounded).alias("miles")


def _time_features(ts: str) -> list:
    return [F.hour(ts).cast("string").alias("pickup_hour"),
            F.dayofweek(ts).cast("string").alias("weekday")]


def tip_model(yellow: DataFrame, zones: DataFrame, seed: int = 7) -> DataFrame:
    """Predict the tip of card-paid trips; returns the scored held-out trips.

    Features: pickup and drop-off zone and borough, pickup hour, weekday,
    distance and fare.  Columns: the inputs, ``tip_amount``, ``predicted_tip``.
    Trips with an implausible fare, tip or distance are scored but not
    learned from; only trips that lack a fare or distance have no score.
    """
    clean = (F.col("fare_amount") > 0) & (F.col("tip_amount") >= 0) & F.col("trip_distance").between(0.01, 100)
    card = yellow.where(F.col("payment_type") == 1)
    rows = join_zone_pair(card, zones, keep=("Borough",))
    rows = rows.select(F.col("PULocationID").cast("string").alias("pu"),
                       F.col("DOLocationID").cast("string").alias("do"),
                       "pickup_borough", "dropoff_borough", *_time_features("tpep_pickup_datetime"),
                       "trip_distance", _miles(), "fare_amount", "tip_amount")
    scored = _fit_and_score(_split(rows, seed),
                            ["pu", "do", "pickup_borough", "dropoff_borough", "pickup_hour", "weekday"],
                            ["miles", "fare_amount"], "tip_amount", "predicted_tip", clean)
    return scored.where(~F.col("is_train")).select(
        F.col("pu").cast("bigint").alias("PULocationID"), F.col("do").cast("bigint").alias("DOLocationID"),
        "pickup_borough", "dropoff_borough", F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("weekday").cast("int").alias("weekday"), "trip_distance", "fare_amount", "tip_amount",
        "predicted_tip")


def trip_duration_model(yellow: DataFrame, green: DataFrame, zones: DataFrame, seed: int = 7) -> DataFrame:
    """Expected trip minutes from zones, pickup hour, weekday and distance; held-out scores.

    Learned from yellow and green trips with a clean duration (0 to 180
    minutes) and a distance of 0 to 100 miles; the service is a feature.
    Every held-out trip with a distance is scored, whatever its duration.
    """
    clean = F.col("minutes").between(0.01, 180) & F.col("trip_distance").between(0.01, 100)
    parts = []
    for df, service, pu, do in ((yellow, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
                                (green, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime")):
        parts.append(df.select(F.lit(service).alias("service"), "PULocationID", "DOLocationID",
                               *_time_features(pu), "trip_distance",
                               trip_minutes(pu, do).alias("minutes")))
    rows = parts[0].unionByName(parts[1])
    rows = join_zone_pair(rows, zones, keep=("Borough",))
    rows = rows.select("service", F.col("PULocationID").cast("string").alias("pu"),
                       F.col("DOLocationID").cast("string").alias("do"), "pickup_borough",
                       "dropoff_borough", "pickup_hour", "weekday", "trip_distance", _miles(), "minutes")
    scored = _fit_and_score(_split(rows, seed),
                            ["service", "pu", "do", "pickup_borough", "dropoff_borough", "pickup_hour",
                             "weekday"], ["miles"], "minutes", "predicted_minutes", clean)
    return scored.where(~F.col("is_train")).select(
        "service", F.col("pu").cast("bigint").alias("PULocationID"),
        F.col("do").cast("bigint").alias("DOLocationID"), F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("weekday").cast("int").alias("weekday"), "trip_distance", "minutes", "predicted_minutes")


# First hour after the loaded span; the default start of the forecast week.
FORECAST_START = "2021-08-01 00:00:00"


def zone_demand_forecast(yellow: DataFrame, green: DataFrame, fhv: DataFrame,
                         start: str = FORECAST_START, half_life: float = 4.0) -> DataFrame:
    """Hourly pickups per zone for the week from ``start``, all three feeds pooled.

    The forecast for an hour is the weighted mean of the pickups of the same
    zone at the same hour of all earlier weeks.  A week's weight halves
    every ``half_life`` weeks back, and hours without pickups count 0.  One row
    per hour and zone with any pickup before ``start``.
    """
    hi = F.lit(dt.datetime.fromisoformat(start)).cast("timestamp_ntz")
    pickups = (yellow.select(F.col("PULocationID").alias("zone"), F.col("tpep_pickup_datetime").alias("t"))
               .unionByName(green.select(F.col("PULocationID").alias("zone"),
                                         F.col("lpep_pickup_datetime").alias("t")))
               .unionByName(fhv.select(F.col("PUlocationID").alias("zone"), F.col("pickup_datetime").alias("t"))))
    past = pickups.where(F.col("zone").isNotNull() & (F.col("t") < hi))
    # Whole hours from the start of the pickup's hour to the forecast's start, from 1 up.
    back = F.timestamp_diff("HOUR", F.date_trunc("HOUR", "t").cast("timestamp_ntz"), hi)
    decay = 0.5 ** (1 / half_life)
    weight = F.pow(F.lit(decay), F.floor((back - 1) / 168)) * (1 - decay)  # all weeks together weigh 1
    profile = (past.groupBy("zone", F.pmod(-back, F.lit(168)).cast("int").alias("how"))
               .agg(F.sum(weight).alias("expected"))
               .groupBy("zone").agg(F.map_from_entries(F.collect_list(F.struct("how", "expected"))).alias("hours")))
    out = profile.select("zone", "hours", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("how"))
    return out.select(F.col("zone").alias("location_id"),
                      F.timestamp_add("HOUR", F.col("how"), hi).alias("forecast_hour"),
                      F.coalesce(F.try_element_at("hours", F.col("how")), F.lit(0.0)).alias("expected_pickups"))


def fare_anomaly_scores(yellow: DataFrame, threshold: float = 6.0, route_trips: int = 30) -> DataFrame:
    """Score every yellow trip by how far its fare sits from similar trips.

    Similar trips share a one-mile distance bucket and pickup hour, and the
    route (pickup and drop-off zone) if it has at least ``route_trips`` trips in
    that bucket; on rarer routes they share bucket and hour only.  The
    expected fare is their median and the spread their median absolute
    deviation (both from mergeable quantile sketches).  ``fare_score`` is the
    distance from the median in robust standard deviations; ``flagged``
    marks scores above ``threshold`` and negative fares or totals.
    """
    keyed = yellow.withColumn("_bucket", distance_bucket()).withColumn(
        "_hour", F.hour("tpep_pickup_datetime"))
    keys = ["_bucket", "_hour"]
    route = ["PULocationID", "DOLocationID", "_bucket"]
    by_route = keyed.groupBy(*route).agg(
        F.percentile_approx("fare_amount", 0.5, 1000).alias("_route_median"), F.count("fare_amount").alias("_n"))
    by_route = by_route.where(F.col("_n") >= route_trips).drop("_n")
    med = keyed.groupBy(*keys).agg(F.percentile_approx("fare_amount", 0.5, 10_000).alias("_median"))
    # one row per (distance bucket, hour): at most 53 x 24 rows
    with_med = (keyed.join(F.broadcast(med), on=keys, how="left").join(by_route, on=route, how="left")
                .withColumn("_median", F.coalesce("_route_median", "_median")))
    mad = (with_med.groupBy(*keys)
           .agg(F.percentile_approx(F.abs(F.col("fare_amount") - F.col("_median")), 0.5, 10_000).alias("_mad")))
    scored = with_med.join(F.broadcast(mad), on=keys, how="left")
    spread = F.greatest(F.lit(1.4826) * F.col("_mad"), F.lit(0.5))
    score = F.abs(F.col("fare_amount") - F.col("_median")) / spread
    flagged = (score > threshold) | (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)
    return scored.select(*names(YELLOW_COLUMNS), F.col("_median").alias("expected_fare"),
                         score.alias("fare_score"), F.coalesce(flagged, F.lit(False)).alias("flagged"))


def fare_per_mile_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_per_mile_fit(tables.yellow(spark, tables_dir))


def tip_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_model(tables.yellow(spark, tables_dir), tables.zones(spark, tables_dir))


def trip_duration_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_model(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir),
                               tables.zones(spark, tables_dir))


def zone_demand_forecast_job(spark: SparkSession, tables_dir: str, start: str = FORECAST_START) -> DataFrame:
    return zone_demand_forecast(tables.yellow(spark, tables_dir), tables.green(spark, tables_dir),
                                tables.fhv(spark, tables_dir), start)


def fare_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_anomaly_scores(tables.yellow(spark, tables_dir))
