"""Tests of the staged taxi models: keys, zones and payment codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans.staging import STAGE_GREEN_ALL_SQL, STAGE_YELLOW_ALL_SQL, stage_green, stage_yellow
from cabwork.session import output_root
from cabwork.sinks.writers import replace_dataset

TESTS = ("tripid_unique", "vendorid_present", "pickup_zone_known", "dropoff_zone_known", "payment_type_known")


def staging_tests(models: dict[str, DataFrame], zones: DataFrame, failures_path: str) -> DataFrame:
    """Run every test on every staged model: ``model, test, row_count, failures``, also where nothing fails.

    A row fails ``tripid_unique`` if another row of its model has its key, exact copies included. Zones must be
    in the lookup; a payment code needs a description. Each failing row is stored below ``failures_path`` once for each
    test it fails, by ``model`` and ``test``.
    """
    spark = zones.sparkSession
    staged = None
    for name, rows in models.items():
        rows = rows.withColumn("model", F.lit(name))
        staged = rows if staged is None else staged.unionByName(rows)
    repeated = (staged.groupBy("model", "tripid").agg(F.count("*").alias("_n")).where("_n > 1")
                .select("model", "tripid", F.lit(True).alias("_repeated")))
    known = zones.where("LocationID is not null").select("LocationID").distinct()
    checked = staged.join(repeated, ["model", "tripid"], "left")
    for side in ("pickup", "dropoff"):
        checked = checked.join(known.select(F.col("LocationID").alias(f"{side}_locationid"), F.lit(True).alias(f"_{side}")),
                               f"{side}_locationid", "left")
    fails = (F.col("_repeated").isNotNull(), F.col("vendorid").isNull(), F.col("_pickup").isNull(), F.col("_dropoff").isNull(),
             F.col("payment_type").isNotNull() & F.col("payment_type_description").isNull())
    failed = F.array_compact(F.array(*[F.when(fail, F.lit(test)) for test, fail in zip(TESTS, fails)]))
    failing = checked.withColumn("test", F.explode(failed)).select(*staged.columns, "test")
    replace_dataset(failing, failures_path, ["model", "test"])
    counts = spark.read.schema(failing.schema).parquet(failures_path).groupBy("model", "test").agg(F.count("*").alias("failures"))
    grid = spark.createDataFrame([(model, test) for model in models for test in TESTS], "model string, test string")
    sizes = staged.groupBy("model").agg(F.count("*").alias("row_count"))
    return (grid.join(sizes, "model", "left").join(counts, ["model", "test"], "left")
            .select("model", "test", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "failures")]))


def staging_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests of both staged models over all their rows."""
    models = {"stage_yellow": stage_yellow(tables.yellow(spark, tables_dir), is_test_run=False),
              "stage_green": stage_green(tables.green(spark, tables_dir), is_test_run=False)}
    return staging_tests(models, tables.zones(spark, tables_dir), f"{output_root(spark)}/staging_failures")


STAGING_TESTS_SQL = f"""
WITH staged AS (
  SELECT 'stage_yellow' AS model, tripid, vendorid, pickup_locationid, dropoff_locationid, payment_type, payment_type_description
  FROM ({STAGE_YELLOW_ALL_SQL})
  UNION ALL
  SELECT 'stage_green', tripid, vendorid, pickup_locationid, dropoff_locationid, payment_type, payment_type_description
  FROM ({STAGE_GREEN_ALL_SQL})),
zones AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY model, tripid) AS copies FROM staged),
tests(test) AS (VALUES {', '.join(f"('{t}')" for t in TESTS)}),
models(model) AS (VALUES ('stage_yellow'), ('stage_green'))
SELECT m.model, t.test, count(c.model) AS row_count,
       count(c.model) FILTER (WHERE CASE t.test
         WHEN 'tripid_unique' THEN copies > 1
         WHEN 'vendorid_present' THEN vendorid IS NULL
         WHEN 'pickup_zone_known' THEN p.LocationID IS NULL
         WHEN 'dropoff_zone_known' THEN d.LocationID IS NULL
         ELSE payment_type IS NOT NULL AND payment_type_description IS NULL END) AS failures
FROM models m CROSS JOIN tests t LEFT JOIN counted c ON c.model = m.model
LEFT JOIN zones p ON p.LocationID = c.pickup_locationid LEFT JOIN zones d ON d.LocationID = c.dropoff_locationid
GROUP BY 1, 2
"""
