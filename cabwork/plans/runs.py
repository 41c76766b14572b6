"""The loader's run log: file status, months still to load, retry statistics.

A replayed log record repeats an earlier record exactly (same ``run_id``),
so every job first keeps one record per run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans.ingest import landed_file_inventory

FAILED_STATES = ["failed", "up_for_retry"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One record per run id (replays removed)."""
    return runs.dropDuplicates(["run_id"])


def loaded_try() -> F.Column:
    """A try that really loaded its file: success with an HTTP 200 fetch."""
    return (F.col("state") == "success") & (F.col("http_status") == 200)


def ingest_run_status(runs: DataFrame) -> DataFrame:
    """Current load status of every file in the run log."""
    last = F.max_by("state", F.struct("try_number", "started_at", "run_id"))
    return (distinct_runs(runs).groupBy("file_path")
            .agg(F.min("service").alias("service"), F.min("logical_date").alias("logical_date"),
                 F.count(F.lit(1)).alias("tries"), last.alias("last_state"),
                 F.coalesce(F.bool_or(loaded_try()), F.lit(False)).alias("loaded")))


INGEST_RUN_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ingest_runs)
SELECT file_path, min(service) AS service, min(logical_date) AS logical_date, count(*) AS tries,
       arg_max(state, (try_number, started_at, run_id)) AS last_state,
       coalesce(bool_or(state = 'success' AND http_status = 200), false) AS loaded
FROM r GROUP BY 1
"""


def pending_months(runs: DataFrame, first: str = "2019-01", last: str = "2021-07",
                   services=("yellow", "green", "fhv")) -> DataFrame:
    """Service-months of the span not yet loaded, with why: running, failed or never tried."""
    spark = runs.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
            .select("service", F.explode(F.sequence(
                F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
                F.expr("INTERVAL 1 MONTH"))).alias("month")))
    per_month = (distinct_runs(runs).where(F.dayofmonth("logical_date") == 1)
                 .groupBy("service", F.col("logical_date").cast("date").alias("month"))
                 .agg(F.coalesce(F.bool_or(loaded_try()), F.lit(False)).alias("loaded"),
                      F.bool_or(F.col("state") == "running").alias("running")))
    out = grid.join(per_month, on=["service", "month"], how="left")
    reason = (F.when(F.col("running"), F.lit("running"))
              .when(F.col("loaded").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("never_tried")))
    return (out.where(~F.coalesce(F.col("loaded"), F.lit(False)))
            .select("service", "month", reason.alias("reason")))


PENDING_MONTHS_SQL = """
WITH g AS (SELECT s.service, CAST(m AS DATE) AS month
           FROM (VALUES ('yellow'), ('green'), ('fhv')) s(service),
                generate_series(DATE '2019-01-01', DATE '2021-07-01', INTERVAL 1 MONTH) t(m)),
r AS (SELECT service, CAST(logical_date AS DATE) AS month,
             coalesce(bool_or(state = 'success' AND http_status = 200), false) AS loaded,
             bool_or(state = 'running') AS running
      FROM (SELECT DISTINCT * FROM ingest_runs)
      WHERE day(logical_date) = 1
      GROUP BY 1, 2)
SELECT g.service, g.month,
       CASE WHEN r.running THEN 'running' WHEN r.loaded IS NOT NULL THEN 'failed' ELSE 'never_tried' END
         AS reason
FROM g LEFT JOIN r ON r.service = g.service AND r.month = g.month
WHERE NOT coalesce(r.loaded, false)
"""


def run_retry_stats(runs: DataFrame) -> DataFrame:
    """Retry and failure statistics per loading task family."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    return (distinct_runs(runs).groupBy("dag_id")
            .agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("tries"),
                 F.count_if(F.col("state").isin(FAILED_STATES)).alias("failed_tries"),
                 F.count_distinct(F.when(loaded_try(), F.col("file_path"))).alias("loaded_files"),
                 F.avg(seconds).alias("mean_try_seconds")))


RUN_RETRY_STATS_SQL = """
SELECT dag_id, count(DISTINCT file_path) AS files, count(*) AS tries,
       count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS failed_tries,
       count(DISTINCT CASE WHEN state = 'success' AND http_status = 200 THEN file_path END) AS loaded_files,
       avg(date_diff('microsecond', started_at, ended_at) / 1e6) AS mean_try_seconds
FROM (SELECT DISTINCT * FROM ingest_runs) GROUP BY 1
"""


def load_audit(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Files on which the run log and the landed data disagree.

    A file is usable if it is accepted and has a good data line. The log marks
    a file as loaded by any successful try, whatever the fetch returned.
    """
    usable = landed_file_inventory(lines).select(
        "file_path", F.when(F.col("accepted"), F.col("good_lines")).otherwise(0).alias("good_lines"))
    loaded = (runs.where(F.col("state") == "success").groupBy("file_path")
              .agg(F.max("started_at").alias("last_success"), F.lit(True).alias("marked")))
    problem = (F.when(F.col("marked") & F.col("good_lines").isNull(), "not_landed")
               .when(F.col("marked") & (F.col("good_lines") == 0), "unusable")
               .when(F.col("marked").isNull() & (F.col("good_lines") > 0), "not_loaded"))
    return (usable.join(loaded, "file_path", "full_outer").withColumn("problem", problem)
            .where("problem IS NOT NULL")
            .select("file_path", "problem", F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
                    "last_success"))


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit(tables.ingest_runs(spark, tables_dir), tables.landed_lines(spark, tables_dir))


def ingest_run_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_run_status(tables.ingest_runs(spark, tables_dir))


def pending_months_job(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                       last: str = "2021-07") -> DataFrame:
    return pending_months(tables.ingest_runs(spark, tables_dir), first, last)


def run_retry_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_retry_stats(tables.ingest_runs(spark, tables_dir))
